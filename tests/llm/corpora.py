"""Small test corpora. All text is synthetic."""

import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from linepulse.toolkit.small_tables import create_local_dataframe

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "nu",
    "pe",
    "ré",
    "so",
    "ti",
    "vü",
    "za",
    "ben",
    "dor",
    "fil",
    "gam",
    "hux",
    "jin",
]
# Column names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "digest serial document block word bits ones spans found item_ids n_words score verdict fingerprint root place "
    "text_hash unnamed node shard slot size ids kept matches label count _salt a.b"
).split()


def generate_prose(seed, num_words):
    """Generate deterministic text of synthetic words, split into short sentences and lines."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).rstrip()


def make_edge_case_rows():
    """Return rows covering nulls, blanks, duplicate texts/ids/rows, shared passages, special characters and a very long text."""
    shared = generate_prose("shared", 60)
    article = generate_prose("article", 900)
    return [
        (5, generate_prose(1, 80)),
        (3, generate_prose(1, 80)),
        (-7, generate_prose(1, 80).replace(" ", " \t\r\n")),
        (4, " " + generate_prose(1, 80)),
        (6, generate_prose(1, 80).upper()),
        (10, None),
        (11, ""),
        (12, " \n\x0b\x0c "),
        (13, "one"),
        (14, "two words"),
        (
            15,
            "no break space\x1cand\x00nul İ 😀 漢字 it's we'll\n\n  <|endoftext|>  　 12345 \n",
        ),
        (16, "again " * 70),
        (17, "x" * 3000 + " " + "y" * 100),
        (20, f"{generate_prose(2, 30)} {shared} {generate_prose(3, 30)}"),
        (21, f"{shared}\n{generate_prose(4, 25)} {shared}"),
        (22, article),
        (23, article + " tail"),
        (24, generate_prose("long", 40_000)),
        (30, generate_prose(5, 40)),
        (30, generate_prose(5, 40)),
        (31, generate_prose(6, 40)),
        (31, generate_prose(7, 40)),
        (None, generate_prose(8, 40)),
        (None, generate_prose(1, 80)),
        (None, None),
        (2**62, generate_prose(9, 40)),
    ]


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    df = create_local_dataframe(spark, "doc_id long, text string", rows).coalesce(
        num_partitions
    )
    return df.select(
        "*",
        lit(None).cast("string").alias("lang"),
        *(lit(name).alias(name) for name in CONFLICTING_COLUMNS),
    )


def write_corpus(corpus_dir, rows, labels=(), benchmark_items=()):
    """Write the documents, labels and benchmark tables as Parquet and return the directory path."""
    tables = {
        "documents": ({"doc_id": pa.int64(), "text": pa.string()}, rows),
        "labels": (
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
            labels,
        ),
        "benchmark": ({"item_id": pa.int64(), "text": pa.string()}, benchmark_items),
    }
    Path(corpus_dir).mkdir(parents=True, exist_ok=True)
    for name, (column_types, table_rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in table_rows],
            pa.schema(column_types),
        )
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array([column] * len(table), pa.string())
            )
        pq.write_table(table, f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def read_rows(corpus_dir, table_name, *columns):
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def to_multiset(df, *columns):
    """Collect the rows into a Counter of tuples for order-independent comparison."""
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())


def tokenizer_file(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
