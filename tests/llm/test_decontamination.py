from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linepulse.llm import words
from linepulse.llm.decontamination import (
    WindowIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from linepulse.toolkit.small_tables import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    documents,
    generate_prose,
)

# Synthetic benchmark items.
QUESTION = " ".join(f"q{n}" for n in range(15))
ITEMS = [
    (10, QUESTION),
    (9, QUESTION + " more"),
    (9, QUESTION + " more"),
    (2, "Two, WORDS!"),
    (3, None),
    (4, "?!"),
    (None, "again"),
    (6, generate_prose("shared", 60)),
    (7, generate_prose(1, 80)),
]


def benchmark(spark, items=ITEMS):
    return create_local_dataframe(spark, "item_id long, text string", items)


@pytest.mark.parametrize("index_bytes", [1000, 1 << 20])
def test_contamination_matches_brute_force_with_single_or_partitioned_index(
    spark, index_bytes
):
    rows = [
        *make_edge_case_rows(),
        (
            40,
            f"two words {QUESTION.upper().replace(' ', '_-')} {generate_prose(1, 80)} again",
        ),
    ]
    results = find_contamination(
        documents(spark, rows), benchmark(spark), index_bytes=index_bytes
    ).collect()
    assert brute_force.compute_contamination(rows, ITEMS) == Counter(
        (
            document.doc_id,
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            contaminated,
        )
        for document, n_words, n_hit, _, item_ids, contaminated in results
    )


def test_drops_documents_at_five_percent_contamination_or_removes_spans(spark):
    rows = [
        (1, "é " * 38 + "Two words."),
        (2, "é " * 39 + "two; words"),
        (3, "two wordsmiths"),
        (4, None),
    ]
    input_df = documents(spark, rows)
    contamination_df = find_contamination(input_df, benchmark(spark))
    assert to_multiset(drop_contaminated(contamination_df)) == to_multiset(
        input_df.filter("doc_id != 1")
    )
    cleaned_df = remove_contaminated_spans(contamination_df)
    assert cleaned_df.columns == input_df.columns
    assert set(to_multiset(cleaned_df, "doc_id", "text")) == {
        (1, "é " * 38 + "."),
        (2, "é " * 39),
        *rows[2:],
    }


def test_hash_collision_does_not_cause_false_positive(monkeypatch):
    monkeypatch.setattr(words, "mix", np.zeros_like)
    empty_spans = pa.array(
        [[], []], pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    )
    results = WindowIndex(["a", "b"], [b"red fox", b"old owl"], 13).scan(
        [b"red fo ox", b"an old owl"], empty_spans
    )
    assert [(row["n_hit"], row["item_ids"]) for row in results.to_pylist()] == [
        (0, []),
        (2, ["b"]),
    ]


def test_rejects_item_exceeding_index_size_limit(spark):
    with pytest.raises(ValueError, match="index_bytes"):
        find_contamination(documents(spark, []), benchmark(spark), index_bytes=50)
