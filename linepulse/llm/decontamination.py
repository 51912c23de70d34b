"""Detect and remove evaluation benchmark passages in training documents.

Texts are compared as words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. The hashes
of the benchmark's word windows (n-grams) are broadcast, every document window is looked up in that index, and each hit
is verified word by word. The documents are never shuffled. A benchmark too large for one broadcast is processed in
chunks, with one scan of the documents per chunk.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from linepulse.llm.columns import SPANS_SCHEMA, remove_spans
from linepulse.llm.words import NOT_PUNCTUATION, HashSet, Words
from linepulse.llm.workers import make_text_udf, encode_utf8
from linepulse.toolkit.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD = Fraction(1, 20)
INDEX_BYTES = 8 << 20
FINDING_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, spans: {SPANS_SCHEMA}, item_ids: array<string>>"
# Lower-cases A-Z and replaces word separators with spaces, preserving byte offsets.
NORMALIZATION_TABLE = bytes(
    byte if NOT_PUNCTUATION[byte] else 0x20 for byte in range(256)
).lower()


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold: Fraction = CONTAMINATION_THRESHOLD,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Check each document for overlap with ``benchmark``, a DataFrame of ``item_id`` and ``text``.

    A window is ``window`` consecutive words of an item, or the whole item if shorter. Returns one row per input
    row: ``document`` (the input row as a struct, to avoid column name collisions), ``n_words``, ``n_hit`` (words
    covered by a matching window), ``spans`` (their UTF-8 byte ranges), ``item_ids`` (distinct, as sorted strings) and
    ``contaminated`` (at least one word matches and the matched fraction is at least ``threshold``).

    Null and empty texts in either input have no words; long texts are scanned in full. Documents are checked
    independently, regardless of id. Duplicate items count once, and an item with a null id matches but is not listed.
    An empty benchmark matches nothing. At most ``index_bytes`` of items are indexed at a time; a single item over
    that limit raises ``ValueError``.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = documents.sparkSession
    findings = documents.select(
        struct("*").alias("document"),
        array().cast(SPANS_SCHEMA).alias("spans"),
        array().cast("array<string>").alias("item_ids"),
    )
    index = None
    for items in _iter_benchmark_chunks(benchmark, index_bytes):
        if index is not None:
            findings = materialize(findings)
            index.destroy()
        index = spark.sparkContext.broadcast(
            WindowIndex(
                items["item_id"].to_pylist(), encode_utf8(items["text"]), window
            )
        )
        scan = make_text_udf(
            spark,
            lambda texts, spans, index=index: index.value.scan(texts, spans),
            FINDING_SCHEMA,
        )
        # Mark the UDF nondeterministic so Spark does not re-evaluate it in a downstream filter on its result.
        findings = findings.withColumn(
            "found", scan.asNondeterministic()("document.text", "spans")
        ).select(
            "document",
            "found.n_words",
            "found.n_hit",
            "found.spans",
            sort_array(array_union("item_ids", "found.item_ids")).alias("item_ids"),
        )
    meets_threshold = (
        col("n_hit") * threshold.denominator >= col("n_words") * threshold.numerator
    )
    return findings.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def drop_contaminated(findings: DataFrame) -> DataFrame:
    """Return the documents not flagged by :func:`find_contamination`, unchanged."""
    return findings.filter(~col("contaminated")).select("document.*")


def remove_contaminated_spans(findings: DataFrame) -> DataFrame:
    """Return all documents with the spans found by :func:`find_contamination` removed. Null text stays null."""
    cleaned = col("document").withField(
        "text", remove_spans(col("document.text"), col("spans"))
    )
    return findings.select(cleaned.alias("document")).select("document.*")


class WindowIndex:
    """Index of benchmark word windows, storing hashes and their source offsets for each window length."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window: int
    ):
        self.item_ids = item_ids
        items = Words(
            [b" ".join(text.translate(NORMALIZATION_TABLE).split()) for text in texts]
        )
        self.data = items.data
        self.origins = items.origins
        self.by_length = {}
        lengths = np.minimum(items.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            window_starts, hashes = items.windows(length)
            indices = np.flatnonzero(lengths[items.owners[window_starts]] == length)
            indices = indices[np.argsort(hashes[indices])]
            self.by_length[length] = (
                HashSet(hashes[indices]),
                items.starts[window_starts[indices]],
            )

    def scan(self, texts: Sequence[bytes], known_spans: pa.Array) -> pa.Array:
        """Return the contamination result for each text, merging in ``known_spans`` from earlier benchmark chunks."""
        words = Words([text.translate(NORMALIZATION_TABLE) for text in texts])
        offsets = np.repeat(words.origins[:-1], known_spans.value_lengths())
        flat_spans = known_spans.flatten()
        starts, stops = (
            np.searchsorted(
                words.starts, offsets + flat_spans.field(name).to_numpy()
            ).tolist()
            for name in ("start", "stop")
        )
        item_ids = [set() for _ in texts]
        for start, length, matched_ids in self._occurrences(words):
            starts.append(start)
            stops.append(start + length)
            item_ids[words.owners[start]] |= matched_ids
        n_hit, spans = words.cover(
            np.array(starts, np.int64), np.array(stops, np.int64)
        )
        id_lists = pa.array(
            [list(matched_ids - {None}) for matched_ids in item_ids],
            pa.list_(pa.string()),
        )
        return pa.StructArray.from_arrays(
            [words.counts, n_hit, spans, id_lists],
            ["n_words", "n_hit", "spans", "item_ids"],
        )

    def _occurrences(self, words: Words) -> Iterator[tuple[int, int, set]]:
        """Yield (first word index, length, item ids) for each matching window, verified against the item text."""
        for length, (hash_set, offsets) in self.by_length.items():
            starts, hashes = words.windows(length)
            hits, lows = hash_set.find(hashes)
            highs = np.searchsorted(hash_set.hashes, hashes[hits], "right")
            verified = {}
            for start, ngram, low, high in zip(
                starts[hits], words.slices(starts[hits], length), lows, highs
            ):
                if ngram not in verified:
                    normalized = b" ".join(ngram.split()) + b" "
                    matches = [
                        offset
                        for offset in offsets[low:high]
                        if self.data.startswith(normalized, offset)
                    ]
                    verified[ngram] = {
                        self.item_ids[pos - 1]
                        for pos in self.origins.searchsorted(matches, "right")
                    }
                if verified[ngram]:
                    yield start, length, verified[ngram]


def _iter_benchmark_chunks(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Collect the distinct items in chunks, after checking that no chunk exceeds ``max_bytes``."""
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    size = zeroifnull(octet_length("text")) + zeroifnull(octet_length("item_id")) + 1
    num_chunks = 1
    while True:
        chunk_id = pmod(xxhash64("item_id", "text"), lit(num_chunks))
        sizes = items.groupBy(chunk_id).agg(
            F.sum(size).alias("part"), F.max(size).alias("item")
        )
        largest_chunk, largest_item = sizes.agg(
            zeroifnull(F.max("part")), zeroifnull(F.max("item"))
        ).first()
        if largest_item > max_bytes:
            raise ValueError(
                f"a benchmark item has {largest_item} bytes; raise index_bytes above {max_bytes}"
            )
        if largest_chunk <= max_bytes:
            return (items.filter(chunk_id == i).toArrow() for i in range(num_chunks))
        num_chunks = num_chunks * largest_chunk // max_bytes + 1
