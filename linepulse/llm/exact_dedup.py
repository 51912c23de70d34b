"""Exact deduplication with a two-pass Bloom filter, using only DataFrame operations.

Texts are duplicates if their SHA-256 digests match after collapsing each run of ASCII whitespace to a single space.

The first pass adds every digest to a blocked counting Bloom filter. Each block is a long holding fifteen four-bit
counters, so inserting and merging are a plain ``sum`` and the filter, with one block per document, stays distributed.
Counters that reach two form a much sparser Bloom filter of candidate duplicates, which is folded to at most
``max_filter_words`` longs and broadcast. In the second pass, rows that miss this filter are guaranteed unique, so only
the remaining rows are shuffled and grouped. A saturated filter increases shuffle volume but never affects correctness.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftright,
    struct,
    try_sum,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from linepulse.llm.columns import (
    document_id,
    document_text,
    id_sort_key,
    normalize_whitespace,
)
from linepulse.toolkit.frames import evaluate_once
from linepulse.toolkit.salting import with_group_summary
from linepulse.toolkit.scratch import materialize

FILTER_WORDS = 1 << 22
PROBES = 3
COUNTERS_PER_PROBE = 5
LARGEST_COUNT = 15
COUNTER_LOW_BITS_MASK = 0x111111111111111


def find_exact_duplicates(
    documents: DataFrame, max_filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Exactly one row is kept per distinct text, even among identical rows: the one with the smallest id, nulls last.
    Null and empty texts are equal, and texts of any length are hashed in full. Other columns are ignored, and an
    empty table gives an empty result. The texts are read once and never shuffled.
    """
    row_id = monotonically_increasing_id().alias("serial")
    digests = materialize(
        documents.select(
            document_id(), _digest(document_text()).alias("digest"), row_id
        )
    )
    unique, candidates = _split_unique_and_candidates(
        digests, digests.count(), max_filter_words
    )
    grouped = with_group_summary(
        candidates, "digest", id_sort_key("serial"), spread_by="serial"
    )
    singletons = unique.withColumns(
        {"group_first": id_sort_key("serial"), "group_size": lit(1).cast("long")}
    )
    return grouped.unionByName(singletons).select(
        "doc_id",
        col("group_first.doc_id").alias("keep_id"),
        "group_size",
        (col("serial") == col("group_first.serial")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, max_filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all their columns unchanged.

    Only candidate duplicates are shuffled, and partial aggregation limits each task to one row per text.
    """
    packed = documents.select(document_id(), struct("*").alias("document"))
    text = coalesce(col("document.text"), lit(""))
    unique, candidates = _split_unique_and_candidates(
        evaluate_once(packed, "digest", _digest(text)),
        documents.count(),
        max_filter_words,
    )
    deduped = candidates.groupBy("digest").agg(
        min_by("document", id_sort_key(xxhash64(text))).alias("document")
    )
    return (
        unique.select("document").union(deduped.select("document")).select("document.*")
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(normalize_whitespace(text), 256))


def _split_unique_and_candidates(
    df: DataFrame, count: int, max_filter_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a guaranteed unique ``digest`` and candidate duplicates."""
    block = pmod(xxhash64("digest"), lit(max(count, 1)))
    probes = df.withColumns(
        {
            "block": block,
            "ones": reduce(Column.bitwiseOR, map(_counter_increment, range(PROBES))),
        }
    )
    blocks = probes.groupBy("block").agg(
        try_sum("ones").alias("counters"),
        bit_or("ones").alias("touched"),
        F.count("*").alias("rows"),
    )
    above_one = reduce(
        Column.bitwiseOR, (shiftright("counters", bit) for bit in (1, 2, 3))
    ).bitwiseAND(COUNTER_LOW_BITS_MASK)
    # If a block has enough rows to overflow a counter, treat every incremented counter as saturated.
    duplicate_bits = when(col("rows") > LARGEST_COUNT, col("touched")).otherwise(
        above_one
    )

    # Each counter is now a single bit, so four blocks can be interleaved in one word.
    word = pmod(shiftright("block", 2), lit(max_filter_words)).alias("word")
    lane = col("block").bitwiseAND(3)
    candidate_blocks = blocks.filter(bit_count(duplicate_bits) >= PROBES)
    bloom_filter = candidate_blocks.groupBy(word).agg(
        bit_or(_shift_left(duplicate_bits, lane)).alias("bits")
    )

    probed = probes.select("*", word).join(broadcast(bloom_filter), "word", "left")
    mask = _shift_left(col("ones"), lane)
    is_candidate = zeroifnull("bits").bitwiseAND(mask) == mask
    return probed.filter(~is_candidate).select(*df.columns), probed.filter(
        is_candidate
    ).select(*df.columns)


def _counter_increment(probe: int) -> Column:
    """Return the value that increments the block counter selected by the digest's ``probe``-th hash."""
    counter_index = pmod(xxhash64("digest", lit(probe)), lit(COUNTERS_PER_PROBE))
    return _shift_left(
        lit(1).cast("long"), 4 * (probe * COUNTERS_PER_PROBE + counter_index)
    )


def _shift_left(value: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", value, num_bits.cast("int"))
