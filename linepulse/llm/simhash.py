"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

A table holds the Hamming distance from each fingerprint to a set of fixed reference fingerprints, the pivots. By the
triangle inequality, two fingerprints cannot match if their distances to any pivot differ by more than the threshold.
Intersecting one bitset per pivot prunes such pairs without enumerating them; the remaining candidates are verified.

A single pivot is not selective enough to partition work across tasks, so tables are built by lossless blocking: given
``k + 1`` disjoint sets of bits, fingerprints within distance ``k`` match on at least one. A bucket of matching
fingerprints is split recursively on its remaining bits until it fits in a table. Fingerprints are deduplicated before
the search, and each table emits a spanning forest of its edges, which avoids quadratic cost for groups of duplicates.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from linepulse.llm.columns import document_id, document_text, id_sort_key
from linepulse.llm.components import connected_components, union_sets
from linepulse.llm.words import BASE, mix
from linepulse.llm.workers import prepare_workers, make_text_udf
from linepulse.toolkit.frames import top_n_per_group, union_all
from linepulse.toolkit.salting import salted_join, with_group_summary
from linepulse.toolkit.scratch import materialize, working_tables
from linepulse.toolkit.small_tables import (
    broadcast_if_small,
    prefilter_by_keys,
    split_by_keys,
)

SHINGLE_WORDS, MAX_DISTANCE, SEED = 3, 3, 42
TABLE_ROWS = 4096
PIVOTS = mix(np.arange(1, 33, dtype=np.uint64) * BASE)
SHINGLES_AT_ONCE, PROBES_AT_ONCE = 32_768, 256


def find_near_duplicates(
    documents: DataFrame,
    shingle: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    table_rows: int = TABLE_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a long), ``component_id`` (the smallest id in the
    group), ``group_size`` and ``kept``, which is true for exactly one row per group, with that id, even if rows are
    duplicated. Null ids sort last. Null and empty texts have fingerprint zero and are matched like any other; long
    texts are not truncated. Other columns are ignored, and empty input gives an empty result.
    """
    grouped_df = _group_near_duplicates(documents, shingle, max_distance, table_rows)
    component_id = col("group_first.doc_id").alias("component_id")
    return grouped_df.select(
        "doc_id", "fingerprint", component_id, "group_size", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    table_rows: int = TABLE_ROWS,
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as ``kept``, unchanged and with all their columns.

    The ids of dropped rows are broadcast as a bounded Bloom filter. Texts whose id does not match it are never shuffled.
    """
    join_keys = ["unnamed", "doc_id", "text_hash"]
    null_safe_id_cols = {
        "unnamed": col("doc_id").isNull(),
        "doc_id": zeroifnull("doc_id"),
    }
    flagged_df = materialize(
        _group_near_duplicates(documents, shingle, max_distance, table_rows).select(
            "doc_id", "text_hash", "kept"
        )
    )
    dropped_df = flagged_df.filter(~col("kept"))
    keyed_df = documents.select(
        document_id(), _text_hash(), struct("*").alias("document")
    )
    candidates_df, unaffected_df = split_by_keys(keyed_df, dropped_df, "doc_id")
    retained_keys_df = prefilter_by_keys(
        flagged_df.filter("kept"), dropped_df, "doc_id"
    ).withColumns(null_safe_id_cols)
    deduplicated_df = top_n_per_group(
        candidates_df.withColumns(null_safe_id_cols),
        join_keys,
        [col("document.text").isNull()],
        1,
        "place",
    )
    retained_df = deduplicated_df.join(retained_keys_df, join_keys, "left_semi")
    return (
        unaffected_df.select("document")
        .union(retained_df.select("document"))
        .select("document.*")
    )


def fingerprint(
    spark: SparkSession, text: Column, shingle: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash of a text: the bitwise strict majority of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is treated as one shingle.
    """
    if shingle < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: Sequence[bytes]) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_fingerprint(text, shingle) for text in texts), "<i8"
            )
        )

    return make_text_udf(spark, compute_fingerprints, "long")(text)


def cluster_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, table_rows: int = TABLE_ROWS
) -> DataFrame:
    """Return each distinct ``fingerprint`` that has a near match, with the ``root`` fingerprint of its component."""
    if not 0 <= max_distance < table_rows.bit_length():
        raise ValueError(
            "max_distance must lie between 0 and the binary logarithm of table_rows"
        )
    prepare_workers(df.sparkSession)

    def find_edges(table: pa.Table) -> pa.Table:
        return _spanning_forest(
            np.unique(table["fingerprint"].to_numpy()), max_distance
        )

    with working_tables(df.sparkSession) as checkpoint:
        partitioned_df = _partition_fingerprints(
            checkpoint(df.select("fingerprint").distinct()),
            max_distance,
            table_rows,
            checkpoint,
        )
        edges_df = partitioned_df.groupBy("table").applyInArrow(
            find_edges, "a long, b long"
        )
        return connected_components(edges_df).withColumnRenamed("node", "fingerprint")


def iter_candidate_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j`` whose distances to every pivot differ by at most ``max_distance``."""
    distance_table = np.bitwise_count(PIVOTS[:, None] ^ fingerprints).astype(np.int8)
    possible_distances = np.arange(65, dtype=np.int8)[:, None]
    # pivot_bitsets[p][d] is the bitset of fingerprints whose distance to pivot p is within max_distance of d.
    pivot_bitsets = [
        np.packbits(np.abs(distances - possible_distances) <= max_distance, axis=1)
        for distances in distance_table
    ]
    for start in range(0, len(fingerprints), PROBES_AT_ONCE):
        probes = distance_table[:, start : start + PROBES_AT_ONCE]
        candidates = pivot_bitsets[0][probes[0]]
        for bitsets, distances in zip(pivot_bitsets[1:], probes[1:], strict=True):
            candidates &= bitsets[distances]
        matched_probes = np.flatnonzero(np.bitwise_count(candidates).sum(axis=1) > 1)
        rows, right = np.nonzero(np.unpackbits(candidates[matched_probes], axis=1))
        left = start + matched_probes[rows]
        yield left[left < right], right[left < right]


def _group_near_duplicates(
    documents: DataFrame, shingle: int, max_distance: int, table_rows: int
) -> DataFrame:
    fingerprint_col = fingerprint(
        documents.sparkSession, document_text(), shingle
    ).alias("fingerprint")
    fingerprints_df = documents.select(document_id(), _text_hash(), fingerprint_col)
    fingerprints_df = materialize(
        fingerprints_df.withColumn("serial", monotonically_increasing_id())
    )
    clustered_df = salted_join(
        fingerprints_df,
        cluster_fingerprints(fingerprints_df, max_distance, table_rows),
        "fingerprint",
        spread_by="serial",
    )
    clustered_df = clustered_df.withColumn("root", coalesce("root", "fingerprint"))
    grouped_df = with_group_summary(
        materialize(clustered_df),
        "root",
        id_sort_key("text_hash", "serial"),
        spread_by="serial",
    )
    return grouped_df.withColumn("kept", col("serial") == col("group_first.serial"))


def _text_hash() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return xxhash64(document_text()).alias("text_hash")


def _fingerprint(text: bytes, shingle: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, SHINGLES_AT_ONCE):
        hash_batch = np.fromiter(
            hashes, "<u8", min(SHINGLES_AT_ONCE, num_shingles - start)
        )
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _partition_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, table_rows: int, checkpoint: Callable
) -> DataFrame:
    """Replicate distinct fingerprints into numbered tables of about ``table_rows``, so every matching pair shares one."""
    bucket_keys = ["mask", "agreed"]
    completed_dfs = []
    pending_df, masks, total_rows = (
        fingerprints_df.withColumn("mask", lit(0).cast("long")),
        [0],
        fingerprints_df.count() * (max_distance + 1),
    )
    while masks:
        refined_masks = map_from_arrays(
            _masks_to_long_array(masks),
            array(
                *(
                    _masks_to_long_array(_refine_mask(mask, max_distance))
                    for mask in masks
                )
            ),
        )
        replicated_df = pending_df.select(
            "fingerprint", explode(refined_masks[col("mask")]).alias("mask")
        )
        replicated_df = replicated_df.withColumn(
            "agreed", col("fingerprint").bitwiseAND(col("mask"))
        )
        oversized_df = checkpoint(
            replicated_df.groupBy(*bucket_keys)
            .count()
            .filter(col("count") > table_rows)
        )
        rows_by_mask = dict(oversized_df.groupBy("mask").sum("count").collect())
        masks, total_rows = list(rows_by_mask), total_rows + max_distance * sum(
            rows_by_mask.values()
        )
        if masks:
            oversized_keys_df = broadcast_if_small(oversized_df.select(*bucket_keys))
            pending_df = checkpoint(
                replicated_df.join(
                    oversized_keys_df, bucket_keys, "left_semi"
                ).distinct()
            )
            replicated_df = replicated_df.join(
                oversized_keys_df, bucket_keys, "left_anti"
            )
        completed_dfs.append(replicated_df)
    num_tables = 2 * total_rows // table_rows + 1
    return union_all(completed_dfs).select(
        pmod(xxhash64(*bucket_keys), lit(num_tables)).alias("table"), "fingerprint"
    )


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Split the bits outside ``mask`` round-robin into ``max_distance + 1`` sets and return the mask extended by each."""
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [
        mask | sum(free_bits[offset :: max_distance + 1])
        for offset in range(max_distance + 1)
    ]


def _masks_to_long_array(masks: Sequence[int]) -> Column:
    """Convert bitmasks to an array column of signed longs."""
    return array(
        *(
            lit((mask + (1 << 63)) % (1 << 64) - (1 << 63)).cast("long")
            for mask in masks
        )
    )


def _spanning_forest(fingerprints: np.ndarray, max_distance: int) -> pa.Table:
    unsigned = fingerprints.view(np.uint64)
    roots = np.arange(len(fingerprints))
    for left, right in iter_candidate_pairs(unsigned, max_distance):
        is_match = np.bitwise_count(unsigned[left] ^ unsigned[right]) <= max_distance
        union_sets(roots, left[is_match], right[is_match])
    is_non_root = fingerprints != fingerprints[roots]
    return pa.table(
        {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
    )
