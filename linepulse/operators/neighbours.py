"""Approximate nearest neighbour search over all symptom vectors, scaling linearly with the number of vectors.

Each vector gets a bit signature recording which side of each random hyperplane it lies on. Spark sorts by signature
to co-locate similar vectors (an LSH forest; Bawa, Condie and Ganesan, 2005), and each chunk of consecutive rows is
searched independently. Sorting avoids oversized hash buckets, even with many duplicate vectors. A single ordering
separates some true neighbours, so each iteration adds two more orderings and checks the two-hop neighbours of lists
that just improved. This repeats until recall, estimated from an exact search for a sample, reaches the target.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    ifnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from linepulse.families import SEED
from linepulse.functions.vectors import DIMENSIONS, is_valid_embedding, squared_distance
from linepulse.toolkit.frames import top_n_per_group, union_all
from linepulse.toolkit.scratch import materialize, scratch_scope, working_tables
from linepulse.toolkit.small_tables import pin

NEIGHBOURS = 5
TARGET_RECALL = 0.95
SAMPLE_SIZE = 400
PLANES = 192
ORDERINGS_AT_ONCE, MOST_ORDERINGS = 2, 512
RUN_ROWS = 32_768
CELL_ROWS, CELLS_SEARCHED = 64, 8
DISTANCES_AT_ONCE = 2_000_000

_PAIRS = "vector_id BIGINT, neighbour_id BIGINT, squared_distance DOUBLE"

# Pickle this small module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecallNotReachedError(RuntimeError):
    """Raised when the search does not reach the target recall."""


def find_approx_neighbours(
    vectors: DataFrame, count: int = NEIGHBOURS, target_recall: float = TARGET_RECALL
) -> DataFrame:
    """Find each valid vector's ``count`` approximate nearest neighbours in its family, ranked by exact distance.

    Raises :class:`RecallNotReachedError` unless the estimated recall reaches the target and every neighbour list is
    as complete as the family size allows.
    """
    valid_df = vectors.filter(is_valid_embedding(col("embedding"))).select(
        "vector_id", "family", "embedding"
    )
    family_size = col("count")
    sums = (
        zeroifnull(F.sum(expr))
        for expr in (family_size, family_size * least(family_size - 1, lit(count)))
    )
    num_vectors, num_expected_pairs = (
        valid_df.groupBy("family").count().agg(*sums).first()
    )
    sample = valid_df.sample(
        min(1.0, SAMPLE_SIZE / max(num_vectors, 1)), seed=SEED
    ).toArrow()
    radii = _compute_exact_radii(valid_df, sample, count)
    with working_tables(vectors.sparkSession) as checkpoint:
        previous = current = None
        for start in range(0, MOST_ORDERINGS, ORDERINGS_AT_ONCE):
            with scratch_scope(vectors.sparkSession):
                pairs = _generate_candidate_pairs(
                    valid_df,
                    num_vectors,
                    sample,
                    range(start, start + ORDERINGS_AT_ONCE),
                    count,
                )
                if current is not None:
                    pairs = union_all(
                        [
                            pairs,
                            current,
                            _find_two_hop_neighbours(
                                valid_df, current, previous, count
                            ),
                        ]
                    )
                previous, current = current, checkpoint(_nearest(pairs, count))
            recall = _recall(current, radii)
            if recall >= target_recall and current.count() == num_expected_pairs:
                return materialize(current)
    raise RecallNotReachedError(
        f"after {MOST_ORDERINGS} orderings, recall is {recall:.3f} or some lists are short"
    )


def _find_two_hop_neighbours(
    vectors: DataFrame, current: DataFrame, earlier: DataFrame | None, count: int
) -> DataFrame:
    """Return the neighbours of each vector's newly added neighbours that are close enough to enter its top ``count``.

    All joins are hinted as sort-merge joins. Spark estimates an array's size as a single element, so it would
    otherwise treat the embeddings as a small table and broadcast them.
    """
    pair_key = ["vector_id", "neighbour_id"]

    def join_embeddings(id_col: str, df: DataFrame) -> DataFrame:
        embeddings = vectors.select(
            col("vector_id").alias(id_col), col("embedding").alias(f"{id_col}_at")
        )
        return df.join(embeddings.hint("merge"), id_col)

    kth_distance = F.max(when(col("neighbour_rank") == count, col("squared_distance")))
    neighbours = current.withColumn(
        "reach",
        ifnull(kth_distance.over(Window.partitionBy("vector_id")), lit(float("inf"))),
    )
    new_neighbours = (
        neighbours
        if earlier is None
        else neighbours.join(earlier.hint("merge"), pair_key, "left_anti")
    )
    # Attach embeddings before the self-join so that each is shuffled once per neighbour, not once per candidate.
    first_hop = join_embeddings(
        "vector_id",
        new_neighbours.selectExpr("vector_id", "neighbour_id AS via", "reach"),
    )
    second_hop = join_embeddings(
        "neighbour_id", current.selectExpr("vector_id AS via", "neighbour_id")
    )
    candidates = first_hop.join(second_hop.hint("merge"), "via").filter(
        "vector_id != neighbour_id"
    )
    distance = squared_distance(col("vector_id_at"), col("neighbour_id_at"))
    return candidates.filter(distance <= col("reach")).select(
        *pair_key, distance.alias("squared_distance")
    )


def _nearest(pairs: DataFrame, count: int) -> DataFrame:
    """Select each vector's ``count`` nearest distinct candidates. Each ordering contributes at most ``count``."""
    candidates = sort_array(collect_set(struct("squared_distance", "neighbour_id")))
    candidate_lists = pairs.groupBy("vector_id").agg(candidates.alias("offers"))
    # Deduplicate by ID: NumPy and Spark round sums differently, so one neighbour can appear with two distances.
    deduplicated = F.expr(
        "filter(offers, (offer, at) -> array_position(offers.neighbour_id, offer.neighbour_id) = at + 1)"
    )
    ranked_df = candidate_lists.select(
        "vector_id", posexplode(F.slice(deduplicated, 1, count)).alias("place", "pair")
    )
    return ranked_df.selectExpr(
        "vector_id",
        "place + 1 AS neighbour_rank",
        "pair.neighbour_id",
        "pair.squared_distance",
    )


def _generate_candidate_pairs(
    vectors: DataFrame, num_vectors: int, sample: pa.Table, orderings: range, count: int
) -> DataFrame:
    schema = "vector_id BIGINT, family STRING, embedding ARRAY<FLOAT>, ordering BIGINT, signature BINARY"
    signatures = vectors.mapInArrow(
        partial(
            _compute_signatures, sample=_Vectors.of(sample).points, orderings=orderings
        ),
        schema,
    )
    sort_key = ["family", "ordering", "signature", "vector_id"]
    max_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        1, min(max_partitions, num_vectors * len(orderings) // (RUN_ROWS // 2))
    )
    # Materialize first, or sampling the range partition bounds would compute every signature a second time.
    return (
        materialize(signatures)
        .repartitionByRange(num_partitions, *sort_key)
        .sortWithinPartitions(*sort_key)
        .mapInArrow(partial(_search_approx, count=count), _PAIRS)
    )


def _compute_exact_radii(vectors: DataFrame, sample: pa.Table, count: int) -> DataFrame:
    """Compute each sampled vector's exact k-NN radius (as a squared distance) in a single scan of all vectors."""
    pairs = vectors.mapInArrow(
        partial(_search_exact, sample=sample, count=count), _PAIRS
    )
    nearest = top_n_per_group(
        pairs, ["vector_id"], ["squared_distance"], count, "place"
    )
    radii = nearest.groupBy("vector_id").agg(
        F.max("squared_distance").alias("radius"), F.count("*").alias("places")
    )
    return pin(radii).table


def _recall(neighbours: DataFrame, radii: DataFrame) -> float:
    """Compute recall on the sample. Unfilled neighbour slots count as misses."""
    hits = (
        neighbours.join(broadcast(radii), "vector_id")
        .filter("squared_distance <= radius * (1 + 1e-12)")
        .count()
    )
    num_expected_pairs = radii.agg(F.sum("places")).first()[0]
    return hits / num_expected_pairs if num_expected_pairs else 1.0


class _Vectors:
    """A batch of vector IDs and embeddings, stored as NumPy arrays."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points

    @classmethod
    def of(cls, rows: pa.Table) -> "_Vectors":
        values = rows["embedding"].combine_chunks().flatten().to_numpy()
        return cls(
            rows["vector_id"].to_numpy(),
            values.astype(np.float64).reshape(-1, DIMENSIONS),
        )

    def take(self, places: np.ndarray) -> "_Vectors":
        return _Vectors(self.ids[places], self.points[places])


def _iter_family_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Buffer a partition's batches into chunks of about :data:`RUN_ROWS` rows and yield them split by family."""

    def split_by_family(buffer: list[pa.RecordBatch]) -> Iterator[pa.Table]:
        rows = pa.Table.from_batches(buffer)
        return (
            rows.filter(pc.field("family") == family)
            for family in rows["family"].unique()
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= RUN_ROWS:
            yield from split_by_family(buffer)
            buffer = []
    if buffer:
        yield from split_by_family(buffer)


def _nearest_indices(
    queries: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each query's ``count`` nearest candidates, or of all candidates if there are fewer."""
    k = min(count, len(candidates))
    squared_norms = (candidates**2).sum(axis=1)
    query_chunks = np.array_split(
        queries, 1 + len(queries) * len(candidates) // DISTANCES_AT_ONCE
    )
    return np.concatenate(
        [
            np.argpartition(squared_norms - 2 * chunk @ candidates.T, k - 1)[
                :, :k
            ].copy()
            for chunk in query_chunks
        ]
    )


def _select_nearest_pairs(
    queries: _Vectors, probes: Iterable[tuple[np.ndarray, _Vectors]], count: int
) -> pa.RecordBatch:
    """Return each query's nearest neighbours with exact squared distances, excluding self-matches.

    Each probe is a tuple of query indices and the candidates to compare them with.
    """
    distances = np.full((len(queries.ids), count), np.inf)
    neighbours = np.zeros(distances.shape, np.int64)
    for indices, candidates in probes:
        query_batch = queries.take(indices)
        nearest = candidates.take(
            _nearest_indices(query_batch.points, candidates.points, count + 1)
        )
        new_distances = ((query_batch.points[:, None] - nearest.points) ** 2).sum(
            axis=2
        )
        merged_distances = np.hstack(
            [
                distances[indices],
                np.where(
                    nearest.ids == query_batch.ids[:, None], np.inf, new_distances
                ),
            ]
        )
        top_k = np.argsort(merged_distances)[:, :count]
        distances[indices] = np.take_along_axis(merged_distances, top_k, axis=1)
        neighbours[indices] = np.take_along_axis(
            np.hstack([neighbours[indices], nearest.ids]), top_k, axis=1
        )
    is_filled = np.isfinite(distances)
    columns = [
        np.repeat(queries.ids, is_filled.sum(axis=1)),
        neighbours[is_filled],
        distances[is_filled],
    ]
    return pa.record_batch(
        columns, names=["vector_id", "neighbour_id", "squared_distance"]
    )


def _search_chunk(run: _Vectors, count: int, seed: int) -> pa.RecordBatch:
    """Partition a chunk into Voronoi cells around random pivots and probe the cells nearest to each vector."""
    _, unique_indices, group_ids = np.unique(
        run.points, axis=0, return_index=True, return_inverse=True
    )
    pivots = run.points[
        np.random.default_rng(seed).choice(
            unique_indices, 1 + len(unique_indices) // CELL_ROWS, replace=False
        )
    ]
    # Keep at most count + 1 duplicates of a vector as candidates: enough to fill a list without the self-match.
    group_order = np.argsort(group_ids, kind="stable")
    duplicate_rank = np.arange(len(group_ids)) - np.searchsorted(
        group_ids[group_order], group_ids[group_order]
    )
    candidates = run.take(group_order[duplicate_rank <= count])
    cell_ids = _nearest_indices(candidates.points, pivots, 1)[:, 0]
    probe_mask = np.zeros((len(pivots), len(group_ids)), bool)
    np.put_along_axis(
        probe_mask.T, _nearest_indices(run.points, pivots, CELLS_SEARCHED), True, axis=1
    )
    probes = (
        (np.flatnonzero(probe_mask[cell]), candidates.take(cell_ids == cell))
        for cell in np.unique(cell_ids)
    )
    return _select_nearest_pairs(run, probes, count)


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], sample: np.ndarray, orderings: range
) -> Iterator[pa.RecordBatch]:
    """Yield each vector with its LSH signature, once per ordering. Each hyperplane bisects a sampled vector pair."""
    for batch in batches:
        points = _Vectors.of(pa.table(batch)).points
        for ordering in orderings:
            left, right = sample[
                np.random.default_rng(ordering).integers(len(sample), size=(2, PLANES))
            ]
            bits = (
                points @ (left - right).T
                > ((left - right) * (left + right)).sum(axis=1) / 2
            )
            packed = pa.py_buffer(np.packbits(bits, axis=1).tobytes())
            signatures = pa.Array.from_buffers(
                pa.binary(PLANES // 8), len(batch), [None, packed]
            ).cast(pa.binary())
            batch_with_ordering = batch.append_column(
                "ordering", pa.repeat(ordering, len(batch))
            )
            yield batch_with_ordering.append_column("signature", signatures)


def _search_approx(
    batches: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_family_chunks(batches):
        for ordering in chunk["ordering"].unique().to_pylist():
            yield _search_chunk(
                _Vectors.of(chunk.filter(pc.field("ordering") == ordering)),
                count,
                ordering,
            )


def _search_exact(
    batches: Iterable[pa.RecordBatch], sample: pa.Table, count: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_family_chunks(batches):
        queries = _Vectors.of(sample.filter(pc.field("family") == chunk["family"][0]))
        yield _select_nearest_pairs(
            queries, [(np.arange(len(queries.ids)), _Vectors.of(chunk))], count
        )
