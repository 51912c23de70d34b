"""Connected components for graphs of any size or topology.

While there are too many edges for one task, each node is contracted into the first of itself and its neighbours in a
new random ordering. Each pass shrinks every component by a constant factor, including long chains and large stars
(randomised contraction; Bögeholz, Brand and Todor, 2020). The remaining edges are processed in memory by union-find.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from linepulse.llm.workers import prepare_workers
from linepulse.toolkit.salting import salted_join
from linepulse.toolkit.scratch import materialize, working_tables

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, task_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-isolated ``node`` with the ``root`` of its component.

    ``edges`` has long columns ``a`` and ``b``. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    spark = edges.sparkSession
    prepare_workers(spark)
    with working_tables(spark) as checkpoint:
        parent_maps, edges = [], checkpoint(_normalize_edges(edges))
        while edges.count() > task_edges:
            parent_maps.append(
                checkpoint(_choose_parents(edges, seed=len(parent_maps)))
            )
            for _ in range(2):
                merged = salted_join(
                    edges,
                    parent_maps[-1].withColumnRenamed("node", "a"),
                    "a",
                    spread_by="b",
                )
                edges = checkpoint(
                    merged.select(
                        col("b").alias("a"), col("parent").alias("b")
                    ).distinct()
                )
            edges = checkpoint(_normalize_edges(edges))
        roots = edges.coalesce(1).mapInArrow(
            _find_local_components, "node long, root long"
        )
        for parents in reversed(parent_maps):
            with_roots = salted_join(
                parents,
                roots.withColumnRenamed("node", "parent"),
                "parent",
                spread_by="node",
            )
            roots = checkpoint(
                with_roots.select("node", coalesce("root", "parent").alias("root"))
            )
        return materialize(roots)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of ``left[i]`` and ``right[i]`` in place. ``roots`` maps each member to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    parent = when(
        xxhash64("a", lit(seed)) < xxhash64("b", lit(seed)), col("a")
    ).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), parent.alias("parent")
    )
    return candidates.groupBy("node").agg(
        min_by("parent", xxhash64("parent", lit(seed))).alias("parent")
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.column_stack((batch["a"], batch["b"])) for batch in batches]:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints).ravel(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_sets(roots, node_indices[0::2], node_indices[1::2])
        yield pa.record_batch([nodes, nodes[roots]], ["node", "root"])
