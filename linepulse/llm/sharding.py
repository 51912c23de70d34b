"""Sharding by balanced label propagation (Ugander and Backstrom, 2013), using only DataFrame operations.

Nodes with edges are initially assigned to shards by hash. Each pass uses joins to count every node's neighbours per
shard and proposes moving the node to the shard with the most. Moves are granted in descending order of gain, as long
as they can be paired with opposite moves or the target is below its quota. Single-node moves cannot reunite a group
that is partly in a full shard, so known groups are then moved as a unit to shards with spare capacity. Isolated nodes
do not affect the edge cut, so they are assigned last and fill every shard exactly to its quota. Only counts, per shard
pair or per shard and group size, are collected to the driver.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count_distinct,
    crc32,
    from_json,
    get,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    stack,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from linepulse.llm.columns import document_id, document_text
from linepulse.session import log
from linepulse.toolkit.salting import number_rows, salted_join, with_group_summary
from linepulse.toolkit.scratch import materialize, working_tables
from linepulse.toolkit.small_tables import create_local_dataframe

MAX_SHARDS = 512
MAX_PASSES = 10
# Stop propagation after this many consecutive passes without reducing the edge cut.
MAX_IDLE_PASSES = 2
UNASSIGNED = -1
ASSIGNMENT_SCHEMA = (
    "size long, home int, start long, stop long, target int, whole boolean"
)


class GroupAssignment(NamedTuple):
    """Assignment of groups ``start`` to ``stop - 1``, among those of a given ``size`` in shard ``home``, to ``target``."""

    size: int
    home: int
    start: int
    stop: int
    target: int
    whole: bool


def shard_documents(
    documents: DataFrame, num_shards: int, passes: int = MAX_PASSES
) -> DataFrame:
    """Assign documents to shards whose row counts differ by at most one, colocating identical texts where they fit.

    Returns one row per input row: ``doc_id``, ``text_bytes``, ``text_crc32``, ``shard`` and ``slot``. Null texts are
    treated as empty, and text length does not affect balancing. Regardless of ``passes``, a group of duplicates is
    split only if it exceeds the shard size, or the capacity left in each shard after placing the unsplit groups.
    Rows with null or duplicate ids get their own slots, in which case assignments depend on read order. Other columns
    are ignored, and empty input gives an empty result. For other kinds of edge, use :func:`partition_graph`.
    """
    binary_text = document_text().cast("binary")
    nodes_df = materialize(
        documents.select(
            document_id(),
            octet_length(binary_text).cast("long").alias("text_bytes"),
            crc32(binary_text).alias("text_crc32"),
            unhex(sha2(binary_text, 256)).alias("digest"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    has_unique_ids = nodes_df.agg(F.count("*") == count_distinct("doc_id")).first()[0]
    nodes_df = nodes_df.withColumn(
        "node", col("doc_id" if has_unique_ids else "serial")
    )
    # Connect each duplicate group as a star centred on its first node, which needs only one edge per member.
    grouped_df = with_group_summary(
        nodes_df.select("node", "digest"), "digest", col("node"), spread_by="node"
    )
    edges_df = grouped_df.select(col("node").alias("a"), col("group_first").alias("b"))
    groups_df = grouped_df.select("node", col("group_first").alias("group"))
    return partition_graph(
        nodes_df.drop("digest", "serial"), edges_df, num_shards, passes, groups_df
    ).drop("node")


def partition_graph(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    num_shards: int,
    passes: int = MAX_PASSES,
    groups_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (contiguous from 0 in each shard) to ``nodes_df``, keeping the edge cut small.

    ``nodes_df`` is keyed by ``node``, and ``edges_df`` has endpoints ``a`` and ``b``. Self-loops, duplicate edges and
    edges to unknown nodes are ignored. Shard sizes differ by at most one. Nodes are moved individually for at most
    ``passes`` passes. ``groups_df``, if given, maps every ``node`` with edges to ``group``, a representative node of
    its connected group. Each group is kept in one shard where possible.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"there must be 1 to {MAX_SHARDS} shards")
    num_nodes = nodes_df.count()
    quotas = [
        num_nodes // num_shards + (shard < num_nodes % num_shards)
        for shard in range(num_shards)
    ]
    with working_tables(nodes_df.sparkSession) as checkpoint:
        both_directions = stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
        adjacency_df = checkpoint(
            edges_df.filter("a != b").select(both_directions).distinct()
        )
        connected_df = nodes_df.select("node").join(
            adjacency_df.select("node").distinct(), "node"
        )
        initial_df = connected_df.withColumn(
            "shard", pmod(xxhash64("node"), lit(num_shards)).cast("int")
        )
        assignments_df, loads = _propagate_labels(
            adjacency_df, checkpoint(initial_df), quotas, passes, checkpoint
        )
        exceeds_quota = any(loads[shard] > quota for shard, quota in enumerate(quotas))
        if groups_df is not None and (
            exceeds_quota or not assignments_df.filter("inside < degree").isEmpty()
        ):
            assignments_df, loads = _colocate_groups(
                checkpoint(
                    assignments_df.select("node", "shard").join(groups_df, "node")
                ),
                quotas,
                checkpoint,
            )
        assignments_df = materialize(assignments_df.select("node", "shard", "inside"))
    return _fill_remaining_slots(nodes_df, assignments_df, loads, quotas)


def _propagate_labels(
    adjacency_df: DataFrame,
    assignments_df: DataFrame,
    quotas: Sequence[int],
    passes: int,
    checkpoint: Callable,
) -> tuple[DataFrame, Counter]:
    """Run label propagation and return the assignment with the smallest edge cut seen, and its node count per shard."""
    best = None
    best_cut = float("inf")
    idle_passes = 0
    for pass_index in range(passes + 1):
        proposals_df = checkpoint(
            _propose_moves(adjacency_df, assignments_df, pass_index)
        )
        loads, requested, cut, total_degree = Counter(), {}, 0, 0
        move_stats_df = proposals_df.groupBy("shard", "target").agg(
            F.count("*"), F.sum("inside"), F.sum("degree")
        )
        for shard, target, count, internal_degree, degree in sorted(
            move_stats_df.collect()
        ):
            loads[shard] += count
            cut = cut + degree - internal_degree
            total_degree = total_degree + degree
            if target != shard:
                requested[shard, target] = count
        log.info(
            "sharding: %d of %d links are cut after %d passes",
            cut // 2,
            total_degree // 2,
            pass_index,
        )
        idle_passes = 0 if cut < best_cut else idle_passes + 1
        if cut < best_cut:
            best, best_cut = (proposals_df, loads), cut
        if cut == 0 or idle_passes == MAX_IDLE_PASSES or pass_index == passes:
            break
        granted = grant_moves(
            requested, [quota - loads[shard] for shard, quota in enumerate(quotas)]
        )
        all_moved_df = proposals_df.select("node", col("target").alias("shard"))
        assignments_df = (
            all_moved_df
            if granted == requested
            else checkpoint(_apply_best_moves(proposals_df, granted, len(quotas)))
        )
    return best


def _propose_moves(
    adjacency_df: DataFrame, assignments_df: DataFrame, pass_index: int
) -> DataFrame:
    """Compute each node's ``degree``, same-shard neighbour count (``inside``), best ``target`` shard and ``gain``."""

    def rank(node_col: str) -> Column:
        return xxhash64(node_col, lit(pass_index)) if pass_index % 2 else col(node_col)

    neighbour_shards_df = assignments_df.select(
        col("node").alias("neighbour"), col("shard").alias("there")
    )
    neighbours_df = salted_join(
        adjacency_df, neighbour_shards_df, "neighbour", spread_by="node"
    )
    # Only move towards lower-ranked neighbours; otherwise two adjacent nodes would swap shards indefinitely.
    votes_df = neighbours_df.groupBy("node", "there").agg(
        F.count("there").alias("votes"),
        bool_or(rank("neighbour") < rank("node")).alias("led"),
    )
    candidate = struct("votes", F.hash("there", lit(pass_index)).alias("lot"), "there")
    node_stats = votes_df.join(assignments_df, "node").groupBy("node", "shard")
    node_stats = node_stats.agg(
        F.sum("votes").alias("degree"),
        F.sum(when(col("there") == col("shard"), col("votes")).otherwise(0)).alias(
            "inside"
        ),
        F.max(when(col("led"), candidate)).alias("offer"),
    )
    gain = zeroifnull("offer.votes") - col("inside")
    target = when(gain > 0, col("offer.there")).otherwise(col("shard"))
    return node_stats.select(
        "node", "shard", "degree", "inside", gain.alias("gain"), target.alias("target")
    )


def grant_moves(
    requested: Mapping[tuple[int, int], int], room: Sequence[int]
) -> dict[tuple[int, int], int]:
    """Return the number of moves allowed per shard pair: swaps first, then up to the spare capacity in ``room``."""
    granted = {
        shard_pair: min(count, requested.get(shard_pair[::-1], 0))
        for shard_pair, count in requested.items()
    }
    room = list(room)
    for (source, target), count in requested.items():
        extra = max(min(count - granted[source, target], room[target]), 0)
        granted[source, target] += extra
        room[target] -= extra
        room[source] += extra
    return granted


def _apply_best_moves(
    proposals_df: DataFrame, granted: Mapping[tuple[int, int], int], num_shards: int
) -> DataFrame:
    ranked_df = number_rows(
        proposals_df.filter("gain > 0"),
        ["shard", "target"],
        -_log2_bucket("gain"),
        "node",
        "turn",
    )
    limits = _long_array_literal(
        [
            granted.get(divmod(pair_index, num_shards), 0)
            for pair_index in range(num_shards * num_shards)
        ]
    )
    is_granted = col("turn") < limits[col("shard") * num_shards + col("target")]
    moved_df = ranked_df.select(
        "node", when(is_granted, col("target")).otherwise(col("shard")).alias("shard")
    )
    return moved_df.union(proposals_df.filter("gain <= 0").select("node", "shard"))


def _colocate_groups(
    members_df: DataFrame, quotas: Sequence[int], checkpoint: Callable
) -> tuple[DataFrame, Counter]:
    """Assign each group to one shard. If it does not fit, mark all but its representative to be evicted first."""
    is_representative = col("node") == col("group")
    groups_df = checkpoint(
        members_df.groupBy("group").agg(
            F.count("*").alias("size"), max_by("shard", is_representative).alias("home")
        )
    )
    group_counts = {
        (size, home): count
        for size, home, count in groups_df.groupBy("size", "home").count().collect()
    }
    plan = pack_groups(group_counts, quotas)
    loads = Counter()
    for assignment in plan:
        loads[assignment.target] += assignment.size * (
            assignment.stop - assignment.start
        )
    numbered_df = number_rows(groups_df, ["size", "home"], lit(0), "group", "turn")
    targets_df = numbered_df.join(
        broadcast(
            create_local_dataframe(members_df.sparkSession, ASSIGNMENT_SCHEMA, plan)
        ),
        ["size", "home"],
    )
    targets_df = checkpoint(
        targets_df.filter("start <= turn AND turn < stop").select(
            "group", "target", "whole"
        )
    )
    moved_df = salted_join(members_df, targets_df, "group", spread_by="node")
    affinity = (col("whole") | is_representative).cast("long")
    return (
        moved_df.select("node", col("target").alias("shard"), affinity.alias("inside")),
        loads,
    )


def pack_groups(
    group_counts: Mapping[tuple[int, int], int], quotas: Sequence[int]
) -> list[GroupAssignment]:
    """Bin-pack groups, counted by size and home shard, largest first. Prefer home shards unless that splits more groups."""
    plans = (
        _build_packing_plan(group_counts, quotas, prefer_home)
        for prefer_home in (True, False)
    )
    return min(plans, key=lambda plan: sum(not assignment.whole for assignment in plan))


def _build_packing_plan(
    group_counts: Mapping[tuple[int, int], int],
    quotas: Sequence[int],
    prefer_home: bool,
) -> list[GroupAssignment]:
    capacity = list(quotas)
    shards = range(len(quotas))
    plan = []
    unassigned = []
    # Reserve one shard per oversized group. Smaller groups use a reserved shard only if they fit nowhere else.
    max_quota = max(quotas)
    oversized_homes = [
        home
        for (size, home), count in group_counts.items()
        if size > max_quota
        for _ in range(count)
    ]
    reserved = set(
        sorted(shards, key=lambda shard: shard not in oversized_homes)[
            : len(oversized_homes)
        ]
    )
    for (size, home), count in sorted(group_counts.items(), reverse=True):
        num_assigned = 0
        for target in sorted(
            shards,
            key=lambda shard: (
                shard in reserved,
                prefer_home and shard != home,
                capacity[shard],
            ),
        ):
            if num_to_assign := min(count - num_assigned, capacity[target] // size):
                plan.append(
                    GroupAssignment(
                        size,
                        home,
                        num_assigned,
                        num_assigned + num_to_assign,
                        target,
                        True,
                    )
                )
                capacity[target] -= num_to_assign * size
                num_assigned += num_to_assign
        unassigned += [
            (size, home, group_index) for group_index in range(num_assigned, count)
        ]
    for size, home, group_index in unassigned:
        target = max(shards, key=capacity.__getitem__)
        plan.append(
            GroupAssignment(size, home, group_index, group_index + 1, target, False)
        )
        capacity[target] -= size
    return plan


def _fill_remaining_slots(
    nodes_df: DataFrame,
    assignments_df: DataFrame,
    loads: Counter,
    quotas: Sequence[int],
) -> DataFrame:
    """Assign slots to connected nodes, then fill free slots with isolated nodes and the least connected overflow nodes."""
    df = (
        nodes_df.drop("shard", "slot")
        .select("node", struct("*").alias("given"))
        .join(assignments_df, "node", "left")
    )
    df = df.fillna({"shard": UNASSIGNED, "inside": 0})
    df = number_rows(df, ["shard"], -_log2_bucket("inside"), "node", "slot")

    free_slots = [max(quota - loads[shard], 0) for shard, quota in enumerate(quotas)]
    overflow = [max(loads[shard] - quota, 0) for shard, quota in enumerate(quotas)]
    overflow_starts = _long_array_literal(
        list(accumulate(overflow, initial=sum(quotas) - loads.total()))
    )
    free_stops = _long_array_literal(list(accumulate(free_slots)))
    limits = _long_array_literal(quotas)

    shard = col("shard")
    slot = col("slot")
    fill_index = col("turn")
    overflow_offset = slot - get(limits, shard)
    evicted_index = when(
        overflow_offset >= 0, get(overflow_starts, shard) + overflow_offset
    )
    df = df.withColumn("turn", when(shard == UNASSIGNED, slot).otherwise(evicted_index))
    target_shard = F.size(F.filter(free_stops, lambda stop: stop <= fill_index))
    df = df.withColumn(
        "shard", when(fill_index.isNull(), shard).otherwise(target_shard)
    )
    return df.select(
        "given.*",
        "shard",
        coalesce(limits[shard] - (free_stops[shard] - fill_index), slot).alias("slot"),
    )


def _log2_bucket(count: str) -> Column:
    return ceil(log2(col(count) + 1))


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant array column from a single Spark literal, regardless of its length."""
    return from_json(lit(str(list(values))), "array<bigint>")
