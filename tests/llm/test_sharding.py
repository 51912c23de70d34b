import random
from collections import Counter

import pytest

from linepulse.llm.sharding import (
    grant_moves,
    pack_groups,
    partition_graph,
    shard_documents,
)
from linepulse.toolkit.small_tables import create_local_dataframe
from tests.llm.corpora import make_edge_case_rows, documents


def assert_balanced_shards(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    counts = [sizes[shard] for shard in range(num_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }


def test_colocates_duplicates_regardless_of_input_partitioning(spark):
    rows = [(n, f"text {n % 60 if n < 200 else n}") for n in range(1003)]
    assignments, rerun_assignments = (
        sorted(shard_documents(documents(spark, rows, num_partitions), 8).collect())
        for num_partitions in (1, 4)
    )
    assert_balanced_shards(assignments, 8)
    assert assignments == rerun_assignments and len(
        {(row.text_crc32, row.shard) for row in assignments}
    ) == len({text for _, text in rows})


def test_oversized_group_fills_a_shard_and_edge_case_rows_are_assigned(spark):
    rows = make_edge_case_rows() + [
        (100 + n, "hot" if n % 3 == 0 else f"text {n}") for n in range(600)
    ]
    assignments = shard_documents(documents(spark, rows), 16).collect()
    assert_balanced_shards(assignments, 16)
    assert Counter(row.doc_id for row in assignments) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert (
        max(Counter(row.shard for row in assignments if row.text_bytes == 3).values())
        >= len(rows) // 16 - 3
    )


def test_small_groups_are_not_split_under_heavy_skew(spark):
    group_sizes = [2000, 300, 200, 30, 30, *[3] * 100, *[2] * 700, *[1] * 1740]
    texts = [
        f"text {group}" for group, size in enumerate(group_sizes) for _ in range(size)
    ]
    random.Random(0).shuffle(texts)
    assignments = shard_documents(documents(spark, enumerate(texts)), 16).collect()
    assert_balanced_shards(assignments, 16)
    assert sorted(row.doc_id for row in assignments) == list(range(len(texts)))
    shards_per_text = Counter(
        text for text, _ in {(texts[row.doc_id], row.shard) for row in assignments}
    )
    assert [text for text, num_shards in shards_per_text.items() if num_shards > 1] == [
        "text 0"
    ]


def test_finds_communities_when_every_node_has_edges(spark):
    rng = random.Random(0)
    edges = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(400)
        for _ in range(5)
    ]
    edges_df = create_local_dataframe(
        spark, "a long, b long", [*edges, (1, 999), (None, 2)]
    )
    assignments = partition_graph(
        spark.range(400).toDF("node"), edges_df, 4, passes=5
    ).collect()
    assert_balanced_shards(assignments, 4)
    shard_by_node = {row.node: row.shard for row in assignments}
    assert len(shard_by_node) == 400 and sum(
        shard_by_node[a] != shard_by_node[b] for a, b in edges
    ) < 0.3 * len(edges)


def test_moves_are_limited_to_swaps_and_spare_capacity():
    assert grant_moves({(0, 1): 9, (1, 0): 4, (2, 1): 5}, room=[0, 7, 0]) == {
        (0, 1): 9,
        (1, 0): 4,
        (2, 1): 2,
    }
    assert grant_moves({(0, 1): 9, (1, 0): 4}, room=[3, -3]) == {(0, 1): 4, (1, 0): 4}


@pytest.mark.parametrize(
    ("counts", "quotas", "split"),
    [
        ({(160, 0): 1, (60, 0): 4}, [100] * 4, [160]),
        ({(50, 0): 1, (50, 1): 1, (34, 0): 1, (33, 1): 2}, [100] * 2, []),
        ({(6, 0): 3, (2, 0): 1}, [10] * 2, [6]),
    ],
)
def test_splits_group_only_when_capacity_is_insufficient(counts, quotas, split):
    plan = pack_groups(counts, quotas)
    assert [allocation.size for allocation in plan if not allocation.whole] == split
    assert (
        Counter(
            (allocation.size, allocation.home)
            for allocation in plan
            for _ in range(allocation.start, allocation.stop)
        )
        == counts
    )


def test_rejects_invalid_shard_count(spark):
    with pytest.raises(ValueError, match="shards"):
        partition_graph(
            spark.range(1).toDF("node"),
            create_local_dataframe(spark, "a long, b long"),
            0,
        )
