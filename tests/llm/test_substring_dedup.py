import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linepulse.llm import parcels, substring_dedup
from linepulse.llm.substring_dedup import CountMinSketch, remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_rows, documents


def summary(result_df):
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            brute_force.sha256(" ".join(brute_force.split_words(row.text))),
        )
        for row in result_df.collect()
    )


def test_keeps_first_occurrence_and_preserves_surrounding_whitespace(spark):
    rows = [(2, "é\ta b c\nz"), (1, "a b c d a b c"), (3, "w w w w w"), (4, "a b")]
    results = {
        row.doc_id: row
        for row in remove_duplicate_substrings(
            documents(spark, rows), window=3
        ).collect()
    }
    assert {doc_id: row.text for doc_id, row in results.items()} == {
        1: "a b c d ",
        2: "é\t\nz",
        3: "w ",
        4: "a b",
    }
    assert [tuple(span) for span in results[2].spans] == [(3, 8)]


@pytest.mark.parametrize("window", [1, 6, 20])
def test_matches_brute_force_with_small_block_and_task_sizes(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, text)
        for doc_id, text in make_edge_case_rows()
        if window > 1 or doc_id not in (31, None)
    ]
    rows += [
        (500 - n, " ".join(rng.choices("abc", k=rng.randrange(60)))) for n in range(200)
    ]
    result_df = remove_duplicate_substrings(
        documents(spark, rows), window, block_bytes=2000, task_windows=5000
    )
    assert summary(result_df) == brute_force.remove_repeated_spans(rows, window)


def test_sketch_flags_all_duplicate_windows_with_few_false_positives():
    texts = [" ".join(f"w{n}x{word}" for word in range(500)) for n in [*range(20), 0]]
    batch = pa.record_batch({"doc_id": list(range(21)), "text": texts})
    blocks = [
        block.append_column("block", [n])
        for n, block in enumerate(substring_dedup._pack_blocks(1, [batch]))
    ]
    sketch = CountMinSketch(20, width=8 * 21 * 500, strip=1 << 20)
    (responses,) = sketch.merge([pa.concat_batches(list(sketch.count(blocks)))])
    responses_by_block = pa.array(
        [
            [response for response in responses.to_pylist() if response["block"] == n]
            for n in range(21)
        ]
    )
    joined_blocks = [
        block.append_column("answers", responses_by_block[n : n + 1])
        for n, block in enumerate(blocks)
    ]
    original_hits, *unique_hits, duplicate_hits = (
        len(parcels.delta_decode(block["suspects"])[0])
        for block in sketch.estimate(joined_blocks)
    )
    assert original_hits == duplicate_hits == 481 and sum(unique_hits) < 0.03 * 19 * 481


def test_all_passes_reuse_single_text_shuffle(spark):
    result_df = remove_duplicate_substrings(documents(spark, make_edge_case_rows()))
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert (
        plan.count("FileScan parquet") == 1
        and "Broadcast" not in plan
        and "hashpartitioning" not in plan
    )


@pytest.mark.parametrize(
    ("partitions", "each"), [(1, 12), (12, 1), (3, 4), (4, 3), (3, 1)]
)
def test_blocks_get_unique_slots_and_are_balanced_across_partitions(
    spark, partitions, each
):
    num_blocks = partitions * each
    blocks_df = spark.range(0, num_blocks, numPartitions=partitions).selectExpr(
        "monotonically_increasing_id() AS block"
    )
    assigned_df = substring_dedup._BlockSlotLayout(num_blocks, partitions).seated(
        blocks_df
    )
    slots, partition_ids = zip(
        *assigned_df.selectExpr("seat", "spark_partition_id()").collect()
    )
    partition_sizes = Counter(partition_ids)
    assert len(set(slots)) == num_blocks and len(set(partition_sizes.values())) == 1
    assert len(partition_sizes) == min(
        num_blocks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(0, 2**30 - 1) | st.integers(0, 40_000)).map(sorted),
        min_size=1,
    )
)
def test_packed_arrays_decode_in_any_order(runs):
    sizes = np.array([len(run) for run in runs])
    expected_values = sum(runs[::-1], [])
    values = np.array(sum(runs, []), np.int64)
    offsets = np.cumsum([0, *sizes])
    decoded_values, decoded_offsets = parcels.delta_decode(
        parcels.delta_encode(values, offsets)[::-1]
    )
    assert (decoded_values.tolist(), np.diff(decoded_offsets).tolist()) == (
        expected_values,
        sizes[::-1].tolist(),
    )
    assert parcels.unpack_values(parcels.pack_values(values, offsets)[1:], "i8")[
        0
    ].tolist() == sum(runs[1:], [])
    flags = parcels.unpack_flags(
        parcels.pack_flags(values % 2 == 1, sizes)[::-1], sizes[::-1]
    )
    assert flags.tolist() == [value % 2 == 1 for value in expected_values]
