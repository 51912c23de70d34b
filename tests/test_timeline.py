import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, lit, pmod

from linepulse.toolkit.blocks import SAMPLES_PER_BLOCK
from linepulse.toolkit.small_tables import create_local_dataframe
from linepulse.toolkit.succession import with_last_accepted
from linepulse.toolkit.timeline import (
    BoundedWindowColumns,
    Timeline,
    following,
    aggregate_over_key,
    preceding,
)
from tests.comparing import assert_same_rows

SCHEMA = "key STRING, time INT, id INT, value BIGINT"


def _rows(stuck_clock: bool = False, copies: int = 3) -> list[tuple]:
    rng = random.Random(1)
    keys = (
        ["hot"] * 500
        + ["warm"] * 70
        + [f"cold {i % 20}" for i in range(150)]
        + ["alone"]
    )
    rows = [
        (key, 0 if stuck_clock else rng.randrange(60), id_, rng.randrange(100))
        for id_, key in enumerate(keys)
    ]
    return rows + rows[::7] + [rows[3]] * copies


def _group_histories(rows) -> list[list[tuple]]:
    histories = defaultdict(list)
    for row in sorted(set(rows)):
        histories[row[0]].append(row)
    return list(histories.values())


def _make_timeline(spark, rows, **options) -> Timeline:
    return Timeline.of(
        create_local_dataframe(spark, SCHEMA, rows),
        ["key"],
        ["time", "id"],
        distinct=True,
        **options,
    )


@pytest.fixture(params=["whole", "cut", "stuck clock", "many copies"])
def rows(request):
    if request.param != "whole":
        request.getfixturevalue("small_blocks")
    return _rows(
        stuck_clock=request.param == "stuck clock",
        copies=400 if request.param == "many copies" else 3,
    )


def test_bounded_windows_span_block_boundaries(spark, rows):
    def build_columns(window):
        return {
            "back": F.sum("value").over(window.rowsBetween(-9, 0)),
            "ahead": lead("value", 2).over(window),
        }

    expected = [
        (
            *row,
            sum(window_row[3] for window_row in history[max(0, i - 9) : i + 1]),
            history[i + 2][3] if history[i + 2 :] else None,
        )
        for history in _group_histories(rows)
        for i, row in enumerate(history)
    ]
    assert_same_rows(
        _make_timeline(
            spark, rows, nearby=BoundedWindowColumns(build_columns, before=9, after=2)
        )
        .rows()
        .collect(),
        expected,
    )


def test_removes_only_exact_duplicates(spark):
    rows = [("key", 0, 0, None), ("key", 0, 0, 1), ("key", 0, 1, 1), ("other", 0, 1, 1)]
    window_columns = BoundedWindowColumns(
        lambda window: {"place": F.row_number().over(window)}
    )
    expected = [
        (*row, row_number) for row, row_number in zip(rows, [1, 2, 3, 1], strict=True)
    ]
    assert_same_rows(
        _make_timeline(spark, rows * 3, nearby=window_columns).rows().collect(),
        expected,
    )


def test_aggregates_span_block_boundaries(spark, rows):
    aggregates = {
        "so_far": preceding("sum", "value"),
        "to_come": following("min", "value"),
        "top": aggregate_over_key("max", "value"),
    }
    expected = [
        (*row, sum(values[:i]), min(values[i + 1 :], default=None), max(values))
        for history in _group_histories(rows)
        for values in [[history_row[3] for history_row in history]]
        for i, row in enumerate(history)
    ]
    assert_same_rows(
        _make_timeline(spark, rows).accumulate(**aggregates).rows().collect(), expected
    )


def test_with_last_accepted_matches_sequential_loop(spark, rows):
    expected = []
    for history in _group_histories(rows):
        last_accepted = None
        for row in history:
            expected.append((row[2], last_accepted[2] if last_accepted else None))
            if last_accepted is None or (row[3] - last_accepted[3]) % 100 in (1, 2, 3):
                last_accepted = row

    def should_accept(last_accepted, row):
        return last_accepted.isNull() | pmod(
            row["value"] - last_accepted["value"], lit(100)
        ).between(1, 3)

    assert_same_rows(
        with_last_accepted(_make_timeline(spark, rows), should_accept)
        .select("id", "incumbent.id")
        .collect(),
        expected,
    )


@pytest.mark.parametrize("stuck_clock", [False, True])
def test_skewed_key_is_split_into_bounded_blocks(spark, small_blocks, stuck_clock):
    timeline = _make_timeline(spark, _rows(stuck_clock))
    block_sizes = timeline.blocked.groupBy(*timeline.partition).count().collect()
    assert max(row["count"] for row in block_sizes) <= 100


def test_small_keys_are_not_split(spark):
    assert not _make_timeline(spark, _rows()).is_cut


def test_window_extending_beyond_adjacent_block_raises(spark):
    with pytest.raises(ValueError, match="at most"):
        _make_timeline(
            spark,
            _rows(),
            nearby=BoundedWindowColumns(
                lambda window: {}, before=SAMPLES_PER_BLOCK + 1
            ),
        )


def test_with_last_accepted_does_not_depend_on_executor_cache(spark, small_blocks):
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persistent_rdds())
    result_df = with_last_accepted(
        _make_timeline(spark, _rows()), lambda last_accepted, row: row["value"] > 90
    )
    assert set(get_persistent_rdds()) <= initial_rdd_ids
    assert result_df.inputFiles() and result_df.count() == len(set(_rows()))


def test_accepted_rows_per_block_can_exceed_page_size(spark):
    timeline = _make_timeline(spark, [("key", i, i, 0) for i in range(1000)])
    result_df = with_last_accepted(
        timeline, lambda last_accepted, row: lit(True)
    ).select("id", "incumbent.id")
    assert_same_rows(
        result_df.collect(), [(i, i - 1 if i else None) for i in range(1000)]
    )
