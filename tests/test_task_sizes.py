"""Test that task count grows with table size while task size stays bounded, even with few shuffle partitions."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from linepulse.families import FAMILIES
from linepulse.operators import history
from linepulse.plans import fleet, trends, trends_sql
from linepulse.sources.tables import read_fleet
from linepulse.toolkit.timeline import Timeline
from tests.building import at, series, write_table
from tests.comparing import assert_matches_sql, assert_same_rows

TASK_ROWS = 150


def _write_histories(data, num_duplicates: int = 1):
    """Write 2,400 synthetic readings with declining signals per family.

    A quarter share one device ID, and the first reading is written ``num_duplicates`` extra times.
    """
    rng = random.Random(1)
    history_lengths = {"default": 600} | {f"box {i}": 12 for i in range(150)}
    steps = [
        (device_id, step)
        for device_id, length in history_lengths.items()
        for step in range(length)
    ]
    for family in FAMILIES:
        rows = [
            {
                "reading_id": id_,
                "device_id": device_id,
                "measured_at": at(hours=step),
                "health_score": 1,
            }
            | {feature: rng.randrange(100) for feature in family.features}
            | {family.signal: family.threshold + 8 - step % 12 + rng.random()}
            for id_, (device_id, step) in enumerate(steps)
        ]
        write_table(data, family.table, rows + rows[:1] * num_duplicates)


@pytest.fixture
def task_sizes(spark, data, small_blocks, monkeypatch):
    """Yield a function that checks small tasks preserve a job's output and returns each timeline's rows per task."""

    def measure_task_sizes(job) -> list[list[int]]:
        expected = job(spark, data).collect()
        timeline_dfs = []
        original_rows = Timeline.rows
        monkeypatch.setattr(
            Timeline,
            "rows",
            lambda timeline: timeline_dfs.append(original_rows(timeline))
            or timeline_dfs[-1],
        )
        spark.conf.set("spark.linepulse.taskRows", TASK_ROWS)
        assert expected
        assert_same_rows(job(spark, data).collect(), expected)
        partition_id_arrays = (
            df.withColumn("task", spark_partition_id()).toArrow()["task"]
            for df in timeline_dfs
        )
        return [
            partition_ids.value_counts().field("counts").to_pylist()
            for partition_ids in partition_id_arrays
        ]

    yield measure_task_sizes
    spark.conf.unset("spark.linepulse.taskRows")


@pytest.mark.parametrize("copies", [1, 1000])
def test_rolling_risk_task_size_is_bounded(data, task_sizes, copies):
    _write_histories(data, copies)
    (readings_per_task,) = task_sizes(trends.rolling_trend_risk)
    assert max(readings_per_task) <= 3 * TASK_ROWS


def test_backtest_task_size_is_bounded(data, task_sizes):
    _write_histories(data)
    (readings_per_task,) = task_sizes(trends.trend_backtest)
    assert max(readings_per_task) <= 3 * TASK_ROWS


def test_lead_time_task_size_is_bounded(data, task_sizes):
    _write_histories(data)
    (readings_per_task,) = task_sizes(trends.alert_lead_time)
    assert max(readings_per_task) <= 3 * TASK_ROWS


def test_history_causes_and_percentile_task_sizes_are_bounded(data, task_sizes):
    _write_histories(data)
    readings_per_task, deviations_per_task = task_sizes(fleet.fibre_history_causes)
    assert (
        max(readings_per_task) <= 3 * TASK_ROWS
        and max(deviations_per_task) <= 3 * TASK_ROWS
    )


def test_days_to_threshold_task_size_is_bounded(data, task_sizes):
    _write_histories(data)
    (readings_per_task,) = task_sizes(trends.days_to_threshold)
    assert max(readings_per_task) <= 3 * TASK_ROWS


@pytest.fixture
def many_devices(spark, data, small_blocks):
    """Configure small tasks and write 1,000 synthetic threshold-crossing devices per family, one a skewed key."""
    for family in FAMILIES:
        rows = series(
            "default",
            family.signal,
            [family.threshold + 20 - step / 7 for step in range(200)],
        )
        for i in range(999):
            rows += series(
                f"box {i}",
                family.signal,
                [family.threshold + 1, family.threshold - 1],
                len(rows),
            )
        write_table(data, family.table, rows)
    spark.conf.set("spark.linepulse.taskRows", TASK_ROWS)
    yield data
    spark.conf.unset("spark.linepulse.taskRows")


def _max_task_rows(df) -> int:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def test_lead_times_of_many_devices_are_merged_in_small_tasks(spark, many_devices):
    lead_times_df = history.lead_times(
        read_fleet(spark, many_devices, history.usable_signals)
    )
    assert_matches_sql(lead_times_df, trends_sql.ALERT_LEAD_TIME, many_devices)
    assert _max_task_rows(lead_times_df) <= TASK_ROWS


def test_linear_fits_of_many_devices_are_merged_in_small_tasks(spark, many_devices):
    fits_df = trends.days_to_threshold(spark, many_devices)
    assert_matches_sql(fits_df, trends_sql.DAYS_TO_THRESHOLD, many_devices)
    assert _max_task_rows(fits_df) <= TASK_ROWS


def test_block_merge_yields_no_spurious_trend_for_constant_timestamp_or_signal(
    spark, data, small_blocks
):
    for family in FAMILIES:
        declining_values = [-step / 7 for step in range(333)]
        rows = series(
            "clock",
            family.signal,
            declining_values,
            measured_at=at(days=9000, microseconds=7),
        )
        rows += series("sensor", family.signal, [-27.1] * 233 + [None] * 100, len(rows))
        write_table(data, family.table, rows)
    fits_df = trends.days_to_threshold(spark, data).drop("family", "last_at")
    assert set(map(tuple, fits_df.collect())) == {
        ("clock", 333, None, None, None, None),
        ("sensor", 233, 0.0, None, -27.1, None),
    }
