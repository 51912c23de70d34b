"""Tests for the physical plan properties that affect performance at scale."""

import re

import pytest

from linepulse.families import FAMILIES, FIBRE
from linepulse.operators import trend
from linepulse.plans import diagnosis, evaluation, gateways, lines, monitoring, trends
from linepulse.sources.tables import read_table
from tests.building import series, write_table


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        plan_text = capsys.readouterr().out
        assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan_text)
        return plan_text

    return explain


def _count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_wide_trends_apply_partial_limit_before_single_shuffle(spark, tiny_fleet, plan):
    plan_text = plan(
        trend.compute_wide_trends(
            trend.pivot_series(read_table(spark, tiny_fleet, FIBRE.table), FIBRE), FIBRE
        )
    )
    assert _count_shuffles(plan_text) == 1 and "row_number(), 11, Partial" in plan_text
    assert "temperature_c" not in plan_text


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (trends.rolling_trend_risk, 1),
        (trends.laser_bias_forecast, 1),
        (trends.days_to_threshold, 1),
        (lines.peak_hour_snr, 1),
        (gateways.wifi_channel_choice, 1),
        (gateways.reboot_labels, 1),
        (monitoring.risk_level_gauges, 2),
        (evaluation.confusion_matrix, 2),
        (gateways.wifi_switch_effect, 2),
    ],
)
def test_shuffle_count(spark, tiny_fleet, plan, job, shuffles):
    assert _count_shuffles(plan(job(spark, tiny_fleet))) == shuffles


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [(trends.rolling_trend_risk, 2, 1), (trends.days_to_threshold, 2, 2)],
)
def test_splitting_skewed_key_adds_at_most_one_aggregation_pass(
    spark, tiny_fleet, small_blocks, plan, job, scans, shuffles
):
    plan_text = plan(job(spark, tiny_fleet))
    assert "_block" in plan_text
    assert (
        len(re.findall(r"^\(\d+\) Scan parquet", plan_text, re.MULTILINE)),
        _count_shuffles(plan_text),
    ) == (scans, shuffles)


def test_backtest_uses_one_sort_and_no_hash_aggregate_on_reading_id(
    spark, data, small_blocks, plan
):
    for family in FAMILIES:
        write_table(data, family.table, 2 * series("box", family.signal, [1.0] * 200))
    result_df = trends.trend_backtest(spark, data)
    plan_text = plan(result_df)
    assert len(re.findall(r"^\(\d+\) Sort", plan_text, re.MULTILINE)) == 1
    assert not re.search(r"^Keys .*reading_id", plan_text, re.MULTILINE)
    assert sum(row.cases for row in result_df.collect()) == len(FAMILIES) * 190


def test_vectors_are_shuffled_only_with_fewer_files_than_cores(
    spark, tiny_fleet, data, plan
):
    assert _count_shuffles(plan(diagnosis.nearest_causes(spark, tiny_fleet))) <= 1
    for table_name in ("symptom_vectors", "cause_catalog"):
        rows = read_table(spark, tiny_fleet, table_name).toArrow().to_pylist()
        for _ in range(
            2 * spark.sparkContext.defaultParallelism
            if table_name == "symptom_vectors"
            else 1
        ):
            write_table(data, table_name, rows)
    assert _count_shuffles(plan(diagnosis.nearest_causes(spark, data))) == 0


def test_predicate_pushdown_and_column_pruning(spark, tiny_fleet, plan):
    assert re.search(
        r"PushedFilters: .*EqualTo\(data_split,test\)",
        plan(evaluation.per_vendor_evaluation(spark, tiny_fleet)),
    )
    plan_text = plan(lines.line_capacity(spark, tiny_fleet))
    assert (
        "GreaterThan(downstream_max_rate_kbps,0)" in plan_text
        and "root_cause" not in plan_text
    )
