from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from linepulse.families import COPPER, FIBRE
from linepulse.functions.trend import tendency
from linepulse.operators import trend
from linepulse.plans import trends
from tests.building import by, frame, records, report, series, write_table


def _make_linear_series(
    last_value: float, slope: float, length: int = 10
) -> list[float]:
    return [last_value - slope * steps for steps in reversed(range(length))]


def _readings(family, **devices) -> list[dict]:
    rows = []
    for device_id, values in devices.items():
        rows += series(
            device_id,
            family.signal,
            values,
            len(rows),
            root_cause="optical_aging",
            city="Brô",
        )
    return rows


def _diagnose(spark, family, **devices) -> dict:
    pivoted_df = trend.pivot_series(
        frame(spark, family.table, _readings(family, **devices)), family
    )
    return by(
        trend.diagnose_trends(trend.compute_wide_trends(pivoted_df, family), family),
        "device_id",
    )


def test_risk_level_boundaries(spark):
    signals = {
        f"in {remaining}": _make_linear_series(-28 + remaining, -1)
        for remaining in (2, 2.01, 7, 7.01, 30, 60)
    }
    levels = [
        _diagnose(spark, FIBRE, **signals)[device_id].risk_level
        for device_id in signals
    ]
    assert levels == ["critique", "eleve", "eleve", "modere", "modere", "faible"]


def test_trend_diagnosis_edge_cases(spark):
    falling = _make_linear_series(-25, -0.5)
    devices = _diagnose(
        spark,
        FIBRE,
        falling=falling,
        gap=[*falling[:4], None, *falling[5:]],
        headless=[float("nan"), *falling[1:]],
        flat=_make_linear_series(-20, 0),
        sinking=_make_linear_series(-29.25, -0.25),
        recovering=_make_linear_series(-28.25, 0.25),
        nine=_make_linear_series(-25, -1, 9),
        eleven=_make_linear_series(-25, -1, 11),
    )
    assert {
        device_id: (row.slope, row.remaining, row.risk_level, row.outlook)
        for device_id, row in devices.items()
    } == {
        "falling": (-0.5, 6, "eleve", "expected"),
        "gap": (-0.5, 6, "eleve", "expected"),
        "headless": (None, None, "faible", "undetermined"),
        "flat": (0, None, "stable", "stable"),
        "sinking": (-0.25, -5, "critique", "crossed"),
        "recovering": (0.25, None, "stable", "stable"),
    }
    assert (devices["falling"].risk_cause, devices["flat"].risk_cause) == (
        "OPTICAL_AGING",
        "none",
    )
    assert devices["falling"].ci_upper == pytest.approx(-25 + 1.96 * 1.5138251770)


def test_copper_has_its_own_threshold_and_causes(spark):
    row = _diagnose(spark, COPPER, line=_make_linear_series(12, -0.3))["line"]
    assert (row.remaining, row.risk_level, row.risk_cause) == (
        pytest.approx(20),
        "modere",
        "other",
    )


def test_tendency_maps_slopes_to_labels(spark):
    labels = (
        spark.range(1)
        .select(*(tendency(lit(slope)) for slope in (0.5, 0.2, -0.1, -0.3, -1.0, -1.5)))
        .first()
    )
    assert list(labels) == [
        "amélioration rapide",
        "amélioration légère",
        "stable",
        "dégradation légère",
        "dégradation modérée",
        "dégradation rapide",
    ]


def test_stored_table_and_records_are_rounded(spark, data, output):
    write_table(
        data,
        "fibre_readings",
        _readings(FIBRE, box=[-20.0] * 9 + [-27.0], short=[-20.0]),
    )
    assert trends.fibre_trend_features(
        spark, data, output
    ).first().readings_to_threshold == pytest.approx(9 / 7)
    assert report(output, "fibre_trend_features") == {
        "devices_read": 2,
        "devices_kept": 1,
    }
    assert (
        next(Path(output, "fibre", "trend_features").glob("*.csv"))
        .read_text("utf-8")
        .endswith(",1.29,critique\n")
    )

    trends.fibre_trend_diagnostics(spark, "not read again", output, rebuild=False)
    (record,) = records(output, "fibre", "trend_records")
    assert record["prediction"] == {
        "slope": -0.7778,
        "readings_to_threshold": 1.29,
        "threshold": -28,
        "risk_level": "critique",
        "confidence_band": {"lower": -31.34, "upper": -22.66},
    }
    assert (record["evolution"]["std"], record["evolution"]["t10"]) == (2.21, -27)
    assert "1.29 relevés" in record["diagnostic"]["message"]
    assert "Brô" in next(
        Path(output, "fibre", "trend_records").glob("*.json")
    ).read_text("utf-8")
    assert report(output, "fibre_trend_diagnostics")["critique"] == 1


def test_lead_time_is_reported(spark, data, output):
    write_table(
        data,
        "fibre_readings",
        _readings(
            FIBRE, warned=[-24.0, -25.0, -26.0, -27.0, -29.0], sudden=[-20.0, -30.0]
        ),
    )
    write_table(data, "copper_readings", [])
    trends.alert_lead_time(spark, data, output)
    summary = {
        "family": "fibre",
        "breaches": 2,
        "share_warned": 0.5,
        "mean_lead_hours": 12,
    }
    assert report(output, "alert_lead_time") == {"families": [summary]}


def test_days_to_threshold_is_exact_for_linear_series(spark, data):
    write_table(
        data, "fibre_readings", _readings(FIBRE, box=_make_linear_series(-25, -0.25, 6))
    )
    write_table(data, "copper_readings", [])
    row = trends.days_to_threshold(spark, data).first()
    metrics = (
        row.slope_per_day,
        row.r_squared,
        row.fitted_signal,
        row.days_to_threshold,
    )
    assert metrics == pytest.approx((-1, 1, -25, 3), rel=1e-12)


def test_days_to_threshold_handles_slow_declines_and_short_histories(spark, data):
    signals = {
        "slow": [-27.97 - 0.002 * step for step in range(5)],
        "two": [-26.0, -26.5],
        "one": [-27.0],
    }
    write_table(
        data,
        "fibre_readings",
        _readings(FIBRE, **signals, stuck=[-27.1] * 7, blind=[None]),
    )
    write_table(data, "copper_readings", [])
    days_by_device = dict(
        trends.days_to_threshold(spark, data)
        .select("device_id", "days_to_threshold")
        .collect()
    )
    assert days_by_device == pytest.approx(
        {"slow": 2.75, "two": 0.75, "one": None, "stuck": None, "blind": None}
    )
