"""Small cases with hand-computed results, for jobs that are otherwise only compared against reference SQL."""

import json
from datetime import date

import pytest

from linepulse.plans import (
    diagnosis,
    evaluation,
    gateways,
    ingest,
    lines,
    monitoring,
    profiles,
    trends,
)
from linepulse.plans.training import class_balance_weights
from tests.building import at, series, write_table
from tests.comparing import assert_same_rows


def _write_numbered_rows(data, table, key, names, rows, **constants):
    """Write tuples as table rows, with sequential IDs in the ``key`` column."""
    write_table(
        data,
        table,
        [
            {key: n, **constants, **dict(zip(names.split(), row))}
            for n, row in enumerate(rows)
        ],
    )


def _collect_sorted(df, key, *columns):
    return [tuple(row) for row in df.orderBy(key).select(*columns).collect()]


def _write_scores(data, names, rows):
    """Write fibre model scores from tuples whose first three values are the class probabilities."""
    score_rows = [
        (dict(zip(("optimal", "degraded", "critical"), row)), *row[3:]) for row in rows
    ]
    constants = {"family": "fibre", "scored_at": at(), "model_version": "v1"}
    _write_numbered_rows(
        data,
        "model_scores",
        "score_id",
        f"class_probabilities {names}",
        score_rows,
        **constants,
    )


def _write_replies(data, causes_by_device):
    """Write one synthetic diagnosis reply per device."""
    rows = [
        (
            n,
            device_id,
            json.dumps({"diagnostic": {"cause_principale": cause, "probabilites": {}}}),
        )
        for n, (device_id, cause) in enumerate(causes_by_device.items())
    ]
    names = "score_id device_id raw_response"
    _write_numbered_rows(
        data,
        "diagnosis_replies",
        "reply_id",
        names,
        rows,
        family="fibre",
        received_at=at(),
    )


@pytest.fixture
def three_trends(data):
    """Write readings for three fibre devices: two that are 1 and 23 readings from the threshold, and one improving."""
    devices = [
        ("fast", -18, -1, "Avel", 0),
        ("slow", -20, -0.25, "Avel", 1),
        ("up", -20, 0.5, None, 7),
    ]
    device_series = [
        series(
            device_id,
            "rx_power_dbm",
            [start + slope * k for k in range(10)],
            10 * n,
            city=city,
            health_score=label,
        )
        for n, (device_id, start, slope, city, label) in enumerate(devices)
    ]
    write_table(
        data, "fibre_readings", [row for readings in device_series for row in readings]
    )
    write_table(data, "copper_readings", [])


def test_fibre_thresholds_are_exclusive(spark, data):
    rows = [
        (55.0, 13000.0, 0),
        (55.1, None, 0),
        (65.0, 15000.0, 1),
        (float("nan"), 15001.0, 9),
    ]
    _write_numbered_rows(
        data,
        "fibre_readings",
        "reading_id",
        "temperature_c bias_current_ua health_score",
        rows,
    )
    actual = _collect_sorted(
        lines.fibre_rule_health(spark, data), "reading_id", "rule_class", "agrees"
    )
    assert actual == [(0, True), (1, False), (1, True), (2, None)]


def test_copper_rules_profiles_and_error_bands(spark, data):
    names = "downstream_curr_rate_kbps snr_margin_down_db attenuation_down_db crc_errors_total root_cause"
    rows = [
        (600, 10.0, 45.0, 756, " Normal"),
        (300, 6.0, 55.0, 159, "Line Degradation"),
        (900, 5.9, 20.0, 3889, "Crosstalk / Saturation"),
        (160, 20.0, 40.0, 0, "Configuration / Ports Overload"),
        (170, 20.0, 40.0, 172, "Configuration / Ports Overload"),
        (900, 8.0, 20.0, 1001, "High Interference / Noise"),
    ]
    _write_numbered_rows(
        data,
        "copper_readings",
        "reading_id",
        names,
        rows,
        downstream_max_rate_kbps=1000,
    )
    rule_classes = _collect_sorted(
        lines.copper_rule_health(spark, data), "reading_id", "rate_class", "line_class"
    )
    assert rule_classes == [(0, 0), (1, 1), (2, 2), (2, 0), (2, 0), (1, 1)]
    # At a 20 dB SNR margin and half the reach, a line can carry a third of its max rate, so the threshold is 166 kbps.
    profile_classes = _collect_sorted(
        lines.copper_profile_health(spark, data), "reading_id", "rule_class"
    )
    assert profile_classes == [(1,), (1,), (2,), (1,), (0,), (1,)]
    outliers = _collect_sorted(
        lines.crc_band_outliers(spark, data), "reading_id", "reading_id", "side"
    )
    assert outliers == [(1, "low"), (2, "high")]


def test_incident_requires_three_devices_and_majority_in_consecutive_windows(
    spark, data
):
    windows = [("abc", ""), ("bcd", "xy"), ("abc", "xyz"), ("abc", ""), ("ab", "")]
    rows = [
        (device_id, at(hours=6 * n), label)
        for n, groups in enumerate(windows)
        for label, device_ids in zip((2, 0), groups)
        for device_id in device_ids
    ]
    _write_numbered_rows(
        data,
        "fibre_readings",
        "reading_id",
        "device_id measured_at health_score",
        rows,
        city="Avel",
    )
    write_table(data, "copper_readings", [])
    assert _collect_sorted(profiles.city_incidents(spark, data), "started_at", "*") == [
        ("fibre", "Avel", at(), at(hours=12), 2, 4),
        ("fibre", "Avel", at(hours=18), at(hours=24), 1, 3),
    ]


def test_feature_drift_between_consecutive_weeks(spark, data):
    temperatures_by_week = {0: [1.0, 2.0, 3.0, 4.0], 1: [3.0, 7.0], 3: [9.0]}
    rows = [
        (at(weeks=week), value)
        for week, values in temperatures_by_week.items()
        for value in values
    ]
    _write_numbered_rows(
        data, "fibre_readings", "reading_id", "measured_at temperature_c", rows
    )
    write_table(data, "copper_readings", [])
    expected = [("fibre", "temperature_c", date(2026, 3, 9), 2, 4, 2.5, 0.5)]
    assert_same_rows(profiles.feature_drift(spark, data).collect(), expected)


def test_profiling_statistics_for_small_fleet(spark, data):
    rows = [
        (f"X_{step}", 40.0 + step * k, k + 1)
        for step in (1, 2, 3, 7)
        for k in (-1, 0, 1)
    ]
    rows += [(None, None, None)] * 4
    _write_numbered_rows(
        data,
        "fibre_readings",
        "reading_id",
        "device_id temperature_c health_score",
        rows,
    )
    write_table(data, "copper_readings", [])
    assert_same_rows(
        profiles.unstable_devices(spark, data).collect(),
        [("fibre", "X_7", "temperature_c", 3, 7.0, 4.0)],
    )
    distribution_df = profiles.label_distribution(spark, data).select(
        "label_value", "readings", "share_percent"
    )
    assert_same_rows(distribution_df.collect(), [(label, 4, 25.0) for label in "012"])
    shape_df = (
        profiles.fleet_shape_report(spark, data)
        .filter("family = 'fibre'")
        .drop("family", "is_total")
    )
    assert_same_rows(
        shape_df.collect(),
        [("X", 12, 4, 8, 0), ("nan", 4, 1, 3, 0), ("ALL", 16, 5, 11, 0)],
    )
    profile_df = (
        profiles.measure_profile(spark, data)
        .filter("feature = 'temperature_c'")
        .drop("family", "feature")
    )
    assert_same_rows(
        profile_df.collect(), [(12, 4, 40.0, 33.0, 47.0, 26 / (126 * 8) ** 0.5, 1)]
    )


def test_class_weights_balance_training_split(spark, data):
    _write_numbered_rows(
        data,
        "fibre_readings",
        "reading_id",
        "device_id health_score",
        [(str(n), int(n < 5)) for n in range(20)],
    )
    write_table(data, "copper_readings", [])
    assert [
        row[-1] for row in sorted(class_balance_weights(spark, data).collect())
    ] == pytest.approx([2 / 3, 2])


def test_version_disagreement_only_compares_devices_scored_by_both_versions(
    spark, data
):
    optimal = (1.0, 0.0, 0.0)
    critical = (0.25, 0.0, 0.75)
    device_scores = {
        "a": [optimal, critical],
        "b": [optimal, critical],
        "c": [critical, optimal],
        "d": [optimal, optimal],
        "e": [critical],
    }
    rows = [
        (*probs, device_id, f"v{n}")
        for device_id, scores in device_scores.items()
        for n, probs in enumerate(scores, 1)
    ]
    _write_scores(data, "device_id model_version", rows)
    expected = [("fibre", "v1", "v2", 4, 2, 1, 0.25, 0.1875)]
    assert_same_rows(evaluation.version_disagreement(spark, data).collect(), expected)


def test_wifi_rates_are_errors_per_station(spark, data):
    rows = [
        (at(hours=n), *sample)
        for n, sample in enumerate([(1, 10, 1), (1, 6, 3), (6, 4, 4), (1, 14, 1)])
    ]
    names = "measured_at wifi_channel wifi_errors wifi_associations"
    _write_numbered_rows(
        data, "gateway_counters", "sample_id", names, rows, device_id="box"
    )
    assert_same_rows(
        gateways.wifi_channel_choice(spark, data).collect(),
        [("box", 1, 6.0, 6, 1.0, 2)],
    )
    switches = gateways.wifi_switch_effect(spark, data).collect()
    assert_same_rows(switches, [(1, 6, 1, 1, 4.0, 1.0), (6, 1, 1, 0, 1.0, 14.0)])


def test_devices_are_counted_once_by_latest_class_and_cause(spark, data):
    critical_scores = [
        (0.0, 0.2, 0.8, "a", "Avel"),
        (0.0, 0.1, 0.9, "b", "Avel"),
        (0.0, 0.0, 1.0, "c", None),
    ]
    _write_scores(
        data, "device_id city", [*critical_scores, (0.5, 0.5, 0.0, "c", None)]
    )
    _write_replies(
        data,
        {"a": "ATTÉNUATION puis rupture", "b": "Rupture", "c": "Foudre", "d": None},
    )
    class_counts_df = monitoring.class_count_gauges(spark, data).filter(
        "breakdown = 'city'"
    )
    assert_same_rows(
        [row[3:] for row in class_counts_df.collect()],
        [("Avel", "critical", 2), ("UNKNOWN", "optimal", 1)],
    )
    buckets_df = (
        monitoring.cause_bucket_gauges(spark, data).filter("devices > 0").drop("family")
    )
    assert dict(buckets_df.collect()) == {
        "attenuation": 1,
        "rupture": 1,
        "other": 1,
        "diagnosed_total": 4,
    }
    worklist = diagnosis.dispatch_worklist(spark, data, length=1).collect()
    assert_same_rows(worklist, [("Avel", 1, "fibre", "b", 1, 0.9, "Rupture", 2)])

    _write_numbered_rows(
        data, "fibre_readings", "reading_id", "device_id", "abcd", root_cause=" Cut"
    )
    write_table(data, "copper_readings", [])
    causes = [("Atténuation", "loss"), ("Rupture", "cut")]
    _write_numbered_rows(
        data, "cause_catalog", "cause_id", "cause root_cause", causes, family="fibre"
    )
    assert_same_rows(
        diagnosis.diagnosis_accuracy(spark, data).collect(),
        [("fibre", "cut", 4, 2, 1, 0.25)],
    )


def test_trend_gauges_by_city(spark, data, three_trends):
    def collect_city_gauges(job):
        return (
            job(spark, data)
            .filter("breakdown = 'city'")
            .drop("family", "breakdown", "vendor")
            .collect()
        )

    expected_levels = [
        ("Avel", "critique", 1),
        ("Avel", "modere", 1),
        ("UNKNOWN", "stable", 1),
    ]
    assert_same_rows(collect_city_gauges(monitoring.risk_level_gauges), expected_levels)
    expected_metrics = [
        ("urgent_devices", "Avel", 1.0),
        ("avg_slope", "Avel", -0.625),
        ("avg_slope", "UNKNOWN", 0.5),
    ]
    assert_same_rows(
        collect_city_gauges(monitoring.urgency_slope_gauges), expected_metrics
    )
    expected_states = [
        ("Avel", "optimal", 1),
        ("Avel", "degraded", 1),
        ("UNKNOWN", "unknown", 1),
    ]
    assert_same_rows(
        collect_city_gauges(monitoring.population_state_gauges), expected_states
    )


def test_only_rapidly_degrading_device_is_flagged_at_risk(spark, data, three_trends):
    _write_scores(
        data,
        "device_id",
        [(1.0, 0.0, 0.0, device_id) for device_id in ("fast", "slow", "up")],
    )
    for job in (trends.hidden_risk_devices, trends.critical_shortlist):
        assert _collect_sorted(
            job(spark, data), "device_id", "device_id", "slope", "remaining"
        ) == [("fast", -1, 1)]


def test_linear_series_has_zero_forecast_error(spark, data):
    write_table(
        data,
        "fibre_readings",
        series("box", "rx_power_dbm", [-10 - 0.5 * step for step in range(12)]),
    )
    write_table(data, "copper_readings", [])
    assert_same_rows(
        trends.trend_backtest(spark, data).collect(),
        [("fibre", date(2026, 3, 4), 2, 0.0, 0.5, 1.0)],
    )


def test_csv_quality_report_counts_empty_numeric_and_unparseable_fields(spark, data):
    text = "device_id,rx_power_dbm\na, 1.5\nb,\nc,1.5d\nd,nan\nshort"
    _write_numbered_rows(
        data,
        "csv_uploads",
        "upload_id",
        "feed csv_text",
        [("ZORVEK", text)],
        object_key="a",
        modified_at=at(),
    )
    assert_same_rows(
        ingest.csv_quality_report(spark, data).collect(),
        [("ZORVEK", "rx_power_dbm", 4, 1, 1, 2)],
    )
