import math
from collections import defaultdict
from pathlib import Path
from statistics import mean, median, quantiles

import pytest

from linepulse.models.fitting import EmptyTrainingSetError
from linepulse.plans import gateways, gateways_sql, learning
from tests.building import at, by, report, series, write_table
from tests.comparing import connect
from tests.expectations import assert_device_holdout, held_out


def _collect_by_family(df) -> list[list]:
    rows = df.collect()
    return [
        [row for row in rows if row.family == family] for family in ("fibre", "copper")
    ]


def test_root_cause_classifier_meets_accuracy_threshold(spark, fleet, output):
    for rows in _collect_by_family(
        learning.root_cause_classifier(spark, fleet, output)
    ):
        assert_device_holdout(rows)
        by_device = defaultdict(list)
        for row in held_out(rows):
            by_device[row.device_id].append(row)
        assert all(
            sum(row.probability for row in candidates) == pytest.approx(1)
            for candidates in by_device.values()
        )
        top_predictions = [
            max(candidates, key=lambda row: row.probability)
            for candidates in by_device.values()
        ]
        assert mean(row.candidate == row.true_cause for row in top_predictions) >= 0.70
    assert (
        Path(output, "copper", "cause_model").exists()
        and report(output, "fibre_cause_model")["causes"]
    )


def test_line_rate_regression_beats_mean_baseline(spark, fleet, output):
    rows = learning.line_rate_regression(spark, fleet, output).collect()
    assert_device_holdout(rows)
    train_mean = mean(row.actual_kbps for row in rows if row.data_split == "train")
    mae = mean(abs(row.expected_kbps - row.actual_kbps) for row in held_out(rows))
    assert mae <= 0.35 * mean(
        abs(train_mean - row.actual_kbps) for row in held_out(rows)
    )
    assert report(output, "line_rate_regression")["mae_kbps"] == pytest.approx(mae)


def test_forecast_beats_last_value_baseline(spark, fleet):
    for rows in _collect_by_family(learning.signal_sequence_forecast(spark, fleet)):
        assert_device_holdout(rows)
        baseline_mae = mean(abs(row.last_known - row.actual) for row in held_out(rows))
        assert (
            mean(abs(row.forecast - row.actual) for row in held_out(rows))
            <= 0.9 * baseline_mae
        )


def test_future_readings_of_test_devices_do_not_leak_into_forecast(spark, tmp_path):
    def run_forecast(data_dir, perturbed_ids=()):
        rows = []
        for id_ in range(20):
            values = [
                -20
                - step * id_ / 10
                + (5 if str(id_) in perturbed_ids and step >= 7 else 0)
                for step in range(10)
            ]
            rows += series(str(id_), "rx_power_dbm", values, len(rows))
        write_table(data_dir, "fibre_readings", rows)
        write_table(data_dir, "copper_readings", [])
        return {
            row.device_id: row.forecast
            for row in held_out(
                learning.signal_sequence_forecast(spark, str(data_dir)).collect()
            )
        }

    baseline = run_forecast(tmp_path / "calm")
    assert len(baseline) == 4 and run_forecast(
        tmp_path / "upset", baseline
    ) == pytest.approx(baseline)


def test_empty_training_set_raises(spark, data):
    for table in ("fibre_readings", "copper_readings", "cause_catalog"):
        write_table(data, table, [])
    with pytest.raises(EmptyTrainingSetError):
        learning.root_cause_classifier(spark, data)


def test_reboot_prediction_meets_recall_and_precision_thresholds(spark, fleet, output):
    rows = gateways.reboot_prediction(spark, fleet, output).collect()
    assert_device_holdout(rows)
    labels = (
        connect(fleet)
        .sql(gateways_sql.REBOOT_LABELS)
        .filter("reboot_within_12h IS NOT NULL")
        .select("sample_id, reboot_within_12h")
    )
    assert {row.sample_id: row.will_reboot for row in rows} == dict(labels.fetchall())
    recall = mean(row.predicted for row in held_out(rows) if row.will_reboot)
    precision = mean(row.will_reboot for row in held_out(rows) if row.predicted)
    assert recall >= 0.55 and precision >= 0.40
    metrics = report(output, "reboot_prediction")
    assert (metrics["recall"], metrics["precision"]) == pytest.approx(
        (recall, precision)
    )
    assert 0 < metrics["mean_lead_hours"] <= 12


def test_outlier_traffic_and_rare_firmware_increase_anomaly_score(spark, data):
    def make_sample(id_, **overrides):
        traffic = {
            "bytes_received": (1 + id_ % 5) * 10**9,
            "bytes_sent": (1 + id_ % 3) * 10**8,
        }
        state = {"measured_at": at(), "uptime_s": 90_000, "software_version": "4.2"}
        return {"sample_id": id_, "device_id": str(id_)} | state | traffic | overrides

    outliers = [make_sample(id_, bytes_sent=10**10) for id_ in (301, 302, 303)]
    write_table(
        data,
        "gateway_counters",
        [
            *map(make_sample, range(300)),
            *outliers,
            make_sample(315, software_version=None),
        ],
    )
    scores = {
        device_id: row.anomaly_score
        for device_id, row in by(
            gateways.fleet_anomaly_score(spark, data), "device_id"
        ).items()
    }
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        median(scores[outlier["device_id"]] for outlier in outliers)
        > quantiles(scores.values(), n=10)[-1]
    )
    assert scores["315"] > scores["15"] == scores["30"]


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (learning.root_cause_classifier, "probability"),
        (learning.line_rate_regression, "expected_kbps"),
        (learning.signal_sequence_forecast, "forecast"),
        (gateways.reboot_prediction, "probability"),
        (gateways.fleet_anomaly_score, "anomaly_score"),
    ],
)
def test_predictions_are_finite_on_edge_case_data(
    spark, awkward_fleet, small_blocks, job, column
):
    rows = job(spark, awkward_fleet).collect()
    assert rows and all(math.isfinite(row[column]) for row in rows)


def test_upload_heavy_gateways_have_high_anomaly_scores_in_large_fleet(spark, samples):
    rows = gateways.fleet_anomaly_score(spark, f"{samples}/sf0.1").collect()
    upload_heavy_scores = [
        row.anomaly_score for row in rows if row.send_rate > row.receive_rate
    ]
    assert (
        len(rows) >= 1000
        and median(upload_heavy_scores)
        > quantiles([row.anomaly_score for row in rows], n=10)[-1]
    )


def test_family_without_training_data_is_skipped_and_reported(spark, data, output):
    histories = (
        series(
            str(n),
            "rx_power_dbm",
            [-20.0 - n * step / 50 for step in range(10)],
            10 * n,
        )
        for n in range(20)
    )
    write_table(
        data,
        "fibre_readings",
        [reading for history in histories for reading in history],
    )
    write_table(data, "copper_readings", [])
    assert learning.signal_sequence_forecast(spark, data, output).count() == 20
    assert list(report(output, "signal_sequence_forecast")["families_left_out"]) == [
        "copper"
    ]
