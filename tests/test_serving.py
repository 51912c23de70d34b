"""Tests for model serving. All requests, including the malformed ones, are synthetic."""

import json

import pytest

from linepulse.families import COPPER, FIBRE
from linepulse.operators.scoring import with_decisions
from linepulse.plans import serving
from linepulse.streaming.readings import stream_health_scoring
from linepulse.toolkit.small_tables import create_local_dataframe
from tests import awkward
from tests.building import at, by, records, report, write_table
from tests.comparing import connect
from tests.expectations import CLASSES, assert_decisions

HEALTHY_FEATURES = dict(zip(FIBRE.features, [42, -19.5, 8500, 3.3], strict=True))
LOW_SIGNAL_FEATURES = HEALTHY_FEATURES | {
    "rx_power_dbm": " -3.1e1 ",
    "bias_current_ua": 14000,
    "temperature_c": 58,
}


def _write_requests(data_dir, payloads):
    rows = [
        {"request_id": id_, "family": "fibre", "received_at": at(), "payload": payload}
        for id_, payload in enumerate(payloads)
    ]
    write_table(data_dir, "score_requests", rows + rows[:1])


def _make_payload(*instances):
    return json.dumps({"instances": instances})


@pytest.fixture(scope="module")
def champions(spark, fleet, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("champions"))
    assert_decisions(serving.request_scoring(spark, fleet, model_dir).collect())
    return model_dir


@pytest.mark.parametrize(
    ("probabilities", "expected"),
    [
        ((0.7, 0.0, 0.3), ("optimal", "medium", 3, "no_action", False)),
        ((0.4, 0.0, 0.6), ("critical", "high", 2, "no_action", False)),
        ((0.0, 1.0, 0.0), ("degraded", "medium", 3, "monitor", False)),
        ((0.3, 0.7, 0.0), ("degraded", "medium", 3, "no_action", False)),
        ((0.5, 0.5, 0.0), ("optimal", "low", 3, "no_action", False)),
        ((0.1996, 0.0, 0.8004), ("critical", "high", 2, "dispatch_technician", False)),
        ((0.0, 0.1, 0.9), ("critical", "high", 1, "dispatch_technician", True)),
    ],
)
def test_decisions_at_threshold_boundaries(spark, probabilities, expected):
    scores_df = create_local_dataframe(
        spark, "p_optimal DOUBLE, p_degraded DOUBLE, p_critical DOUBLE", [probabilities]
    )
    decision_columns = [
        "predicted_class",
        "risk_level",
        "priority_level",
        "recommended_action",
        "auto_ticket",
    ]
    assert (
        tuple(with_decisions(scores_df).select(*decision_columns).first()) == expected
    )


def test_decision_records_are_nested_and_rounded_half_even(spark, data, output):
    base_score = {
        "family": "fibre",
        "model_version": "v1",
        "device_id": "a",
        "scored_at": at(),
    }
    valid_score = base_score | {
        "score_id": 1,
        "class_probabilities": {"optimal": 0.0625, "degraded": 0.0, "critical": 0.9375},
    }
    write_table(
        data, "model_scores", [valid_score, valid_score, base_score | {"score_id": 2}]
    )
    serving.decision_records(spark, data, output)
    (record,) = records(output, "decision_records")
    assert record["prediction"]["class_probabilities"] == {
        "optimal": 0.062,
        "degraded": 0,
        "critical": 0.938,
    }
    assert record["health_metrics"] == {
        "health_score": 0.062,
        "risk_score": 0.938,
        "risk_level": "high",
    }
    assert report(output, "decision_records") == {"written": 1, "left_out": 1}


def test_rejected_requests_report_first_validation_error(spark, data, output):
    valid_payload = _make_payload(HEALTHY_FEATURES)
    expected_by_payload = {
        valid_payload: ("ok", 1, None, None),
        _make_payload(): ("empty", 0, None, None),
        _make_payload(HEALTHY_FEATURES, {"TEMPERATURE_C": 1}): (
            "missing_feature",
            2,
            2,
            "temperature_c",
        ),
        _make_payload(HEALTHY_FEATURES | {"supply_voltage_v": None}, {}): (
            "bad_value",
            2,
            1,
            "supply_voltage_v",
        ),
        valid_payload.replace("8500", "1e999"): ("bad_value", 1, 1, "bias_current_ua"),
        valid_payload.replace("8500", "NaN"): ("malformed", None, None, None),
        f"{valid_payload},{valid_payload}": ("malformed", None, None, None),
        valid_payload + ',{"_end":0}]}': ("malformed", None, None, None),
    }
    _write_requests(data, expected_by_payload)
    rows = (
        serving.request_validation(spark, data, output).orderBy("request_id").collect()
    )
    assert [tuple(row)[2:] for row in rows] == list(expected_by_payload.values())
    quarantined_df = spark.read.parquet(f"{output}/requests/outcome=quarantined")
    assert by(quarantined_df, "payload").keys() == expected_by_payload.keys() - {
        valid_payload
    }


def test_saved_champion_scores_instances_in_request_order(
    spark, champions, data, output
):
    _write_requests(
        data,
        [
            _make_payload(
                HEALTHY_FEATURES,
                LOW_SIGNAL_FEATURES,
                dict(reversed(HEALTHY_FEATURES.items())),
            ),
            _make_payload(HEALTHY_FEATURES, {}),
        ],
    )
    rows = (
        serving.request_scoring(spark, data, output, model_dir=champions)
        .orderBy("instance_no")
        .collect()
    )
    assert [row.predicted_class for row in rows] == ["optimal", "critical", "optimal"]
    assert rows[0].p_optimal == rows[2].p_optimal
    (response,) = records(output, "responses")
    assert response["model_version"] == "v000001"
    assert [
        record["prediction"]["predicted_class"] for record in response["predictions"]
    ] == [
        "optimal",
        "critical",
        "optimal",
    ]


def test_model_dir_without_champions_raises(spark, tiny_fleet, output):
    with pytest.raises(FileNotFoundError, match="no copper champion"):
        stream_health_scoring(spark, tiny_fleet, model_dir=output)


def test_streamed_readings_are_scored_accurately(spark, champions, fleet):
    rows = stream_health_scoring(spark, fleet, model_dir=champions).collect()
    assert_decisions(rows)
    labels = dict(
        connect(fleet)
        .sql(
            "SELECT reading_id, health_score FROM copper_readings WHERE health_score IN (0, 1, 2)"
        )
        .fetchall()
    )
    is_correct = [
        CLASSES[labels[row.reading_id]] == row.predicted_class
        for row in rows
        if row.reading_id in labels
    ]
    assert sum(is_correct) / len(is_correct) >= 0.80


def test_each_streamed_reading_is_scored_or_quarantined_once(
    spark, champions, data, output
):
    readings = awkward.generate_tables()["copper_readings"]
    for batch in (readings[::2], readings[1::2]):
        write_table(data, "copper_readings", batch)
        scored = stream_health_scoring(
            spark, data, output, model_dir=champions
        ).collect()
    quarantined = spark.read.parquet(
        f"{output}/streams/health_scoring/quarantine/*"
    ).collect()
    assert sorted(row.reading_id for row in scored + quarantined) == sorted(
        {reading["reading_id"] for reading in readings}
    )
    assert all(
        row.unusable_features and set(row.unusable_features) <= set(COPPER.features)
        for row in quarantined
    )


def test_extra_json_field_is_ignored_regardless_of_name(spark, data):
    _write_requests(
        data,
        [
            json.dumps({"instances": [HEALTHY_FEATURES], name: "x"})
            for name in ("_end", "_values", "_damaged")
        ],
    )
    assert [
        row.status for row in serving.request_validation(spark, data).collect()
    ] == ["ok"] * 3


def test_most_instances_far_below_the_threshold_are_critical(spark, champions, fleet):
    payloads = dict(
        connect(fleet).sql("SELECT request_id, payload FROM score_requests").fetchall()
    )
    rows = serving.request_scoring(spark, fleet, model_dir=champions).collect()
    for family, cutoff in ((FIBRE, -29), (COPPER, 5)):
        low_signal_predictions = [
            row.predicted_class
            for row in rows
            if row.family == family.name
            and float(
                json.loads(payloads[row.request_id])["instances"][row.instance_no - 1][
                    family.signal
                ]
            )
            < cutoff
        ]
        assert (
            low_signal_predictions.count("critical") > len(low_signal_predictions) / 2
        )
