"""Tests for the fleet diagnosis jobs. All causes and indicators are synthetic."""

import json
from pathlib import Path

import pytest

from linepulse.families import COPPER, FIBRE
from linepulse.plans import diagnosis, ingest, snapshots_sql
from linepulse.plans import fleet as jobs
from linepulse.plans.common_sql import TRENDS
from linepulse.sources.knowledge_base import parse_indicator
from tests.building import at, by, records, report, write_table
from tests.comparing import connect
from tests.expectations import CLASSES

RATE = "downstream_curr_rate_kbps"
TOP_RATE = "downstream_max_rate_kbps"


def _write_readings(data_dir, family, histories):
    """Write readings for a single city from a mapping of device ID to (hour, label, *features) tuples."""
    rows = [
        {
            "device_id": device_id,
            "measured_at": at(hours=hour),
            "health_score": label,
            "city": "Avel",
        }
        | dict(zip(family.features, values, strict=True))
        for device_id, history in histories.items()
        for hour, label, *values in history
    ]
    write_table(
        data_dir,
        family.table,
        [row | {"reading_id": reading_id} for reading_id, row in enumerate(rows)],
    )


def _get_ranking(rows, device_id):
    return [
        (row.cause, row.score) for row in sorted(rows) if row.device_id == device_id
    ]


def test_fibre_ranking_uses_drift_peak_hour_drops_and_neighbour_health(
    spark, data, output
):
    histories = {
        "worn": [(1, 0, 61, -21, 13500, 3.3), (2, 1, 62, -22, 14000, 3.3)],
        "dipping": [(12, 0, 40, -19, 12500, 3.3), (20, 1, 40, -21, 12500, 3.3)],
        "cut": [(1, 2, 71, -31, 17000, 3.0)],
        "recovered": [(1, 2, 40, -15, 9000, 3.3), (2, 0, 40, -15, 9000, 3.3)],
    }
    _write_readings(data, FIBRE, histories)
    result = jobs.fibre_history_causes(spark, data, output).collect()
    assert _get_ranking(result, "worn") == [
        ("ageing", 0.75),
        ("macrobend", 0.75),
        ("distance", 2 / 3),
    ]
    assert _get_ranking(result, "dipping") == [
        ("zone", 1),
        ("throttling", 0.5),
        ("macrobend", 0.5),
    ]
    assert (
        _get_ranking(result, "cut")[0] == ("rupture", 1)
        and _get_ranking(result, "recovered") == []
    )
    records_by_device = by(records(output, "fibre", "history_causes"), "device_id")
    assert [
        cause["probability"] for cause in records_by_device["dipping"]["ranking"]
    ] == [50, 25, 25]


def test_rules_can_be_overridden_and_unusable_indicators_are_reported(
    spark, tmp_path, data, output
):
    _write_readings(data, COPPER, {"capped": [(1, 1, 400, 1000, 25, 20, 5)]})
    result = jobs.copper_history_causes(spark, data).collect()
    assert _get_ranking(result, "capped") == [
        ("configuration", 1),
        ("throttling", 1),
        ("infrastructure", 0.5),
    ]

    unusable_indicators = ["humidity.last > 3", "the line hums", f"{RATE}.last"]
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps(
            {
                "copper": {
                    "nothing": [],
                    "damp": [f"{RATE}.steady", *unusable_indicators],
                }
            }
        )
    )
    result = jobs.copper_history_causes(
        spark, data, output, rules_file=str(rules_path)
    ).collect()
    assert _get_ranking(result, "capped") == [("damp", 0.25), ("nothing", 0)]
    assert (
        list(report(output, "copper_history_causes")["unusable_indicators"])
        == unusable_indicators
    )


@pytest.mark.parametrize(
    ("phrase", "condition", "checks"),
    [
        (
            "RxPower < -26,5 dBm (lumière faible)",
            "rx_power_dbm.last < -26.5",
            [(None, -26.5)],
        ),
        (
            "Température > 9°C ou < 2°C",
            "temperature_c.last > 9.0 OR temperature_c.last < 2.0",
            [(9, None), (None, 2)],
        ),
        (
            "RxPower normale (entre -19 et -9 dBm)",
            "rx_power_dbm.last BETWEEN -19.0 AND -9.0",
            [(-19, -9)],
        ),
        (
            "Supply Voltage parfaite (3.2-3.4 V)",
            "supply_voltage_v.last BETWEEN 3.2 AND 3.4",
            [(3.2, 3.4)],
        ),
        (
            "BiasCurrent > 14000 µA et en hausse",
            "bias_current_ua.last > 14000.0 AND bias_current_ua.rising",
            [],
        ),
        ("Température > 50°C en continu", "temperature_c.lowest > 50.0", []),
        ("Tension très instable", "supply_voltage_v.unstable", []),
        (
            "Baisse marquée aux heures de pointe",
            "rx_power_dbm.peak_drop > 1.999999",
            [],
        ),
        ("Plusieurs voisins touchés simultanément", "neighbours_unhealthy", []),
        (f"{RATE} < 40% de {TOP_RATE}", f"{RATE}.last < 0.4 * {TOP_RATE}.last", []),
    ],
)
def test_parse_indicator_returns_condition_and_checks(phrase, condition, checks):
    parsed = parse_indicator(phrase, COPPER if RATE in phrase else FIBRE)
    assert (parsed.condition, [check[1:] for check in parsed.checks]) == (
        condition,
        checks,
    )


@pytest.mark.parametrize(
    "phrase",
    [
        "BiasCurrent > 14 mA",
        "RxPower < -20 le lundi",
        "Humidité > 3",
        "Tension normale",
    ],
)
def test_parse_indicator_rejects_partial_matches(phrase):
    assert parse_indicator(phrase, FIBRE) is None


def test_imported_knowledge_base_ranks_causes_of_signal_loss(spark, tmp_path, data):
    causes = {
        "Chaleur": ["Température > 65°C", "Odeur de brûlé"],
        "Coupure": ["RxPower < -28 dBm ou intermittent"],
    }
    entries = [
        {"Cause": cause, "Indicators": phrases, "Description": ""}
        for cause, phrases in causes.items()
    ]
    (tmp_path / "fibre.json").write_text(json.dumps(entries), "utf-8")
    (tmp_path / "copper.json").write_text("[]")
    ingest.import_knowledge_base(spark, str(tmp_path), data)
    (unparsed,) = report(data, "import_knowledge_base")["unread_indicators"]
    assert unparsed == {
        "family": "fibre",
        "cause": "Chaleur",
        "indicator": "Odeur de brûlé",
    }

    _write_readings(data, FIBRE, {"dark": [(1, 2, 40, -31, 9000, 3.3)]})
    write_table(data, "copper_readings", [])
    probabilities = {"optimal": 0, "degraded": 0, "critical": 1}
    write_table(
        data,
        "model_scores",
        [
            {
                "family": "fibre",
                "device_id": "dark",
                "class_probabilities": probabilities,
            }
        ],
    )
    history_ranking_df = jobs.fibre_history_causes(
        spark, data, rules_file=f"{data}/cause_rules.json"
    )
    for ranking_df in (
        history_ranking_df,
        diagnosis.rank_causes_by_checks(spark, data),
    ):
        assert _get_ranking(ranking_df.collect(), "dark") == [
            ("Coupure", 1),
            ("Chaleur", 0),
        ]


def test_fleet_diagnosis_assigns_class_cause_and_trend_per_device(
    spark, fleet, awkward_fleet, output
):
    rows = jobs.fleet_diagnosis(spark, fleet, output).collect()
    is_correct = [
        CLASSES[row.health_score] == row.predicted_class
        for row in rows
        if row.health_score in (0, 1, 2)
    ]
    assert (
        sum(is_correct) / len(is_correct) >= 0.80
        and not Path(output, "fibre", "champions").exists()
    )
    for record in records(output, "fibre", "device_records"):
        assert (
            record["model_version"] == "saved"
            and None not in record["measurements"].values()
        )
        assert len(record["causes"] or ()) == (
            0 if record["prediction"]["predicted_class"] == "optimal" else 3
        )

    def compute_match_ratio(device, checks):
        values = [
            (device.get(check["feature"]), check["above"], check["below"])
            for check in filter(None, checks or ())
        ]
        matches = (
            v is not None and (low is None or v > low) and (high is None or v < high)
            for v, low, high in values
        )
        return sum(matches) / len(checks or [0])

    saved_model_rows = jobs.fleet_diagnosis(
        spark, awkward_fleet, model_dir=output
    ).collect()
    for data_dir, result in ((fleet, rows), (awkward_fleet, saved_model_rows)):
        conn = connect(data_dir)
        risk_levels = conn.sql(
            f"SELECT family, device_id, risk_level FROM {TRENDS}"
        ).fetchall()
        assert {(*row[:2], row.trend_risk) for row in result if row.trend_risk} == set(
            risk_levels
        )
        devices = by(
            conn.sql(snapshots_sql.FIBRE_SNAPSHOT).to_arrow_table().to_pylist(),
            "device_id",
        )
        catalog = (
            conn.table("cause_catalog").filter("family = 'fibre'").order("cause_id")
        )
        catalog = catalog.select("cause, checks").fetchall()
        fibre_rows = [row for row in result if row.family == "fibre"]
        assert sorted(row.device_id for row in fibre_rows) == sorted(devices)
        for row in fibre_rows:
            top_cause, _ = max(
                catalog,
                key=lambda entry: compute_match_ratio(devices[row.device_id], entry[1]),
            )
            assert row.principal_cause == (
                None if row.predicted_class == "optimal" else top_cause
            )


def test_explicit_model_dir_without_models_raises(spark, tiny_fleet, output):
    with pytest.raises(FileNotFoundError, match="holds no"):
        jobs.fleet_diagnosis(spark, tiny_fleet, model_dir=output)
