"""Tests for the ingestion jobs. All CSV content, including malformed lines, is synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from linepulse.families import COPPER, FIBRE
from linepulse.plans import ingest, ingest_sql, snapshots, trends
from linepulse.sources.tables import MissingColumnsError
from linepulse.sources.workspace import Workspace
from tests import awkward
from tests.building import at, by, records, report, write_table
from tests.comparing import assert_matches_sql, assert_same_rows


def _make_upload(upload_id, csv_text, feed="ZORVEK", key=None, hours=0):
    return {
        "upload_id": upload_id,
        "object_key": key or f"{upload_id}.csv",
        "feed": feed,
        "modified_at": at(hours=hours),
        "csv_text": csv_text,
    }


def test_parses_only_finite_decimal_numbers(spark, data):
    cases = {
        " 1.5 ": 1.5,
        "1e3": 1000.0,
        "-.5": -0.5,
        '"7"': 7.0,
        "1.5d": None,
        "nan": None,
        "0x1F": None,
        "1e999": None,
        "": None,
    }
    write_table(
        data,
        "csv_uploads",
        [
            _make_upload(
                1,
                "device_id,timestamp,rx_power_dbm\n"
                + "\n".join(f"a,,{text}" for text in cases),
            )
        ],
    )
    rows = ingest.fibre_vendor_merge(spark, data).orderBy("line_no").collect()
    assert [row.rx_power_dbm for row in rows] == list(cases.values())


def test_rejected_lines_are_quarantined_and_schema_mismatches_reported(
    spark, data, output
):
    lines = [
        "\ufeffcity,timestamp,device_id",
        '"Brô, ""Nord""",2026-03-02 10:00:00.5, a',
        "",
        '"open,,b',
        "x,y",
        ",2026-02-30 10:00:00,c",
    ]
    uploads = [
        _make_upload(1, "\r\n".join(lines)),
        _make_upload(2, "serial,timestamp\nd,", feed="QUILMA"),
    ]
    write_table(
        data,
        "csv_uploads",
        [*uploads, _make_upload(3, "device_id,timestamp\nold,", key="1.csv", hours=-1)],
    )

    (accepted,) = ingest.fibre_vendor_merge(spark, data, output).collect()
    assert (accepted.line_no, accepted.city, accepted.device_id, accepted.vendor) == (
        2,
        'Brô, "Nord"',
        " a",
        "ZORVEK",
    )
    assert accepted.measured_at == datetime(2026, 3, 2, 10, 0, 0, 500_000)
    quarantined_df = spark.read.parquet(
        f"{output}/fibre/lines/outcome=quarantined"
    ).select("line", "reject_reason")
    assert dict(quarantined_df.collect()) == {
        lines[3]: "broken_quoting",
        lines[4]: "wrong_field_count",
        lines[5]: "invalid_timestamp",
        "d,": "unusable_header",
    }
    mismatches = by(records(output, "fibre", "odd_layouts"), "upload_id")
    assert (
        mismatches[2]["extra_columns"] == ["serial"]
        and "device_id" in mismatches[2]["missing_columns"]
    )
    assert {"feed": "ZORVEK", "outcome": "accepted", "lines": 1} in report(
        output, "fibre_ingest"
    )["lines"]


def test_rerun_overwrites_dataset(spark, data, output):
    write_table(
        data,
        "csv_uploads",
        [_make_upload(1, "device_id,timestamp\na,\nbroken", feed="copper")],
    )
    ingest.copper_csv_ingest(spark, data, output)
    write_table(
        data,
        "csv_uploads",
        [
            _make_upload(
                2, "SNRMargin,DeviceID,Timestamp\n9.5,b,", feed="copper", key="1.csv"
            )
        ],
    )
    (row,) = ingest.copper_csv_ingest(spark, data, output).collect()
    assert (row.device_id, row.snr_margin_down_db) == ("b", 9.5)
    stored_df = spark.read.parquet(f"{output}/copper/lines").select(
        "upload_id", "outcome"
    )
    assert sorted(map(tuple, stored_df.collect())) == [(2, "accepted"), (2, "header")]


def test_long_quoted_field_is_not_truncated(spark, data):
    long_field = 'un ""mot"", ' * 20_000
    write_table(
        data,
        "csv_uploads",
        [_make_upload(1, f'device_id,timestamp,root_cause\na,,"{long_field}"')],
    )
    assert ingest.fibre_vendor_merge(
        spark, data
    ).first().root_cause == long_field.replace('""', '"')


def test_collect_uploads_loads_files_from_storage(spark, tmp_path, data):
    for feed in ("ZORVEK", "QUILMA"):
        Path(tmp_path, "raw", feed, "monday").mkdir(parents=True)
        Path(tmp_path, "raw", feed, "monday", "a.csv").write_text(
            f"device_id,timestamp\né {feed},", "utf-8"
        )
    uploads_df = ingest.collect_uploads(spark, f"{tmp_path}/raw", data)
    assert sorted(by(uploads_df, "object_key")) == [
        "QUILMA/monday/a.csv",
        "ZORVEK/monday/a.csv",
    ]
    merged_df = ingest.fibre_vendor_merge(spark, data).select("device_id", "vendor")
    assert dict(merged_df.collect()) == {"é ZORVEK": "ZORVEK", "é QUILMA": "QUILMA"}


def test_snapshot_is_built_from_imported_csv(spark, tmp_path, data):
    lines = [
        "DeviceID,Timestamp,DownstreamCurrRate,DownstreamMaxRate,SNRMargin,Attenuation,CRCErrors,Health_Score",
        "a,2026-03-02 10:00:00,100,200,10.0,30,5,0",
        "a,2026-03-02 10:00:00,150,200,1.5d,30,5,1",
        "b,2026-03-02T11:00:00,100,200,20.0,30,5,2",
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    ingest.import_readings(spark, f"{tmp_path}/export.csv", data, family=COPPER)
    device = by(snapshots.copper_snapshot(spark, data), "device_id")["a"]
    assert (
        device.downstream_curr_rate_kbps,
        device.snr_margin_down_db,
        device.health_score,
    ) == (150, 15, 1)
    with pytest.raises(MissingColumnsError, match="rx_power_dbm"):
        ingest.import_readings(spark, f"{tmp_path}/export.csv", data)


def test_imports_quarantine_corrupt_lines_and_assign_unique_ids_across_batches(
    spark, tmp_path, data
):
    batches = {
        "monday": [
            "a,2026-03-02 10:00:00,1,1,1,1",
            "a,2026-02-30 10:00:00,2,2,2,2",
            "a,,3",
        ],
        "tuesday": ["b,2026-03-03 10:00:00,4,4,4,4"],
    }
    for name in ("monday", "monday", "tuesday"):
        csv_path = tmp_path / f"{name}.csv"
        if not csv_path.exists():
            csv_path.write_text(
                "\n".join(
                    [f"device_id,timestamp,{','.join(FIBRE.features)}", *batches[name]]
                )
            )
        readings = ingest.import_readings(spark, str(csv_path), data).collect()
    assert len(readings) == len(by(readings, "reading_id")) == 2
    assert {row[:2] for row in snapshots.fibre_snapshot(spark, data).collect()} == {
        ("a", 1),
        ("b", 4),
    }
    quarantined_rows = spark.read.parquet(
        f"{data}/imports/fibre_readings/*/quarantine"
    ).collect()
    assert dict(quarantined_rows) == {
        "invalid_timestamp": batches["monday"][1],
        "wrong_field_count": "a,,3",
    }


def test_late_and_replaced_uploads_match_full_recompute(spark, data, output):
    readings_by_id = {}
    for batch in range(2):
        write_table(
            data, "csv_uploads", awkward.generate_tables()["csv_uploads"][batch::2]
        )
        result_df = ingest.csv_to_snapshot(spark, data, output)
        readings = spark.read.parquet(
            f"{output}/readings/fibre_readings.parquet"
        ).collect()
        assert all(
            readings_by_id.setdefault(row.reading_id, row) == row for row in readings
        )
    assert_matches_sql(result_df, ingest_sql.CSV_TO_SNAPSHOT, data)
    assert report(output, "csv_to_snapshot")["fibre"]["lines_accepted"] == len(
        by(readings, "reading_id")
    )
    stored_rows = snapshots.read_snapshot(Workspace.at(spark, output), FIBRE).collect()
    assert_same_rows(
        snapshots.fibre_snapshot(spark, f"{output}/readings").collect(), stored_rows
    )
    assert all(
        row.devices_seen
        for row in trends.trend_summary(spark, f"{output}/readings").collect()
    )


def test_ties_break_by_highest_upload_id_then_last_line_for_large_ids(spark, data):
    csv_by_id = {2**62: "a,,1\na,,2", -(2**62): "a,,3\na,,4\nb,,x"}
    write_table(
        data,
        "csv_uploads",
        [
            _make_upload(id_, f"device_id,timestamp,rx_power_dbm\n{csv_by_id[id_]}")
            for id_ in csv_by_id
        ],
    )
    snapshot_df = ingest.csv_to_snapshot(spark, data).select(
        "device_id", "upload_id", "rx_power_dbm"
    )
    assert_same_rows(snapshot_df.collect(), [("a", 2**62, 2.0), ("b", -(2**62), 2.5)])


def test_import_knowledge_base_builds_catalog_with_checks(spark, tmp_path, data):
    causes = [
        {
            "Cause": "Usé",
            "Indicators": [
                "bias_current_ua > 13000",
                "le soir",
                "rx_power_dbm < -24.5 dBm",
            ],
            "Description": "d",
        },
        {"Cause": "Autre", "Indicators": [], "Description": "e"},
    ]
    for family in ("fibre", "copper"):
        (tmp_path / f"{family}.json").write_text(json.dumps(causes, indent=1), "utf-8")
    catalog = (
        ingest.import_knowledge_base(spark, str(tmp_path), data)
        .orderBy("cause_id")
        .collect()
    )
    assert [(row.cause_id, row.family, row.cause) for row in catalog][1:3] == [
        (2, "fibre", "Autre"),
        (3, "copper", "Usé"),
    ]
    assert list(map(tuple, catalog[0].checks)) == [
        ("bias_current_ua", 13000, None),
        ("rx_power_dbm", None, -24.5),
    ]
    with pytest.raises(Exception, match="already exists"):
        ingest.import_knowledge_base(spark, str(tmp_path), data)
