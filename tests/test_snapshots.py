from pathlib import Path

import pytest

from linepulse.families import COPPER
from linepulse.plans import snapshots, snapshots_sql
from linepulse.sources.tables import MissingColumnsError
from linepulse.sources.workspace import Workspace
from linepulse.toolkit import files
from tests import awkward
from tests.building import at, by, frame, report, series, write_table
from tests.comparing import assert_matches_sql


def test_snapshot_keeps_latest_reading_and_imputes_global_mean(spark, data, output):
    rows = [
        (1, "tied", at(), 10.0, 0),
        (2, "tied", at(), 20.0, 1),
        (3, "untimed", None, float("nan"), 2),
        (4, "untimed", at(days=9), 60.0, 0),
        (5, None, at(), float("-inf"), 9),
    ]
    columns = [
        "reading_id",
        "device_id",
        "measured_at",
        "temperature_c",
        "health_score",
    ]
    write_table(
        data, "fibre_readings", [dict(zip(columns, row, strict=True)) for row in rows]
    )

    devices = by(snapshots.fibre_snapshot(spark, data, output), "device_id")
    assert {device_id: row.temperature_c for device_id, row in devices.items()} == {
        "tied": 20,
        "untimed": 30,
        "nan": 30,
    }
    assert devices["tied"].rx_power_dbm is None
    expected_counts = {
        "rows_read": 5,
        "rows_removed": 2,
        "devices": 3,
        "optimal": 0,
        "degraded": 1,
        "critical": 1,
    }
    assert report(output, "fibre_snapshot") == expected_counts
    assert (
        next(Path(output, "fibre", "snapshot").glob("*.csv"))
        .read_text()
        .startswith("device_id,temperature_c,")
    )


def test_missing_column_raises(spark, data):
    frame(spark, "copper_readings", [{"reading_id": 1}]).drop("city").write.parquet(
        f"{data}/copper_readings.parquet"
    )
    with pytest.raises(MissingColumnsError, match="city"):
        snapshots.copper_snapshot(spark, data)


def test_failed_initial_load_resumes_and_later_merges_are_idempotent(
    spark, tmp_path, data, output, monkeypatch
):
    write_table(
        data, "copper_readings", series("line", "snr_margin_down_db", [10.0] * 6)
    )
    original_merge = snapshots.DeviceTable.merge
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            snapshots.DeviceTable, "merge", lambda *args: original_merge(*args) or 1 / 0
        )
        snapshots.incremental_snapshot_merge(spark, data, output)
    assert (
        snapshots.incremental_snapshot_merge(spark, data, output, batches=2)
        .first()
        .row_count
        == 6
    )

    write_table(
        tmp_path / "delivery",
        "copper_readings",
        [{"reading_id": 9, "device_id": "line"}],
    )
    for _ in range(2):
        merged_row = snapshots.merge_new_readings(
            spark, f"{tmp_path}/delivery", output, batch=20260330
        ).first()
    assert (
        merged_row.reading_id,
        merged_row.row_count,
        merged_row.snr_margin_down_db,
    ) == (9, 7, 10)


def test_new_files_are_merged_once_regardless_of_reading_ids(
    spark, awkward_fleet, data, output
):
    rows = awkward.generate_tables()["copper_readings"]
    table_dir = Path(data, "copper_readings.parquet")
    for part in range(3):
        write_table(data, "copper_readings", rows[part::3])
        snapshots.incremental_snapshot_merge(spark, data, output)
        # Overwrite the file with zeros to verify that a merged file is never read again.
        merged_file = table_dir / f"part-{part}.parquet"
        merged_file.write_bytes(bytes(merged_file.stat().st_size))
    result_df = snapshots.incremental_snapshot_merge(spark, data, output)
    assert_matches_sql(
        result_df, snapshots_sql.INCREMENTAL_SNAPSHOT_MERGE, awkward_fleet
    )

    merged_file.write_bytes(b"shorter")
    with pytest.raises(ValueError, match="part-2.parquet has changed"):
        snapshots.incremental_snapshot_merge(spark, data, output)


def test_merge_is_idempotent_and_recovers_from_failed_commit(
    spark, awkward_fleet, output, monkeypatch
):
    rows = awkward.generate_tables()["copper_readings"]
    first_df, second_df, third_df = (
        frame(spark, "copper_readings", rows[start::3]) for start in range(3)
    )
    device_table = snapshots.DeviceTable(Workspace.at(spark, output), COPPER)
    device_table.merge(first_df, 0)
    device_table.merge(first_df, 0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "commit", lambda *_: 1 / 0)
        device_table.merge(second_df, 1)
    assert (
        sum(row.row_count for row in device_table.read().collect()) == first_df.count()
    )

    reopened_table = snapshots.DeviceTable(Workspace.at(spark, output), COPPER)
    reopened_table.merge(second_df, reopened_table.table.next_batch())
    reopened_table.merge(third_df, 5)
    assert_matches_sql(
        reopened_table.read(), snapshots_sql.INCREMENTAL_SNAPSHOT_MERGE, awkward_fleet
    )
    with pytest.raises(ValueError, match="too late"):
        reopened_table.merge(third_df, 3)
