import os
from datetime import timedelta
from pathlib import Path

from linepulse.plans import monitoring_sql
from linepulse.plans.monitoring import (
    dashboard_refresh,
    export_gauges,
    monitoring_refresh,
)
from tests import awkward
from tests.building import at, frame, report, series, write_table
from tests.comparing import assert_matches_sql

SOURCES = (
    "fibre_readings",
    "copper_readings",
    "model_runs",
    "model_scores",
    "diagnosis_replies",
)


def _make_unreadable(file: Path) -> None:
    """Damage made up for the tests: it shows only to a job that opens the file again."""
    original_stat = file.stat()
    file.write_bytes(bytes(original_stat.st_size))
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_incremental_refresh_reads_only_new_readings_and_skips_unchanged_tables(
    spark, awkward_fleet, data, output
):
    tables = awkward.generate_tables()
    for name in SOURCES[2:]:
        write_table(data, name, tables[name])
    for batch in range(2):
        for name in SOURCES[:2]:
            write_table(data, name, tables[name][batch::2])
        dashboard_refresh(spark, data, output, strict=True)
        for file in Path(data).glob("*/*.parquet"):
            _make_unreadable(file)
    result_df = dashboard_refresh(spark, data, output, strict=True)
    assert_matches_sql(result_df, monitoring_sql.DASHBOARD_REFRESH, awkward_fleet)


def test_missing_column_does_not_reset_gauge_and_overwritten_table_is_reloaded(
    spark, data, output
):
    def write_and_refresh(readings_df, mode):
        readings_df.write.mode(mode).parquet(f"{data}/fibre_readings.parquet")
        gauge_df = monitoring_refresh(spark, data, output).filter(
            "family = 'fibre' AND gauge = 'urgent_devices'"
        )
        return gauge_df.first().gauge_value, report(output, "headline_gauges")[
            "failed_sources"
        ].get("fibre_readings", "")

    degrading_df = frame(
        spark,
        "fibre_readings",
        series("box", "rx_power_dbm", [-18.0 - step for step in range(10)]),
    )
    assert write_and_refresh(degrading_df, "append") == (1, "")
    for mode in ("append", "overwrite"):
        urgent_count, error = write_and_refresh(degrading_df.drop("rx_power_dbm"), mode)
        assert urgent_count == 1 and "rx_power_dbm" in error
    stable_df = frame(
        spark, "fibre_readings", series("other", "rx_power_dbm", [-18.0] * 10)
    )
    assert write_and_refresh(stable_df, "overwrite") == (0, "")


def test_failed_source_retains_previous_gauges_while_others_refresh(
    spark, data, output
):
    def refresh(**options):
        gauges_df = monitoring_refresh(spark, data, output, **options).filter(
            "family = 'fibre'"
        )
        return dict(gauges_df.select("gauge", "gauge_value").collect())

    def make_reply(id_):
        return {
            "reply_id": id_,
            "score_id": id_,
            "family": "fibre",
            "device_id": str(id_),
            "received_at": at(),
        }

    write_table(
        data,
        "model_runs",
        [
            {
                "run_id": 1,
                "site_id": 1,
                "family": "fibre",
                "finished_at": at(),
                "metrics": {"accuracy": 0.9},
            }
        ],
    )
    write_table(data, "diagnosis_replies", [make_reply(1)])
    assert refresh() == {"accuracy": 0.9, "diagnosed_total": 1}
    assert report(output, "headline_gauges")["failed_sources"].keys() == {
        "model_scores",
        "fibre_readings",
        "copper_readings",
    }

    # Simulate a corrupt Parquet file.
    Path(data, "model_runs.parquet", "part-1.parquet").write_text("not a Parquet file")
    write_table(data, "diagnosis_replies", [make_reply(2)])
    assert refresh(refreshes=2, interval=timedelta(0)) == {
        "accuracy": 0.9,
        "diagnosed_total": 2,
    }
    assert "model_runs" in report(output, "headline_gauges")["failed_sources"]
    refresh_times = dict(
        spark.read.parquet(f"{output}/headline_gauges/000000000002")
        .select("gauge", "refreshed_at")
        .collect()
    )
    assert refresh_times["accuracy"] < refresh_times["diagnosed_total"]


def test_export_gauges_escapes_label_values(spark, data, output):
    metrics = {
        "accuracy": 0.9,
        "per_vendor": [{"vendor": 'a "b"\\\n', "accuracy": 0.5}],
    }
    write_table(
        data,
        "model_runs",
        [
            {
                "run_id": 1,
                "site_id": 1,
                "family": "fibre",
                "finished_at": at(),
                "metrics": metrics,
            }
        ],
    )
    dashboard_refresh(spark, data, output)
    export_gauges(spark, output, output)
    lines = [
        line
        for file in Path(output, "exposition").glob("*.txt")
        for line in file.read_text().splitlines()
    ]
    assert 'linepulse_accuracy{family="fibre",vendor="ALL"} 0.9' in lines
    assert (
        r'linepulse_accuracy_by_vendor{family="fibre",vendor="a \"b\"\\\n"} 0.5'
        in lines
    )
