"""Streams fed out of order in several batches, and stopped at the worst moments, end with the same tables."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from linepulse.sources.workspace import Workspace
from linepulse.streaming import readings, results_sql, scores, triggers, uploads
from linepulse.streaming.runner import CheckpointMismatchError, StreamOptions
from linepulse.toolkit import files
from tests import awkward
from tests.building import at, write_table
from tests.comparing import assert_matches_sql

SOURCES = {
    uploads.stream_csv_ingest: ["csv_uploads"],
    readings.stream_latest_reading: ["fibre_readings"],
    readings.stream_rolling_trend: ["fibre_readings", "copper_readings"],
    readings.stream_city_health: ["fibre_readings"],
    scores.stream_gauge_refresh: ["model_scores"],
    scores.stream_auto_tickets: ["model_scores"],
    scores.stream_reply_matching: ["model_scores", "diagnosis_replies"],
    triggers.stream_retraining_triggers: ["watcher_polls"],
}


@contextmanager
def _fail_at_commit(monkeypatch, after: bool):
    commit = files.commit

    def stop(spark, folder):
        if after:
            commit(spark, folder)
        raise OSError("stopped by the test")

    with monkeypatch.context() as broken, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        broken.setattr(files, "commit", stop)
        yield


@pytest.mark.parametrize("job", SOURCES)
def test_batches_stops_and_late_rows_change_nothing(
    spark, data, output, monkeypatch, job
):
    tables = awkward.generate_tables()

    def deliver(part):
        for name in SOURCES[job]:
            write_table(data, name, tables[name][part::3])

    for part, after in enumerate([True, False]):
        deliver(part)
        with _fail_at_commit(monkeypatch, after):
            job(spark, data, output)
    deliver(2)
    assert_matches_sql(
        job(spark, data, output), getattr(results_sql, job.__name__.upper()), data
    )


@pytest.mark.parametrize("lost", ["checkpoint", "devices"])
def test_tables_and_checkpoint_must_belong_together(
    spark, tmp_path, data, output, lost
):
    write_table(data, "fibre_readings", [{"reading_id": 1, "device_id": "a"}])
    readings.stream_latest_reading(spark, data, output)
    partial = shutil.copytree(
        output, tmp_path / "restored", ignore=shutil.ignore_patterns(lost)
    )
    write_table(data, "fibre_readings", [{"reading_id": 2, "device_id": "b"}])
    for _ in range(2):
        with pytest.raises(CheckpointMismatchError):
            readings.stream_latest_reading(spark, data, str(partial))


@pytest.mark.parametrize(
    "job",
    [
        readings.stream_city_health,
        scores.stream_reply_matching,
        triggers.stream_retraining_triggers,
    ],
)
def test_a_batch_opens_no_log_of_days_long_past(spark, data, output, job):
    def deliver(day):
        rows = [
            dict.fromkeys(
                ("reading_id", "score_id", "reply_id", "poll_id"), 24 * day + hour
            )
            | dict.fromkeys(
                ("measured_at", "scored_at", "received_at", "polled_at"),
                at(days=day, hours=hour),
            )
            | {
                "site_id": 1,
                "launcher_up": True,
                "class_probabilities": {"optimal": 0, "degraded": 0, "critical": 1},
            }
            for hour in (0, 12)
        ]
        for name in SOURCES[job]:
            write_table(data, name, rows)
        return job(spark, data, output)

    deliver(0)
    old = list(Path(output).rglob("day=*/*.parquet"))
    deliver(5)
    for file in old:
        file.write_text("damage made up for the test")
    assert old
    assert_matches_sql(deliver(10), getattr(results_sql, job.__name__.upper()), data)


def test_a_newer_upload_replaces_rows_and_a_late_older_one_does_not(
    spark, data, output
):
    for upload_id, lines in ((2, "second,\nbad"), (3, "third,\nworse"), (1, "first,")):
        upload = {
            "upload_id": upload_id,
            "object_key": "a.csv",
            "feed": "ZORVEK",
            "modified_at": at(),
        }
        write_table(
            data,
            "csv_uploads",
            [upload | {"csv_text": f"device_id,timestamp\n{lines}"}],
        )
    uploads.stream_csv_ingest(
        spark, data, output, options=StreamOptions(bytes_per_batch=1)
    )
    ingested = uploads.IngestedFiles(Workspace.at(spark, output))
    assert ingested.lines.batches() == [0, 1, 2]
    assert [row.device_id for row in ingested.accepted().collect()] == ["third"]
    assert [
        (row.line, row.reject_reason) for row in ingested.quarantined().collect()
    ] == [("worse", "wrong_field_count")]


def test_a_late_poll_withdraws_a_launch(spark, data, output):
    def poll(minute, version):
        return {
            "poll_id": minute,
            "site_id": 1,
            "polled_at": at(minutes=minute),
            "fibre_modified_at": at(seconds=version),
            "launcher_up": True,
        }

    write_table(data, "watcher_polls", [poll(5, 1), poll(10, 2)])
    assert triggers.stream_retraining_triggers(spark, data, output).count() == 1
    write_table(data, "watcher_polls", [poll(0, 2)])
    assert triggers.stream_retraining_triggers(spark, data, output).count() == 0


@pytest.mark.parametrize(
    "job",
    [
        readings.stream_city_health,
        scores.stream_auto_tickets,
        scores.stream_reply_matching,
    ],
)
def test_a_lateness_limit_that_is_kept_changes_nothing(spark, data, output, job):
    for name in SOURCES[job]:
        for part in range(2):
            write_table(data, name, awkward.generate_tables()[name][part::2])
    result = job(
        spark,
        data,
        output,
        options=StreamOptions(bytes_per_batch=1, lateness=timedelta(days=60)),
    )
    assert_matches_sql(result, getattr(results_sql, job.__name__.upper()), data)


def test_readings_beyond_the_lateness_limit_are_ignored(spark, data, output):
    for reading_id, day in enumerate([10, 0]):
        write_table(
            data,
            "fibre_readings",
            [{"reading_id": reading_id, "measured_at": at(days=day)}],
        )
        hours = readings.stream_city_health(
            spark, data, output, options=StreamOptions(lateness=timedelta(days=7))
        )
    assert [row.window_start for row in hours.collect()] == [at(days=10)]


def test_a_following_stream_picks_up_a_file_that_lands_later_with_an_old_date(
    spark, tmp_path, data, output
):
    def wait_for_batch(number):
        while not Path(
            output, "streams", "latest_reading", "checkpoint", "commits", str(number)
        ).exists():
            assert not running.done() and time.monotonic() < deadline
            time.sleep(0.1)

    write_table(data, "fibre_readings", [{"reading_id": 1, "device_id": "a"}])
    write_table(tmp_path, "fibre_readings", [{"reading_id": 2, "device_id": "a"}])
    late = tmp_path / "fibre_readings.parquet" / "part-0.parquet"
    os.utime(late, (1, 1))
    options = StreamOptions(follow=True, interval=timedelta(seconds=0.2))
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            readings.stream_latest_reading, spark, data, output, options=options
        )
        try:
            wait_for_batch(0)
            Path(data, "fibre_readings.parquet", "late.parquet").hardlink_to(late)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert running.result().first().reading_id == 2
