"""Utilities for reading streams and running them with idempotent micro-batch writers."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linepulse.sources.batch_tables import DailyLog
from linepulse.sources.tables import stream_table
from linepulse.toolkit import files
from linepulse.toolkit.scratch import materialize, scratch_scope

EVENT_TIME = "event_time"

Writer = Callable[[DataFrame, int], None]

# State grows with the device fleet, so use RocksDB to keep it on executor disks rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and watermark options for a streaming query.

    By default the query processes the available files and stops; with ``follow`` it polls every ``interval``.
    Deduplication state is kept indefinitely unless ``lateness`` sets a watermark delay. The watermark bounds the
    state, but records that arrive later than the delay are dropped.
    """

    follow: bool = False
    interval: timedelta = timedelta(seconds=30)
    bytes_per_batch: int = 64 * 1024**3
    lateness: timedelta | None = None

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        """Read a table as a stream using its declared schema."""
        return stream_table(spark, data_dir, table_name, self.bytes_per_batch)

    def with_event_time(
        self, df: DataFrame, time_col: str, output_col: str
    ) -> DataFrame:
        """Add an event-time column from a TIMESTAMP_NTZ column, with a watermark if ``lateness`` is set.

        The conversion is independent of the session time zone.
        """
        event_time = expr(
            f"timestamp_micros(0) + ({time_col} - TIMESTAMP_NTZ '1970-01-01')"
        )
        events = df.withColumn(output_col, event_time)
        return (
            events.withWatermark(output_col, f"{self.lateness.total_seconds()} seconds")
            if self.lateness
            else events
        )

    def without_copies(self, df: DataFrame, key: str, time_col: str) -> DataFrame:
        """Deduplicate a stream by ``key``. Duplicates share ``time_col``, so a watermark can evict their state."""
        events = self.with_event_time(
            drop_local_duplicates(df, key), time_col, EVENT_TIME
        )
        return events.dropDuplicates([key, EVENT_TIME]).drop(EVENT_TIME)


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's tables were not written with its current checkpoint, so their batch IDs do not match."""


DRAIN = StreamOptions()
_STARTING = threading.Lock()


def drop_local_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` within each Arrow batch, before any shuffle.

    Streaming ``dropDuplicates`` has no partial aggregation, so all duplicates of a row would otherwise go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema)


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any :data:`STATE_SETTINGS` not already set. A query copies the settings when it starts."""
    with _STARTING:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def with_batch_cache(write_batch: Writer) -> Writer:
    """Wrap a writer to cache each micro-batch. Use for writers that read the batch more than once."""

    def write_cached(batch_df: DataFrame, batch_id: int) -> None:
        try:
            write_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return write_cached


def run_stream(
    df: DataFrame,
    mode: str,
    write_batch: Writer,
    has_batch: Callable[[int], bool],
    folder: str,
    options: StreamOptions,
) -> None:
    """Run a stream with ``write_batch`` as its sink until it terminates, checkpointing under ``folder``.

    After a restart, Spark may replay the last batch with the same ID. If ``has_batch`` reports it as already written,
    it goes to a no-op sink, because it must still be computed to advance the stream's state. This is only valid for
    the checkpoint that wrote the tables, so its query ID is stored with them and any other checkpoint is rejected.
    """
    spark = df.sparkSession
    metadata_path = f"{folder}/checkpoint/metadata"
    owner_path = f"{folder}/query.json"

    def query_id(path: str) -> str | None:
        return files.read_json(spark, path)["id"] if files.exists(spark, path) else None

    if has_batch(0) and (
        query_id(metadata_path) is None
        or query_id(owner_path) not in (None, query_id(metadata_path))
    ):
        raise CheckpointMismatchError(
            f"the tables in {folder} have lost their checkpoint; use a new output folder"
        )
    committed_ids = files.list_matching_names(
        spark, f"{folder}/checkpoint/commits/[0-9]*"
    )
    if committed_ids and not has_batch(max(map(int, committed_ids))):
        raise CheckpointMismatchError(
            f"the checkpoint in {folder} is ahead of its tables; use a new output folder"
        )

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(batch_id):
            batch_df.write.format("noop").mode("overwrite").save()
            return
        if batch_id == 0:
            files.write_json(spark, owner_path, {"id": query_id(metadata_path)})
        with scratch_scope(spark):
            write_batch(batch_df, batch_id)

    interval = f"{options.interval.total_seconds()} seconds"
    trigger = {"processingTime": interval} if options.follow else {"availableNow": True}
    writer = (
        df.writeStream.outputMode(mode)
        .trigger(**trigger)
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    with _use_state_store_settings(spark):
        query = writer.foreachBatch(write_idempotently).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_deduplicated_stream(
    readings: DataFrame,
    write_batch: Writer,
    has_batch: Callable[[int], bool],
    folder: str,
    options: StreamOptions,
) -> None:
    """Deduplicate a stream of readings so that ``write_batch`` receives each one once, even if it is redelivered.

    Duplicates share a timestamp, so each batch is anti-joined only against the stored IDs for the days it covers, and
    its cost does not grow with history. If ``lateness`` is set, Spark's watermarked deduplication is used instead.
    """
    if options.lateness:
        deduplicated = options.without_copies(readings, "reading_id", "measured_at")
        return run_stream(
            deduplicated,
            "append",
            with_batch_cache(write_batch),
            has_batch,
            folder,
            options,
        )
    seen_ids = DailyLog(
        readings.sparkSession, f"{folder}/seen", "reading_id BIGINT", "measured_at"
    )

    def write_unseen(batch_df: DataFrame, batch_id: int) -> None:
        distinct = materialize(batch_df.distinct())
        days = seen_ids.days_of(distinct)
        unseen = materialize(
            distinct.join(
                seen_ids.read(lambda day: day in days, batch_id),
                "reading_id",
                "left_anti",
            )
        )
        seen_ids.append(unseen, batch_id)
        write_batch(unseen, batch_id)

    return run_stream(readings, "append", write_unseen, has_batch, folder, options)
