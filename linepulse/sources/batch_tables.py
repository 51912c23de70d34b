"""Parquet tables written in numbered batches, for incremental jobs and streaming sinks.

A batch becomes visible only once its folder is committed, and committed batches are immutable. A job can therefore
stop at any point and replay its last batch: readers see each batch atomically and exactly once.
"""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, unix_date
from pyspark.sql.types import StructType

from linepulse.toolkit import files
from linepulse.toolkit.frames import keep_last
from linepulse.toolkit.small_tables import create_local_dataframe

BATCH = "_batch"
NOTE = "_note.json"
UNDATED = -(2**31)
BATCHES_PER_BASE = 16


class BatchLog:
    """An append-only, single-writer table."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._known_batches: list[int] = []

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order.

        The writer caches the IDs, so a long-running stream lists the table directory only once.
        """
        return self._known_batches or [
            int(name) for name in files.list_committed_folders(self.spark, self.path)
        ]

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def has(self, batch: int) -> bool:
        """Return whether the batch is committed."""
        return files.is_committed(self.spark, self._folder(batch))

    def append(self, rows: DataFrame, batch: int, note: Any = None) -> None:
        """Commit ``rows`` and optional JSON metadata (``note``) as the given batch, unless it is already committed."""
        if not self.has(batch):
            rows.select(*self.schema.names).write.mode("overwrite").parquet(
                self._folder(batch)
            )
            if note is not None:
                files.write_json(self.spark, f"{self._folder(batch)}/{NOTE}", note)
            files.commit(self.spark, self._folder(batch))
            self._known_batches = sorted({*self.batches(), batch})

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batches = self.batches() if batches is None else batches
        if not batches:
            return create_local_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, batches))

    def read_last(self) -> DataFrame:
        """Read the latest batch, for tables where each batch is a full snapshot."""
        return self.read(self.batches()[-1:])

    def last_note(self) -> Any:
        """Return the metadata committed with the latest batch, or None."""
        path = f"{self._folder(self.next_batch() - 1)}/{NOTE}"
        return (
            files.read_json(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )

    def _folder(self, batch: int) -> str:
        return f"{self.path}/{batch:012d}"


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    An upsert writes only the changed rows. These deltas are periodically compacted into a new base snapshot, so a
    read merges one base with a bounded number of deltas regardless of the table's age. For each key, the row with
    the highest ``precedence`` values is kept, with ties broken by the latest batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
    ):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        storage_schema = StructType(list(schema)).add(BATCH, "long")
        self.keys = list(keys)
        self.precedence = precedence
        self._changes = BatchLog(spark, f"{path}/changes", storage_schema)
        self._bases = BatchLog(spark, f"{path}/base", storage_schema)

    def has(self, batch: int) -> bool:
        """Return whether the batch has been applied."""
        return self._changes.has(batch)

    def next_batch(self) -> int:
        """Return the ID that follows the last applied batch."""
        return self._changes.next_batch()

    def last_note(self) -> Any:
        """Return the metadata committed with the latest batch, or None."""
        return self._changes.last_note()

    def changes(self, batch: int) -> DataFrame:
        """Return the rows written by the given batch."""
        return self._changes.read([batch]).drop(BATCH)

    def upsert(self, rows: DataFrame, batch: int, note: Any = None) -> None:
        """Upsert ``rows`` (at most one per key) as the given batch. Batch IDs must increase; a replay is a no-op."""
        self._changes.append(
            rows.withColumn(BATCH, lit(batch).cast("long")), batch, note
        )
        base_batches, delta_batches = self._current()
        if len(delta_batches) >= BATCHES_PER_BASE:
            self._bases.append(
                self._merge(base_batches, delta_batches, None), delta_batches[-1]
            )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a semi join on ``only``, a DataFrame of key columns."""
        return self._merge(*self._current(), only).drop(BATCH)

    def _current(self) -> tuple[list[int], list[int]]:
        base = self._bases.batches()[-1:]
        return base, [
            batch for batch in self._changes.batches() if not base or batch > base[0]
        ]

    def _merge(
        self, base_batches: list[int], delta_batches: list[int], only: DataFrame | None
    ) -> DataFrame:
        rows = self._changes.read(delta_batches)
        columns = rows.columns
        if base_batches:
            rows = rows.unionByName(self._bases.read(base_batches))
        if only is not None:
            rows = rows.join(only, only.columns, "left_semi")
        if len(base_batches) + len(delta_batches) > 1:
            rows = keep_last(rows, self.keys, struct(*self.precedence, BATCH))
        return rows.select(*columns)


def to_epoch_day(timestamp_col: str) -> Column:
    """Convert a timestamp column to days since the Unix epoch, mapping nulls to :data:`UNDATED`."""
    return coalesce(unix_date(col(timestamp_col).cast("date")), lit(UNDATED))


class DailyLog:
    """A log of streamed rows, partitioned by the day of the ``time`` column so each batch can prune partitions.

    Appends are at-least-once: a batch replayed after a restart is written again, so readers must tolerate duplicates.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, time: str
    ):
        self.spark = spark
        self.path = path
        self.time = time
        self.schema = StructType(
            list(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
        )
        self.schema.add(BATCH, "long")

    def append(self, rows: DataFrame, batch: int) -> None:
        """Append ``rows``, tagged with their batch ID."""
        batch_df = rows.withColumn(BATCH, lit(batch).cast("long"))
        output_df = batch_df.select(
            *self.schema.names, to_epoch_day(self.time).alias("day")
        )
        output_df.write.mode("append").partitionBy("day").parquet(self.path)

    def days_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct epoch days in ``rows``."""
        return {
            day for (day,) in rows.select(to_epoch_day(self.time)).distinct().collect()
        }

    def read(self, day_filter: Callable[[int], bool], before: int) -> DataFrame:
        """Read the partitions that match ``day_filter``, keeping rows with a batch ID less than ``before``."""
        partitions = files.list_matching_names(self.spark, f"{self.path}/day=*")
        folders = [
            f"{self.path}/{name}"
            for name in partitions
            if day_filter(int(name.removeprefix("day=")))
        ]
        reader = self.spark.read.schema(self.schema)
        rows = (
            reader.parquet(*folders)
            if folders
            else create_local_dataframe(self.spark, self.schema)
        )
        return rows.filter(col(BATCH) < before).drop(BATCH)
