"""Jobs that maintain the model input table, which has one cleaned row per device."""

from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, zeroifnull

from linepulse.families import COPPER, FIBRE, HEALTH_CLASSES, Family
from linepulse.functions.numbers import finite_or_null
from linepulse.operators import cleaning
from linepulse.sources.batch_tables import KeyedTable
from linepulse.sources.formats import observe_metrics, read_csv, write_csv
from linepulse.sources.tables import read_table, table_path
from linepulse.sources.workspace import Workspace
from linepulse.toolkit import files


def fibre_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each fibre device's latest reading to ``fibre/snapshot``, imputing missing values with fleet means.

    This is the health model's input, one row per device. A reading with a null timestamp is treated as the latest, and
    readings with a null device id are grouped under ``nan``.
    """
    return materialize_snapshot(Workspace.at(spark, output_dir), data_dir, FIBRE)


def copper_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each copper line's latest reading to ``copper/snapshot``, imputing missing values with fleet means.

    This is the health model's input, one row per device. A reading with a null timestamp is treated as the latest, and
    readings with a null device id are grouped under ``nan``.
    """
    return materialize_snapshot(Workspace.at(spark, output_dir), data_dir, COPPER)


def materialize_snapshot(
    workspace: Workspace, data_dir: str, family: Family
) -> DataFrame:
    """Write the family's snapshot and read it back."""
    write_snapshot(workspace, data_dir, family)
    return read_snapshot(workspace, family)


def write_snapshot(workspace: Workspace, data_dir: str, family: Family) -> int:
    """Overwrite the family's snapshot as CSV, report row counts, and return the number of devices."""
    attributes = ["health_score", *family.metadata]
    required_cols = [
        "reading_id",
        "device_id",
        "measured_at",
        *family.features,
        *attributes,
    ]
    readings = read_table(
        workspace.spark, data_dir, family.table, require=required_cols
    )
    latest_df = cleaning.get_latest_readings(
        readings, [*cleaning.finite_features(family), *attributes], rows=count("*")
    )
    return store_snapshot(
        workspace,
        cleaning.fill_with_means(latest_df, readings, family.features),
        family,
    )["devices"]


def store_snapshot(
    workspace: Workspace, devices: DataFrame, family: Family
) -> dict[str, int]:
    """Overwrite the family's snapshot with ``devices`` and return the reported metrics.

    ``devices`` must already be imputed and have a ``rows`` column with each device's reading count.
    """
    snapshot, observation = observe_metrics(
        devices,
        rows_read=zeroifnull(F.sum("rows")),
        rows_removed=zeroifnull(F.sum(col("rows") - 1)),
        devices=count("*"),
        **{
            name: count_if(col("health_score") == label)
            for label, name in enumerate(HEALTH_CLASSES)
        },
    )
    columns = ["device_id", *family.features, "health_score", *family.metadata]
    write_csv(snapshot.select(*columns), workspace.path(family.name, "snapshot"))
    workspace.report(f"{family.name}_snapshot", **observation.get)
    return observation.get


def read_snapshot(workspace: Workspace, family: Family) -> DataFrame:
    """Read the family's stored snapshot."""
    feature_fields = (f"{name} DOUBLE" for name in family.features)
    metadata_fields = (f"{name} STRING" for name in family.metadata)
    schema = ", ".join(
        ["device_id STRING", *feature_fields, "health_score INT", *metadata_fields]
    )
    return read_csv(workspace.spark, workspace.path(family.name, "snapshot"), schema)


class DeviceTable:
    """A device snapshot that is updated incrementally, without rereading history.

    Each row stores a device's latest reading before imputation, plus the sum and count of each feature over all
    its readings. Missing values are imputed at read time, so a change in a mean does not require rewriting rows.
    """

    def __init__(self, workspace: Workspace, family: Family):
        self.family = family
        self.columns = [
            "reading_id",
            "measured_at",
            *family.features,
            "health_score",
            *family.metadata,
        ]
        schema = [
            "device_id STRING, reading_id BIGINT, measured_at TIMESTAMP_NTZ, health_score INT, row_count BIGINT",
            *(f"{name} STRING" for name in family.metadata),
            *(
                f"{name} DOUBLE, {name}_sum DOUBLE, {name}_count BIGINT"
                for name in family.features
            ),
        ]
        self.table = KeyedTable(
            workspace.spark,
            workspace.path(family.name, "devices"),
            ", ".join(schema),
            ["device_id"],
        )

    def merge(
        self, readings: DataFrame, batch: int, commit_metadata: Any = None
    ) -> None:
        """Upsert the devices in a numbered batch of readings. Replaying a committed batch is a no-op."""
        if self.table.has(batch):
            return
        if batch < self.table.next_batch():
            raise ValueError(
                f"batch {batch} comes too late: the next number is {self.table.next_batch()}"
            )
        stat_cols = {"row_count": lit(1)}
        for name in self.family.features:
            stat_cols |= {
                f"{name}_sum": col(name),
                f"{name}_count": col(name).isNotNull().cast("long"),
            }
        cleaned_df = readings.withColumns(
            {name: finite_or_null(name) for name in self.family.features}
        )
        updates_df = cleaned_df.select(
            cleaning.device_id_or_placeholder(), *self.columns
        ).withColumns(stat_cols)
        combined_df = updates_df.unionByName(
            self.table.read(only=updates_df.select("device_id").distinct())
        )
        aggregates = {name: F.sum(name) for name in stat_cols}
        merged_df = cleaning.keep_last(
            combined_df, ["device_id"], cleaning.reading_order(), **aggregates
        )
        self.table.upsert(merged_df, batch, commit_metadata or self.table.last_note())

    def read(self) -> DataFrame:
        """Return the snapshot as of the last committed batch, with missing values imputed."""
        devices = self.table.read()
        means = (
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
            for name in self.family.features
        )
        imputed_df = cleaning.fill_nulls_from(devices, devices.agg(*means))
        return imputed_df.select("device_id", *self.columns, "row_count")


def incremental_snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Merge unprocessed copper reading files into the device table ``copper/devices``, and return it.

    The initial load is split into ``batches`` ranges of ``reading_id``; each later load is a single batch. Every batch
    commits a checkpoint of the ingested files and remaining ranges with its rows, so an interrupted job can resume. A
    file may be deleted once it is merged, but a change in its size raises an error.
    """
    device_table = DeviceTable(Workspace.at(spark, output_dir), COPPER)
    file_sizes = {
        name: size
        for name, (size, _) in files.list_data_files(
            spark, table_path(data_dir, COPPER.table)
        ).items()
    }

    def merge_ranges(taken: dict[str, int], loading: list[str], ranges: list) -> None:
        for range_number, (start, stop) in enumerate(ranges, 1):
            readings = read_table(spark, data_dir, COPPER.table, only=loading)
            next_checkpoint = {
                "taken": taken,
                "loading": loading,
                "ranges": ranges[range_number:],
            }
            batch_df = readings.filter(col("reading_id").between(start, stop - 1))
            device_table.merge(
                batch_df, device_table.table.next_batch(), next_checkpoint
            )

    checkpoint = device_table.table.last_note() or {
        "taken": {},
        "loading": [],
        "ranges": [],
    }
    processed_files = checkpoint["taken"]
    if changed_files := [
        name
        for name, size in file_sizes.items()
        if processed_files.get(name, size) != size
    ]:
        raise ValueError(
            f"{table_path(data_dir, COPPER.table)}{changed_files[0]} has changed since it was merged"
        )
    merge_ranges(**checkpoint)
    if new_files := [name for name in file_sizes if name not in processed_files]:
        readings = read_table(spark, data_dir, COPPER.table, only=new_files)
        num_batches = 1 if processed_files else batches
        min_id, max_id = readings.agg(
            zeroifnull(F.min("reading_id")), zeroifnull(F.max("reading_id"))
        ).first()
        boundaries = (
            min_id + (max_id + 1 - min_id) * i // num_batches
            for i in range(num_batches + 1)
        )
        merge_ranges(
            processed_files | file_sizes, new_files, list(pairwise(boundaries))
        )
    return device_table.read()


def merge_new_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    family: Family = COPPER,
    batch: int | None = None,
) -> DataFrame:
    """Merge all readings in ``data_dir`` into ``<family>/devices`` as one batch, and return the table.

    Pass a monotonically increasing ``batch`` number for each load, such as its date, to make reruns idempotent. If it
    is omitted, the next batch number is used.
    """
    device_table = DeviceTable(Workspace.at(spark, output_dir), family)
    device_table.merge(
        read_table(spark, data_dir, family.table),
        device_table.table.next_batch() if batch is None else batch,
    )
    return device_table.read()
