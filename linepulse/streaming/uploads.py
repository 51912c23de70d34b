"""Streaming ingestion of CSV uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from linepulse.operators.uploads import (
    COPPER_FEED,
    FIBRE_LAYOUT,
    get_latest_uploads,
    parse_lines,
    upload_order,
)
from linepulse.sources.batch_tables import BatchLog, KeyedTable
from linepulse.sources.workspace import Workspace
from linepulse.streaming.runner import DRAIN, StreamOptions, run_stream
from linepulse.toolkit.frames import keep_last

FILE_SCHEMA = """
    object_key STRING, upload_id BIGINT, modified_at TIMESTAMP_NTZ, feed STRING,
    accepted BIGINT, rejected BIGINT, latest_measured_at TIMESTAMP_NTZ"""
LINE_SCHEMA = """
    upload_id BIGINT, line_no INT, device_id STRING, product_class STRING, measured_at TIMESTAMP_NTZ,
    temperature_c DOUBLE, rx_power_dbm DOUBLE, bias_current_ua DOUBLE, supply_voltage_v DOUBLE,
    health_score INT, root_cause STRING, city STRING, feed STRING, reject_reason STRING, line STRING"""


class IngestedFiles:
    """Parsed lines from all fibre uploads, with a registry of the current upload for each object key.

    Only lines from registered uploads are visible, so registering a newer upload atomically replaces a file's rows
    without rewriting them.
    """

    def __init__(self, workspace: Workspace):
        self.folder = workspace.path("streams", "csv_ingest")
        self.lines = BatchLog(workspace.spark, f"{self.folder}/lines", LINE_SCHEMA)
        self.register = KeyedTable(
            workspace.spark,
            f"{self.folder}/files",
            FILE_SCHEMA,
            ["object_key"],
            ["modified_at", "upload_id"],
        )

    def add(self, uploads: DataFrame, batch: int) -> None:
        """Parse and store the lines from a batch of uploads, then upsert the uploads into the registry."""
        fibre_uploads = get_latest_uploads(uploads).filter(col("feed") != COPPER_FEED)
        self.lines.append(
            parse_lines(fibre_uploads, FIBRE_LAYOUT).filter("line_no > 1"), batch
        )
        line_stats = (
            self.lines.read([batch])
            .groupBy("upload_id")
            .agg(
                expr("count_if(reject_reason IS NULL) AS accepted"),
                expr("count(reject_reason) AS rejected"),
                expr(
                    "max(measured_at) FILTER (WHERE reject_reason IS NULL) AS latest_measured_at"
                ),
            )
        )
        latest = keep_last(uploads.drop("csv_text"), ["object_key"], upload_order())
        self.register.upsert(
            latest.join(line_stats, "upload_id", "left").fillna(
                0, ["accepted", "rejected"]
            ),
            batch,
        )

    def files(self) -> DataFrame:
        """Return the current upload for each fibre object, with its line counts."""
        return (
            self.register.read()
            .filter(col("feed") != COPPER_FEED)
            .drop("modified_at", "feed")
        )

    def accepted(self) -> DataFrame:
        """Return the valid parsed lines from the current uploads."""
        valid_lines = self._current().filter(col("reject_reason").isNull())
        return valid_lines.drop("reject_reason", "line").withColumnRenamed(
            "feed", "vendor"
        )

    def quarantined(self) -> DataFrame:
        """Return the rejected lines from the current uploads, with their rejection reasons."""
        return (
            self._current()
            .filter(col("reject_reason").isNotNull())
            .select("upload_id", "line_no", "reject_reason", "line")
        )

    def _current(self) -> DataFrame:
        return self.lines.read().join(self.files(), "upload_id", "left_semi")


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Ingest fibre CSV files as they arrive, replacing the rows of any re-uploaded file.

    Returns the current upload for each object, with accepted and rejected line counts. Use ``IngestedFiles`` to read
    the lines themselves.
    """
    ingested = IngestedFiles(Workspace.at(spark, output_dir))
    run_stream(
        options.read(spark, data_dir, "csv_uploads"),
        "append",
        ingested.add,
        ingested.register.has,
        ingested.folder,
        options,
    )
    return ingested.files()
