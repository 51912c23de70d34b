"""Load raw CSV files from storage as input tables for the jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    get,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    size,
    split,
    struct,
    to_csv,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from linepulse.families import Family
from linepulse.functions.numbers import first_match
from linepulse.operators.uploads import COPPER_LAYOUT, cast_field
from linepulse.sources.schemas import TABLES
from linepulse.sources.tables import require_columns
from linepulse.toolkit import files


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files under ``<folder>/<feed>/`` into the ``csv_uploads`` schema, one row per file."""
    files_df = spark.read.load(
        folder, format="binaryFile", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    path_parts = split(regexp_replace("path", r"\A[^/]*(//[^/]*)?/", ""), "/")
    relative_parts = F.slice(
        path_parts, files.depth(spark, folder) + 1, size(path_parts)
    )
    return files_df.select(
        xxhash64("path", "modificationTime").alias("upload_id"),
        array_join(relative_parts, "/").alias("object_key"),
        get(relative_parts, 0).alias("feed"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        make_valid_utf8(col("content").cast("string")).alias("csv_text"),
    )


def read_readings(spark: SparkSession, path: str, family: Family) -> DataFrame:
    """Parse CSV exports that share a header into typed rows, with a ``line_id`` that increases in read order.

    Invalid numbers become null. A row with the wrong field count or an invalid timestamp gets a ``reject_reason``
    and keeps its text in ``line``, because a null timestamp would be treated as the device's latest reading.
    """
    dialect = {"header": True, "escape": '"', "enforceSchema": False}
    schema = spark.read.options(**dialect).csv(path).schema.add("_damaged", "string")
    df = spark.read.options(**dialect).csv(
        path, schema, columnNameOfCorruptRecord="_damaged"
    )
    df = df.withColumnsRenamed(dict(COPPER_LAYOUT.old_names))
    require_columns(df.columns, ["device_id", "timestamp", *family.features], path)

    measured_at = col("timestamp").try_cast("timestamp_ntz")
    reject_rules = [
        (col("_damaged").isNotNull(), "wrong_field_count"),
        (col("timestamp").isNotNull() & measured_at.isNull(), "invalid_timestamp"),
    ]
    reason = first_match(reject_rules)
    line = coalesce("_damaged", to_csv(struct(df.colRegex("`(?!_damaged$).*`"))))
    fields = (
        field
        for field in StructType.fromDDL(TABLES[family.table])
        if field.name in df.columns
    )
    typed_columns = (
        (
            field.name
            if field.dataType.typeName() == "string"
            else cast_field(field.name, col(field.name))
        )
        for field in fields
        if field.name not in ("reading_id", "measured_at")
    )
    return df.select(
        monotonically_increasing_id().alias("line_id"),
        measured_at.alias("measured_at"),
        *typed_columns,
        reason.alias("reject_reason"),
        when(reason.isNotNull(), line).alias("line"),
    )
