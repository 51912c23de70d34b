"""Write results as Parquet, CSV or nested JSON records, and read them back with an explicit schema."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Use standard quoting and no whitespace trimming so that any string round-trips unchanged.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A Unicode noncharacter. With the default null marker, the reader would also parse a quoted empty string as null.
_UNUSED_NULL_MARKER = "\uffff"


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed while ``rows`` is written, avoiding an extra pass over the data."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_by_outcome(rows: DataFrame, path: str, outcome: Column) -> DataFrame:
    """Overwrite a Parquet table partitioned by ``outcome`` in a single pass, and read it back."""
    output_df = rows.withColumn("outcome", outcome)
    output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("outcome").parquet(path)
    return rows.sparkSession.read.schema(output_df.schema).parquet(path)


def write_with_quarantine(rows: DataFrame, path: str, is_rejected: Column) -> DataFrame:
    """Write ``accepted`` and ``quarantined`` partitions using :func:`write_by_outcome`."""
    return write_by_outcome(
        rows, path, when(is_rejected, "quarantined").otherwise("accepted")
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a folder of CSV files, each with a header."""
    rows.write.mode("overwrite").options(
        timestampNTZFormat=TIME_FORMAT, **CSV_DIALECT
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by :func:`write_csv`, failing on a header/schema mismatch or a malformed record."""
    reader = spark.read.schema(schema).options(**CSV_DIALECT)
    return reader.csv(
        path,
        multiLine=True,
        nullValue=_UNUSED_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST",
    )


def write_records(records: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder of JSON Lines files, preserving accented characters and null fields, and read it back."""
    records.write.mode("overwrite").option("timestampNTZFormat", TIME_FORMAT).json(
        path, ignoreNullFields=False
    )
    return read_records(records.sparkSession, path, records.schema)


def read_records(
    spark: SparkSession, path: str, schema: StructType | str, *, arrays: bool = False
) -> DataFrame:
    """Read JSON Lines, or one JSON array per file if ``arrays`` is set, failing on malformed records."""
    return spark.read.schema(schema).json(path, multiLine=arrays, mode="FAILFAST")
