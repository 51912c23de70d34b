"""Readers for the input tables. Table ``name`` is the Parquet file or folder ``<data_dir>/<name>.parquet``."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegralType, StructField, StructType

from linepulse.families import FAMILIES, Family
from linepulse.sources.schemas import TABLES
from linepulse.toolkit import files
from linepulse.toolkit.frames import union_all
from linepulse.toolkit.small_tables import create_local_dataframe

# Maximum number of Parquet footers to read on the driver without launching a Spark job.
MAX_DRIVER_CHECK_FILES = 64
_TOP_LEVEL_FIELD = re.compile(r"^  \w+ \S+ (\w+)", re.MULTILINE)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``."""
    return f"{data_dir}/{name}.parquet"


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise :class:`MissingColumnsError` if any required columns are missing, listing all of them."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise MissingColumnsError(f"{source} lacks the column(s) {', '.join(missing)}")


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    require: Iterable[str] = (),
    only: Sequence[str] = (),
) -> DataFrame:
    """Read a table with its declared schema, optionally restricted to the files listed in ``only``.

    A column missing from any file is dropped, so a job that uses it fails instead of silently reading nulls. If the
    column is listed in ``require``, the read fails immediately.
    """
    path = table_path(data_dir, name)
    schema = _get_declared_schema(name)
    paths = [path + file for file in only or [""]]
    options = {"basePath": path} if any(only) else {}
    df = spark.read.schema(schema).options(**options).parquet(*paths)
    available = _get_common_columns(df)
    require_columns(available, require, path)
    if len(available) == len(schema):
        return df
    return (
        spark.read.schema(StructType([schema[column] for column in available]))
        .options(**options)
        .parquet(*paths)
    )


@cache
def _get_declared_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLES[name])


def _get_common_columns(df: DataFrame) -> list[str]:
    """Return the columns present in every input file, either in its Parquet footer or as a partition column."""
    spark, uris, columns = df.sparkSession, df.inputFiles(), df.columns
    if len(uris) > MAX_DRIVER_CHECK_FILES:
        columns, uris = _check_columns_on_executors(spark, uris, columns)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    for path in map(unquote, uris):
        schema = (
            reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path(path))
            .getFileMetaData()
            .getSchema()
        )
        file_columns = _TOP_LEVEL_FIELD.findall(schema.toString().lower())
        columns = [
            name for name in columns if name in file_columns or f"/{name}=" in path
        ]
    return columns


def _check_columns_on_executors(
    spark: SparkSession, uris: list[str], columns: list[str]
) -> tuple[list[str], list[str]]:
    """Return the columns common to all files PyArrow can open, and the remaining URIs to check through Hadoop."""

    def check_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        missing, failed_uris = set(), []
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            try:
                file_columns = {name.lower() for name in pq.read_schema(uri).names}
            except (OSError, pa.ArrowException):
                failed_uris.append(uri)
            else:
                missing.update(
                    name
                    for name in columns
                    if name not in file_columns and f"/{name}=" not in unquote(uri)
                )
        arrays = [
            pa.array([list(names)], pa.list_(pa.string()))
            for names in (missing, failed_uris)
        ]
        yield pa.record_batch(arrays, ["missing", "unopened"])

    uris_df = create_local_dataframe(spark, "uri string", zip(uris))
    results = uris_df.mapInArrow(
        check_footers, "missing array<string>, unopened array<string>"
    ).collect()
    all_missing = {name for result in results for name in result.missing}
    return [name for name in columns if name not in all_missing], [
        uri for result in results for uri in result.unopened
    ]


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast ``df`` to the schema of an input table.

    Doubles are rounded when cast to integer types. Missing columns and values that overflow become null.
    """

    def cast_column(field: StructField) -> Column:
        value = col(field.name) if field.name in df.columns else lit(None)
        if (field.name, "double") in df.dtypes and isinstance(
            field.dataType, IntegralType
        ):
            value = F.round(value)
        return value.try_cast(field.dataType).alias(field.name)

    return df.select(*map(cast_column, _get_declared_schema(name)))


def create_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write ``df`` as a new input table, filling missing columns with null. Fail if the table already exists."""
    df.to(_get_declared_schema(name)).write.mode("errorifexists").parquet(
        table_path(data_dir, name)
    )
    return read_table(df.sparkSession, data_dir, name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, with a soft limit of ``bytes_per_batch`` per micro-batch."""
    # A glob lets the path match either a single file or a folder.
    pattern = table_path(data_dir, f"{{{name}}}")
    # With the default maxFileAge, Spark would skip files more than a week older than the newest one.
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )
    table_exists = files.exists(spark, table_path(data_dir, name))
    return reader.schema(
        read_table(spark, data_dir, name).schema
        if table_exists
        else _get_declared_schema(name)
    ).parquet(pattern)


def union_families(build_df: Callable[[Family], DataFrame]) -> DataFrame:
    """Union the results of ``build_df`` for each family, adding a leading ``family`` column."""
    return union_all(
        build_df(family).select(lit(family.name).alias("family"), "*")
        for family in FAMILIES
    )


def read_fleet(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, Family], DataFrame],
) -> DataFrame:
    """Read each family's readings, apply ``transform``, and union the results with a ``family`` column."""
    return union_families(
        lambda family: transform(read_table(spark, data_dir, family.table), family)
    )
