"""Helpers for building small input tables and reading job output."""

import json
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linepulse.sources.schemas import TABLES
from linepulse.toolkit.blocks import BLOCK_ROWS_SETTING

START = datetime(2026, 3, 2)


def at(**offset) -> datetime:
    return START + timedelta(**offset)


@contextmanager
def oversized_keys(spark):
    """Temporarily lower the block size so that keys with a few dozen rows are treated as skewed."""
    spark.conf.set(BLOCK_ROWS_SETTING, 60)
    try:
        yield
    finally:
        spark.conf.unset(BLOCK_ROWS_SETTING)


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
    )


def frame(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame with the schema of an input table. Columns missing from a row are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), StructType.fromDDL(TABLES[table_name])
    )


def write_table(data_dir, table_name: str, rows: list[dict]) -> None:
    """Append one Parquet file to an input table."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def series(
    device_id: str | None, column: str, values: list, first_id: int = 0, **extra_columns
) -> list[dict]:
    """Build readings for one device at six-hour intervals."""
    return [
        {
            "reading_id": first_id + index,
            "device_id": device_id,
            "measured_at": at(hours=6 * index),
            column: value,
            **extra_columns,
        }
        for index, value in enumerate(values)
    ]


def make_long_named_causes(family: str, feature: str, threshold: float) -> list[dict]:
    """Build three synthetic causes with long names. Only the last one's check matches values below ``threshold``."""
    bounds = [{"above": threshold}, {"above": threshold}, {"below": threshold}]
    return [
        {
            "cause_id": cause_id,
            "family": family,
            "cause": f"cause {cause_id} " * 50,
            "indicators": [feature],
            "description": "",
            "checks": [{"feature": feature, **bound}],
        }
        for cause_id, bound in enumerate(bounds, 1)
    ]


def records(*path) -> list[dict]:
    """Read all records from the JSON Lines files in a directory."""
    files = sorted(Path(*path).glob("*.json"))
    return [
        json.loads(line)
        for file in files
        for line in file.read_text("utf-8").split("\n")
        if line
    ]


def document(*path):
    return json.loads(Path(*path).read_text("utf-8"))


def report(output, job: str) -> dict:
    return document(output, "reports", f"{job}.json")


def by(rows, key: str) -> dict:
    """Index rows by the ``key`` column. A DataFrame is collected first."""
    return {
        row[key]: row for row in (rows.collect() if hasattr(rows, "collect") else rows)
    }
