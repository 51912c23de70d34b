"""Helpers for comparing Spark results with DuckDB or plain Python results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from linepulse.sources.schemas import TABLES


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, with a small tolerance for floating-point values."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir) -> None:
    """Assert that the column names and rows match those of ``sql`` run in DuckDB on the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert (
            result_df.columns == expected.columns
        ), f"{result_df.columns} != {expected.columns}"
        assert_same_rows(result_df.collect(), expected.fetchall())
