"""Column expressions for parsing, validating and bucketing numeric values from dirty input."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite, propagating nulls. Supports Parquet predicate pushdown."""
    value = to_column(value)
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = to_column(value).cast("double")
    return when(F.abs(value) < float("inf"), value)


def all_finite(columns: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null and finite. The result is never null."""
    return expr(
        " AND ".join(
            f"`{name}` IS NOT NULL AND abs(double(`{name}`)) < double('inf')"
            for name in columns
        )
    )


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``1.5d`` and ``nan``."""
    return when(text.rlike(DECIMAL_NUMBER), finite_or_null(text.try_cast("double")))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition, or ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def map_lookup(
    key: Column | str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up ``key`` in a small static mapping, falling back to ``default``."""
    key = to_column(key)
    return first_match(
        ((key == candidate, value) for candidate, value in mapping.items()), default
    )
