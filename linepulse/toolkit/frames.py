"""Common DataFrame helpers. Per-group operations are skew-safe: they never shuffle a whole group to one task."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, max_by, row_number, struct

from linepulse.toolkit.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a newly read DataFrame if it has fewer partitions than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def evaluate_once(rows: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column while preventing Spark from inlining its expression into downstream filters."""
    return rows.withColumn(output_col, explode(array(expr)))


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Column, /, **aggregations: Column
) -> DataFrame:
    """Return the last row for each key by ``order``, along with any additional per-key ``aggregations``.

    Partial aggregation reduces each task's rows to one per key before the shuffle, so skewed keys are safe.
    """
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregations
    ]
    last_row = max_by(struct(*value_cols), order).alias("_last")
    aggregated = rows.groupBy(*keys).agg(
        last_row, *(expr.alias(name) for name, expr in aggregations.items())
    )
    return aggregated.select(*keys, "_last.*", *aggregations)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so no task receives a whole group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, rank).filter(col(rank_col) <= count)


def top_n_with_count(
    rows: DataFrame, key: str, order: Sequence[Column | str], count: int, size_col: str
) -> DataFrame:
    """Return the first ``count`` rows of each group, with the rank in ``place`` and the group size in ``size_col``."""
    value_cols = [name for name in rows.columns if name != key]
    rows = materialize(rows)
    sizes = rows.groupBy(key).agg(F.count("*").alias(size_col))
    return (
        top_n_per_group(rows, [key], order, count, "place")
        .join(sizes, key)
        .select(key, "place", *value_cols, size_col)
    )
