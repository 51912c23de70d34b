"""Salted joins and row numbering for skewed keys, using only DataFrame operations.

Each function splits a key's rows into roughly as many salt buckets as there are shuffle partitions. Only one summary
row per bucket is shuffled by the unsalted key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, row_number

SALT = "_salt"


def _add_salt(df: DataFrame, spread_by: str, per_partition: int = 1) -> DataFrame:
    num_buckets = per_partition * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.withColumn(SALT, pmod(F.hash(spread_by, lit(SALT)), lit(num_buckets)))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join ``lookup_df``, which must be unique on ``join_key``.

    The salt is derived from ``spread_by``, which should vary within each key.
    """
    salted = _add_salt(df, spread_by)
    salted_lookup = salted.select(join_key, SALT).distinct().join(lookup_df, join_key)
    return salted.join(salted_lookup, [join_key, SALT], "left").drop(SALT)


def with_group_summary(
    df: DataFrame, key: str, order: Column, spread_by: str
) -> DataFrame:
    """Add ``group_first`` (the minimum ``order``) and ``group_size`` for each ``key``, which must not be null."""
    salted = _add_salt(df, spread_by)
    window = Window.partitionBy(key)
    partial_aggs = salted.groupBy(key, SALT).agg(
        F.min(order).alias("group_first"), count("*").alias("group_size")
    )
    final_aggs = {
        "group_first": F.min("group_first").over(window),
        "group_size": F.sum("group_size").over(window),
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [key, SALT]).drop(SALT)


def number_rows(
    df: DataFrame, keys: Sequence[str], tier: Column, unique_col: str, output_col: str
) -> DataFrame:
    """Number the rows of each key consecutively from 0, in ascending ``tier`` order.

    ``tier`` must have low cardinality, and neither keys nor tiers may be null.
    """
    # One key may hold nearly all rows, so use several buckets per partition to even out the hash distribution.
    salted = _add_salt(df, unique_col, per_partition=4).withColumn("_tier", tier)
    bucket_keys = [*keys, "_tier", SALT]
    window = Window.partitionBy(*keys).orderBy("_tier", SALT)
    offsets = (
        salted.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys, (F.sum("count").over(window) - col("count")).alias("_start")
        )
    )
    local_index = (
        row_number().over(Window.partitionBy(*bucket_keys).orderBy(unique_col)) - 1
    )
    return salted.join(offsets, bucket_keys).select(
        *df.columns, (col("_start") + local_index).alias(output_col)
    )
