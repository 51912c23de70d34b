"""Split skewed keys that are too large for one task into blocks of consecutive rows.

As in a range partitioner, block boundaries are chosen from a sample. They affect only which task processes a row,
never the result. Each boundary represents one block of rows, so there are at most about :data:`MAX_BLOCKS` of them.
The same sample is used to estimate the task count, so larger tables get more tasks rather than larger tasks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    collect_list,
    count,
    get,
    inline,
    lag,
    lit,
    row_number,
    sort_array,
    stack,
    struct,
    when,
    zeroifnull,
)

from linepulse.toolkit.small_tables import CollectedResult, pin

BLOCK, BORROWED = "_block", "_borrowed"
BLOCK_ROWS_SETTING = "spark.linepulse.blockRows"
TASK_ROWS_SETTING = "spark.linepulse.taskRows"
TASK_ROWS = 500_000
SMALLEST_BLOCK, LARGEST_BLOCK = 30_000, 500_000
BLOCKS_PER_PARTITION = 8
MAX_BLOCKS = 200_000
SAMPLES_PER_BLOCK = 48


@dataclass(frozen=True)
class Cuts:
    """Block boundaries for a table's skewed keys, including the overlap needed for a given window frame.

    ``tasks`` is the number of tasks needed to process the table, or None if one is enough.
    """

    keys: Sequence[str]
    order: Sequence[str]
    tasks: int | None
    per_key: CollectedResult | None = None

    @classmethod
    def choose(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        preceding: int,
        following: int,
    ) -> "Cuts":
        """Compute block boundaries in a single scan of the key and order columns."""
        if max(preceding, following) > SAMPLES_PER_BLOCK:
            raise ValueError(f"a window may reach at most {SAMPLES_PER_BLOCK} rows")
        spark = df.sparkSession
        initial_rate = _sampling_rate(_rows_per_block(spark, 0))
        sample = df.select(*keys, *order).sample(initial_rate, seed=0).persist()
        try:
            key_sizes = sample.groupBy(*keys).agg(
                (count("*") / initial_rate).cast("long").alias("rows")
            )
            total_rows, max_key_rows = key_sizes.agg(
                zeroifnull(F.sum("rows")), zeroifnull(F.max("rows"))
            ).first()
            tasks = _estimate_task_count(spark, total_rows)
            block_size = _rows_per_block(spark, total_rows)
            if max_key_rows <= block_size:
                return cls(keys, order, tasks)
            subsample = sample.sample(
                _sampling_rate(block_size) / initial_rate, seed=1_000_003
            )
            return cls(
                keys,
                order,
                tasks,
                pin(
                    _compute_block_boundaries(
                        subsample, keys, order, preceding, following
                    )
                ),
            )
        finally:
            sample.unpersist()

    @property
    def most(self) -> int:
        """The maximum number of boundaries for any key, or 0 if no key is split."""
        return (
            max(map(len, self.per_key.values["_cuts"]), default=0)
            if self.per_key
            else 0
        )

    def thin_out(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows with enough duplicates to fill a block, since a boundary cannot split identical rows.

        Other rows are not shuffled.
        """
        if not self.per_key or not any(map(len, self.per_key.values["_copied"])):
            return df
        hot_keys = broadcast(self.per_key.table.select(*self.keys, inline("_copied")))
        duplicates, other_rows = (
            df.join(hot_keys, hot_keys.columns, how)
            for how in ("left_semi", "left_anti")
        )
        return other_rows.unionByName(duplicates.distinct()).select(*df.columns)

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row a block index, or null if its key is not split.

        Rows in an overlap are also replicated to the adjacent blocks that need them, flagged with :data:`BORROWED`.
        """
        boundaries = self.per_key.table.select(*self.keys, "_cuts")
        sort_key = struct(*self.order)
        block_index = col("_passed")
        indexed = df.join(broadcast(boundaries), list(self.keys), "left")
        indexed = indexed.withColumn("_passed", when(array_size("_cuts") > 0, 0))
        # Binary search with one compiled projection per step, to avoid copying the boundary array.
        for power in reversed(range(self.most.bit_length())):
            candidate_index = block_index + 2**power
            reached_boundary = get("_cuts", candidate_index - 1)["at"] <= sort_key
            indexed = indexed.withColumn(
                "_passed",
                when(reached_boundary, candidate_index).otherwise(block_index),
            )
        next_block = when(
            get("_cuts", block_index)["shared_from"] <= sort_key, block_index + 1
        )
        prev_block = when(
            sort_key <= get("_cuts", block_index - 1)["shared_until"], block_index - 1
        )
        assignments = stack(
            lit(3),
            block_index,
            lit(False),
            next_block,
            lit(True),
            prev_block,
            lit(True),
        )
        assigned = indexed.select(*df.columns, assignments.alias(BLOCK, BORROWED))
        return assigned.filter(col(BLOCK).isNotNull() | ~col(BORROWED))


def _estimate_task_count(spark: SparkSession, total_rows: int) -> int | None:
    """Estimate the task count, rounded up to full waves, or return None if one task is enough.

    Each task gets at most about :data:`TASK_ROWS` rows, unless the session overrides that limit. Spark's own sizing
    is unreliable here because it coalesces partitions by compressed size.
    """
    required_tasks = min(
        total_rows / int(spark.conf.get(TASK_ROWS_SETTING, None) or TASK_ROWS),
        MAX_BLOCKS,
    )
    if required_tasks <= 1:
        return None
    parallelism = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    tasks_per_wave = min(parallelism, math.ceil(total_rows / SMALLEST_BLOCK))
    return tasks_per_wave * math.ceil(required_tasks / tasks_per_wave)


def _rows_per_block(spark: SparkSession, total_rows: int) -> int:
    """Return the block size: the session override, or a clamped fraction of the average shuffle partition size."""
    partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        _estimate_task_count(spark, total_rows) or 1,
    )
    target_size = total_rows // (BLOCKS_PER_PARTITION * partitions)
    block_size = spark.conf.get(BLOCK_ROWS_SETTING, None) or min(
        max(target_size, SMALLEST_BLOCK), LARGEST_BLOCK
    )
    return max(int(block_size), total_rows // MAX_BLOCKS)


def _sampling_rate(rows_per_block: int) -> float:
    return min(1.0, SAMPLES_PER_BLOCK / rows_per_block)


def _compute_block_boundaries(
    sample: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    preceding: int,
    following: int,
) -> DataFrame:
    """Place a boundary every :data:`SAMPLES_PER_BLOCK` distinct sampled rows within each key.

    Adjacent blocks overlap by ``preceding`` sampled rows on one side of the boundary and ``following`` on the other.
    The sample is a subset of the data, so the overlap always covers the window frame.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    sort_key = struct(*order)

    def overlap_bound(overlap_rows: int, bound: Column) -> Column:
        return when(lit(overlap_rows > 0), bound)

    boundary = struct(
        sort_key.alias("at"),
        overlap_bound(preceding, lag(sort_key, preceding).over(window)).alias(
            "shared_from"
        ),
        overlap_bound(
            following,
            F.max(sort_key).over(window.rowsBetween(0, max(following - 1, 0))),
        ).alias("shared_until"),
    )
    row_index = row_number().over(window) - 1
    sample_counts = sample.groupBy(*keys, *order).count()
    marked = sample_counts.withColumn(
        "_cut", when((row_index > 0) & (row_index % SAMPLES_PER_BLOCK == 0), boundary)
    )
    hot_sort_key = when(col("count") > SAMPLES_PER_BLOCK, sort_key)
    per_key = marked.groupBy(*keys).agg(
        sort_array(collect_list("_cut")).alias("_cuts"),
        collect_list(hot_sort_key).alias("_copied"),
    )
    return per_key.filter("size(_cuts) > 0 OR size(_copied) > 0")
