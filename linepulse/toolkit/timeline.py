"""Exact ordered computations per key that stay parallel under data skew.

A window function processes all rows of a key in one task, and a factory-default device id can hold a third of a table.
:class:`Timeline` splits such keys into blocks of consecutive rows, runs the window per block and gives each block
what it needs from the others: a few neighbouring rows, or their aggregates. Without skewed keys, the plan is a plain
window with one shuffle. With them, aggregates need a second scan, filtered to the rows of the skewed keys.
Large tables are repartitioned according to their row count, however few shuffle partitions the session has.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    rank,
    row_number,
    struct,
    zeroifnull,
)

from linepulse.functions.numbers import to_column
from linepulse.toolkit.blocks import BLOCK, BORROWED, Cuts

AggregateKind = Literal["sum", "min", "max"]
_AGGREGATE = {"sum": F.sum, "min": F.min, "max": F.max}
_COMBINE = {
    "sum": lambda left, right: zeroifnull(left) + zeroifnull(right),
    "min": least,
    "max": greatest,
}


@dataclass(frozen=True)
class BoundedWindowColumns:
    """Window ``columns`` that look at most ``before`` rows back and ``after`` rows ahead."""

    columns: Callable[[WindowSpec], dict[str, Column]]
    before: int = 0
    after: int = 0


_NO_WINDOW_COLUMNS = BoundedWindowColumns(lambda window: {})


@dataclass(frozen=True)
class KeyAggregate:
    """An aggregate of ``value`` over a frame within a row's key. An empty frame gives 0 for sum, null for min/max."""

    kind: AggregateKind
    value: Column
    over: Literal["preceding", "following", "all"]

    def frame(self, partition: Sequence[str], order: Sequence[str]) -> WindowSpec:
        """Build the window spec. Following rows are scanned in reverse, as a shrinking frame takes quadratic time."""
        window = Window.partitionBy(*partition)
        if self.over == "all":
            return window
        direction = asc if self.over == "preceding" else desc
        return window.orderBy(*map(direction, order)).rowsBetween(
            Window.unboundedPreceding, -1
        )


def preceding(kind: AggregateKind, value: Column | str) -> KeyAggregate:
    """Define an aggregate over the preceding rows of the same key."""
    return KeyAggregate(kind, to_column(value), "preceding")


def following(kind: AggregateKind, value: Column | str) -> KeyAggregate:
    """Define an aggregate over the following rows of the same key."""
    return KeyAggregate(kind, to_column(value), "following")


def aggregate_over_key(kind: AggregateKind, value: Column | str) -> KeyAggregate:
    """Define an aggregate over all rows of the same key."""
    return KeyAggregate(kind, to_column(value), "all")


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``. Build one with :meth:`of` and read it with :meth:`rows`.

    ``tasks`` is the partition count that a large table needs. ``pending_tasks`` holds it until the repartition is done.
    """

    blocked: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool
    tasks: int | None = None
    pending_tasks: int | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        distinct: bool = False,
        nearby: BoundedWindowColumns = _NO_WINDOW_COLUMNS,
    ) -> "Timeline":
        """Split the skewed keys of ``rows`` into blocks and add the ``nearby`` columns. Deduplicate if ``distinct``.

        Key and order columns must not be null, and together they must be unique apart from exact duplicate rows.
        """
        cuts = Cuts.choose(rows, keys, order, nearby.before, nearby.after)
        timeline = cls(
            rows, tuple(keys), tuple(order), is_cut=cuts.most > 0, tasks=cuts.tasks
        )
        # Deduplication normally reuses the window's shuffle. Heavily duplicated rows are reduced before it.
        if distinct:
            rows = cuts.thin_out(rows)
        if timeline.is_cut:
            rows = cuts.assign(rows)
        columns = nearby.columns(
            Window.partitionBy(*timeline.partition).orderBy(*order)
        )
        if not distinct and not columns:
            # Defer the repartition so that block totals still get map-side partial aggregation.
            timeline = replace(timeline, pending_tasks=cuts.tasks)
        elif cuts.tasks:
            rows = rows.repartition(cuts.tasks, *timeline.partition)
        elif distinct:
            rows = rows.repartition(*timeline.partition)
        rows = (
            _sorted_distinct(rows, timeline.partition, order) if distinct else rows
        ).withColumns(columns)
        return replace(
            timeline,
            blocked=(
                rows.filter(~col(BORROWED)).drop(BORROWED) if timeline.is_cut else rows
            ),
        )

    @property
    def partition(self) -> tuple[str, ...]:
        """The columns that identify a block. The block number is null for keys that are not split."""
        return (*self.keys, BLOCK) if self.is_cut else self.keys

    def rows(self) -> DataFrame:
        """Return the rows with all columns added so far."""
        return self.blocked.drop(BLOCK)

    def dealt(self) -> DataFrame:
        """Return the rows with their block number for per-block processing, applying any deferred repartition."""
        return (
            self.blocked.repartition(self.pending_tasks, *self.partition)
            if self.pending_tasks
            else self.blocked
        )

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply a projection or filter. ``transform`` must preserve the :attr:`partition` and ``order`` columns."""
        return replace(self, blocked=transform(self.blocked))

    def per_block(self, *aggregates: Column) -> DataFrame:
        """Compute ``aggregates`` per key and ``block``, partitioned by key so that merging them needs no extra shuffle.

        A plain aggregation by key would limit the merge to as many tasks as the session has shuffle partitions.
        """
        block = col(BLOCK) if self.is_cut else lit(None).cast("int")
        numbered_df = replace(
            self, blocked=self.dealt().withColumn("block", block)
        ).rows()
        blocks = numbered_df.groupBy(*self.keys, "block").agg(*aggregates)
        return (
            blocks.repartition(self.tasks, *self.keys)
            if self.is_cut and self.tasks
            else blocks
        )

    def accumulate(self, **aggregates: KeyAggregate) -> "Timeline":
        """Add running or whole-key aggregates by combining a per-block window with the other blocks' aggregates."""
        df = self.dealt()
        if self.is_cut:
            # Safe to broadcast: one row per block of a skewed key, so the number of cuts bounds the size.
            df = df.join(
                broadcast(self._other_blocks(aggregates)), list(self.partition), "left"
            )
        columns = {}
        for name, agg in aggregates.items():
            within_block = _AGGREGATE[agg.kind](agg.value).over(
                agg.frame(self.partition, self.order)
            )
            cross_block = col(f"_outside.{name}") if self.is_cut else lit(None)
            columns[name] = (coalesce if agg.over == "all" else _COMBINE[agg.kind])(
                cross_block, within_block
            )
        return replace(
            self, blocked=df.withColumns(columns).drop("_outside"), pending_tasks=None
        )

    def _other_blocks(self, aggregates: dict[str, KeyAggregate]) -> DataFrame:
        block_aggs = (
            _AGGREGATE[agg.kind](agg.value).alias(name)
            for name, agg in aggregates.items()
        )
        cross_block_aggs = (
            _AGGREGATE[agg.kind](name).over(agg.frame(self.keys, [BLOCK])).alias(name)
            for name, agg in aggregates.items()
        )
        blocks = (
            self.blocked.filter(col(BLOCK).isNotNull())
            .groupBy(*self.partition)
            .agg(*block_aggs)
        )
        return blocks.select(
            *self.partition, struct(*cross_block_aggs).alias("_outside")
        )


def _sorted_distinct(
    rows: DataFrame, partition: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate rows with a sort that makes duplicates adjacent and that later windows over ``order`` can reuse.

    A plain ``distinct`` would hold all rows of a task in two hash tables, in addition to any sort.
    """
    value_columns = (name for name in rows.columns if name not in (*partition, *order))
    window = Window.partitionBy(*partition).orderBy(*order, *value_columns)
    flagged_df = rows.withColumn(
        "_first", rank().over(window) == row_number().over(window)
    )
    return flagged_df.filter("_first").drop("_first")


def distinct_by_key(rows: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Drop exact duplicates, leaving the rows partitioned by key, and by block for skewed keys.

    After a plain ``distinct``, an aggregation by key would shuffle all rows a second time. After this function it
    shuffles at most one partial result per key and block.
    """
    return Timeline.of(rows, keys, [id_column], distinct=True).rows()
