"""Sequential decisions that depend on the last accepted row, such as the current champion model or the latest launch.

The computation is sequential, but its state is a single row. Each block of a :class:`Timeline` is folded independently
from its incoming state. For a skewed key the incoming states are resolved speculatively: all its blocks are folded in
parallel from candidate states, until the known results form an unbroken chain from the first block to the last.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import count, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    broadcast,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    zip_with,
)

from linepulse.toolkit.blocks import BLOCK
from linepulse.toolkit.frames import evaluate_once
from linepulse.toolkit.scratch import materialize, working_tables
from linepulse.toolkit.small_tables import create_local_dataframe
from linepulse.toolkit.timeline import Timeline

AcceptanceRule = Callable[[Column, Column], Column]
Lookahead = Callable[[Timeline], DataFrame]
# A block id (key and block number) paired with a candidate incoming state, which may be None.
Trial = tuple[tuple, dict | None]

PASSES_BEFORE_LOOKAHEAD = 8
POSITIONS_PER_PAGE = 256


def with_last_accepted(
    timeline: Timeline, accepts: AcceptanceRule, lookahead: Lookahead | None = None
) -> DataFrame:
    """Add an ``incumbent`` struct column holding the last preceding accepted row of the same key, or null.

    ``accepts(incumbent, row)`` decides whether a row is accepted and becomes the incumbent for subsequent rows.

    Few passes are needed when folds from different states converge quickly, or when the state rarely changes. For
    other cases, ``lookahead`` selects the rows of a timeline that it predicts will be accepted. These only serve as
    extra candidates, so the prediction affects run time but never the result.
    """
    value_columns = [
        name
        for name in timeline.blocked.columns
        if name not in (*timeline.partition, *timeline.order)
    ]
    sorted_rows = sort_array(collect_list(struct(*timeline.order, *value_columns)))
    blocks = (
        timeline.dealt().groupBy(*timeline.partition).agg(sorted_rows.alias("_rows"))
    )
    if timeline.is_cut:
        blocks = materialize(blocks)
        incoming_df = _resolve_incoming_state(
            blocks.filter(col(BLOCK).isNotNull()), timeline, accepts, lookahead
        )
        blocks = blocks.join(broadcast(incoming_df), list(timeline.partition), "left")
    else:
        blocks = blocks.withColumn("_inherited", _null_row(blocks))
    folded_df = evaluate_once(blocks, "_accepted", _accepted_positions(accepts))
    segments_df = folded_df.select(*timeline.keys, inline(_split_at_accepted_rows()))
    return segments_df.select(*timeline.keys, "incumbent", inline("_subjects"))


def find_reachable_nodes(
    start_nodes: DataFrame, edges: DataFrame, key: str
) -> DataFrame:
    """Return every ``origin`` reachable from ``start_nodes`` along ``edges`` to a later ``target`` of the same key.

    Uses pointer jumping: a self-join doubles the span of the edges in each pass, so a path of n takes log n passes.
    """
    with working_tables(start_nodes.sparkSession) as checkpoint:
        reached, edges = checkpoint(start_nodes), checkpoint(edges)
        while True:
            new_nodes = reached.join(edges, [key, "origin"]).select(
                key, col("target").alias("origin")
            )
            if new_nodes.isEmpty():
                return materialize(reached)
            reached = checkpoint(reached.unionByName(new_nodes))
            first_hop, second_hop = (
                edges.withColumnRenamed(endpoint, "halfway")
                for endpoint in ("target", "origin")
            )
            edges = checkpoint(
                first_hop.join(second_hop, [key, "halfway"]).drop("halfway")
            )


def _null_row(blocks: DataFrame) -> Column:
    return lit(None).cast(blocks.schema["_rows"].dataType.elementType)


def _accepted_positions(accepts: AcceptanceRule) -> Column:
    """Return the 1-based positions of the accepted rows in a block.

    Appending copies the whole array, so positions are buffered in a small page that is flushed when full.
    """

    def make_state(
        incumbent: Column, position: Column, page: Column, flushed: Column
    ) -> Column:
        return struct(
            incumbent.alias("incumbent"),
            position.alias("seen"),
            page.alias("page"),
            flushed.alias("filed"),
        )

    def update_state(acc: Column, row: Column) -> Column:
        position = acc["seen"] + 1
        page = acc["page"]
        flushed = acc["filed"]
        same_page_state = make_state(
            row, position, array_append(page, position), flushed
        )
        new_page_state = make_state(
            row, position, array(position), array_append(flushed, page)
        )
        accepted_state = when(
            size(page) < POSITIONS_PER_PAGE, same_page_state
        ).otherwise(new_page_state)
        rejected_state = make_state(acc["incumbent"], position, page, flushed)
        return when(accepts(acc["incumbent"], row), accepted_state).otherwise(
            rejected_state
        )

    initial = make_state(
        col("_inherited"),
        lit(0),
        array().cast("array<int>"),
        array().cast("array<array<int>>"),
    )
    return aggregate(
        "_rows",
        initial,
        update_state,
        lambda acc: concat(flatten(acc["filed"]), acc["page"]),
    )


def _split_at_accepted_rows() -> Column:
    """Split a block after each accepted row, pairing each segment with the incumbent its rows were compared to."""

    def make_segment(start: Column, end: Column) -> Column:
        incumbent = when(start == 0, col("_inherited")).otherwise(
            get("_rows", start - 1)
        )
        return struct(
            incumbent.alias("incumbent"),
            F.slice("_rows", start + 1, end - start).alias("_subjects"),
        )

    return zip_with(
        array_prepend("_accepted", 0),
        array_append("_accepted", size("_rows")),
        make_segment,
    )


class _BlockResultCache:
    """Cache of each block's result (its last accepted row) for every incoming state evaluated so far."""

    def __init__(self, order: Sequence[str]):
        self.order = order
        self.tried = {}
        self.expected = {}

    def _name(self, block: tuple, row: dict | None) -> tuple:
        return block, row and tuple(row[column] for column in self.order)

    def add(
        self, block: tuple, incoming: dict | None, last_accepted: dict | None
    ) -> None:
        self.tried[self._name(block, incoming)] = last_accepted
        self.expected.setdefault(block, last_accepted)

    def expect(self, block: tuple, incoming: dict | None) -> bool:
        """Set the block's expected result to the one cached for ``incoming``, if any. Return True on a cache hit."""
        self.expected[block] = self.tried.get(
            self._name(block, incoming), self.expected[block]
        )
        return self._name(block, incoming) in self.tried

    def follow(
        self, block_results: dict | None = None
    ) -> tuple[list[Trial], list[Trial]]:
        """Propagate state across blocks using ``block_results`` if given, otherwise the cached or expected results.

        Returns each block with its incoming state, and each unresolved block with the last confirmed state.
        """
        chain, unresolved = [], []
        for _, blocks in groupby(sorted(self.expected), lambda block: block[:-1]):
            incumbent = None
            last_confirmed = None
            is_resolved = True
            for block in blocks:
                chain.append((block, incumbent))
                last_confirmed = incumbent if is_resolved else last_confirmed
                is_resolved &= self.expect(block, incumbent)
                if not is_resolved:
                    unresolved.append((block, last_confirmed))
                incumbent = (
                    self.expected if block_results is None else block_results
                ).get(block) or incumbent
        return chain, unresolved

    def untried(self, trials: Iterable[Trial]) -> list[Trial]:
        trials_by_key = {self._name(*trial): trial for trial in trials}
        return [
            trial
            for cache_key, trial in trials_by_key.items()
            if cache_key not in self.tried
        ]


def _resolve_incoming_state(
    blocks: DataFrame,
    timeline: Timeline,
    accepts: AcceptanceRule,
    lookahead: Lookahead | None,
) -> DataFrame:
    """Resolve the incoming state of each block of a skewed key. A pass collects at most three small rows per block.

    The loop terminates because all results are cached and each pass resolves at least the first unresolved block.
    """
    partition = list(timeline.partition)
    row_type = blocks.schema["_rows"].dataType.elementType.toNullable()
    last_accepted = try_element_at(
        "_rows", try_element_at(_accepted_positions(accepts), lit(-1))
    )
    trials_df = blocks.withColumn("_inherited", _null_row(blocks))

    def collect_states(df: DataFrame, *columns: Column) -> list[tuple]:
        typed_columns = (
            column.cast(row_type).alias(f"row_{index}")
            for index, column in enumerate(columns)
        )
        collected = df.select(struct(*partition), *typed_columns).toArrow().to_pylist()
        return [
            (tuple(block.values()), *values)
            for block, *values in map(dict.values, collected)
        ]

    def to_dataframe(trials: list[Trial]) -> DataFrame:
        schema = trials_df.select(*partition, "_inherited").schema.toNullable()
        return create_local_dataframe(
            blocks.sparkSession, schema, ((*block, row) for block, row in trials)
        )

    cache = _BlockResultCache(timeline.order)
    chain = []
    for pass_number in count(1):
        for result in collect_states(trials_df, col("_inherited"), last_accepted):
            cache.add(*result)
        for trial in chain:
            cache.expect(*trial)
        chain, unresolved = cache.follow()
        if not unresolved:
            return to_dataframe(chain)
        trials = chain + unresolved
        if lookahead and pass_number == PASSES_BEFORE_LOOKAHEAD:
            predicted_df = lookahead(
                timeline.apply(lambda _: blocks.select(*partition, inline("_rows")))
            )
            last_predicted_df = predicted_df.groupBy(*partition).agg(
                F.max(struct(*row_type.names)).alias("_last")
            )
            trials += cache.follow(
                dict(collect_states(last_predicted_df, col("_last")))
            )[0]
        trials_df = blocks.join(
            broadcast(to_dataframe(cache.untried(trials))), partition
        )
