"""Replay each site's polls to evaluate retraining triggers: new data, the schedule and model degradation."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from linepulse.families import FAMILY_NAMES
from linepulse.functions.numbers import first_match, map_lookup
from linepulse.operators.promotion import RUN_ORDER, degradation_flags
from linepulse.toolkit.frames import union_all
from linepulse.toolkit.scratch import materialize
from linepulse.toolkit.succession import find_reachable_nodes, with_last_accepted
from linepulse.toolkit.timeline import Timeline, KeyAggregate, following, preceding

POLL_ORDER = ("polled_at", "poll_id")
MODIFIED_AT_COLUMNS = tuple(f"{name}_modified_at" for name in FAMILY_NAMES)
REASON_SEPARATOR = " ; "


@dataclass(frozen=True)
class RetrainingPolicy:
    """Timing rules for retraining: after a launch, the next is blocked for ``cooldown`` and due after ``schedule``."""

    cooldown: timedelta = timedelta(minutes=30)
    schedule: timedelta = timedelta(hours=6)

    def is_cooling(self, last_launch: Column, poll: Column) -> Column:
        """Return whether the poll falls within the cooldown period of the last launch, if any."""
        return last_launch.isNotNull() & (
            poll["polled_at"] - last_launch["polled_at"] < self.cooldown
        )

    def is_due(self, last_launch: Column, poll: Column) -> Column:
        """Return whether ``schedule`` has elapsed since the last launch, or since the site's first poll if none."""
        return (
            poll["polled_at"]
            - coalesce(last_launch["polled_at"], poll["watching_since"])
            >= self.schedule
        )

    def launches(self, last_launch: Column, poll: Column) -> Column:
        """Return whether the poll launches retraining."""
        has_reason = _has_data_or_model_reason(poll) | self.is_due(last_launch, poll)
        return poll["is_known_launch"] | (
            poll["launcher_up"] & ~self.is_cooling(last_launch, poll) & has_reason
        )

    def foresee_launches(self, polls: Timeline) -> DataFrame:
        """Return the polls at launch timestamps without scanning each site's polls sequentially.

        The next launch is the first poll with a data or model trigger after the cooldown, or the first poll of any
        kind once the schedule is due. Launches therefore form a path through a graph of poll timestamps.
        """
        poll = struct("*")
        event_time = col("moment")
        role = col("role")
        eligible_polls = polls.blocked.filter("launcher_up OR is_known_launch")
        no_launch = lit(None).cast("struct<polled_at: timestamp_ntz>")
        poll_times = materialize(
            eligible_polls.groupBy("site_id", col("polled_at").alias("origin")).agg(
                F.max(_has_data_or_model_reason(poll)).alias("has_reason"),
                F.max(self.launches(no_launch, poll)).alias("opens"),
            )
        )
        # Listed in the order they apply when timestamps tie.
        delays = {
            "cooled": self.cooldown,
            "due": max(self.cooldown, self.schedule),
            "polled": timedelta(0),
        }
        role_times = create_map(
            *(
                x
                for name, delay in delays.items()
                for x in (lit(name), col("origin") + delay)
            )
        )
        timeline = Timeline.of(
            poll_times.select("*", explode(role_times).alias("role", "moment")),
            ["site_id"],
            ["moment", "role"],
        )
        next_polls = timeline.accumulate(
            cooled=following(
                "min", when((role == "polled") & col("has_reason"), event_time)
            ),
            due=following("min", when(role == "polled", event_time)),
        )
        target = F.min(
            map_lookup(role, {name: col(name) for name in ("cooled", "due")})
        ).alias("target")
        edges = (
            next_polls.rows()
            .groupBy("site_id", "origin")
            .agg(target)
            .filter("target > origin")
        )
        start_nodes = (
            poll_times.filter("opens")
            .groupBy("site_id")
            .agg(F.min("origin").alias("origin"))
        )
        launch_times = find_reachable_nodes(
            start_nodes, edges, "site_id"
        ).withColumnRenamed("origin", "polled_at")
        return eligible_polls.join(launch_times, ["site_id", "polled_at"], "left_semi")


DEFAULT_POLICY = RetrainingPolicy()


def _has_data_or_model_reason(poll: Column) -> Column:
    return poll["data_reasons"].isNotNull() | poll["model_reasons"].isNotNull()


def _previous_max_modified_times() -> dict[str, KeyAggregate]:
    return {
        f"{name}_seen": preceding("max", f"{name}_modified_at") for name in FAMILY_NAMES
    }


def _has_new_data(family_name: str) -> Column:
    """Return whether the modification time exceeds all earlier ones. Null for the first, which sets the baseline."""
    return col(f"{family_name}_modified_at") > col(f"{family_name}_seen")


def _concat_reasons(*reasons: Column) -> Column:
    return when(coalesce(*reasons).isNotNull(), concat_ws(REASON_SEPARATOR, *reasons))


def detect_data_changes(polls: DataFrame) -> DataFrame:
    """Return one row per poll and family whose dataset modification time exceeds the site's high-water mark."""
    projected = polls.select("site_id", *POLL_ORDER, *MODIFIED_AT_COLUMNS)
    history = (
        Timeline.of(projected, ["site_id"], POLL_ORDER, distinct=True)
        .accumulate(**_previous_max_modified_times())
        .rows()
    )
    stack_args = ", ".join(
        f"'{name}', {name}_modified_at, {name}_seen" for name in FAMILY_NAMES
    )
    stacked = expr(
        f"stack({len(FAMILY_NAMES)}, {stack_args}) AS (family, modified_at, previous_modified_at)"
    )
    changes = history.select("*", stacked).filter("modified_at > previous_modified_at")
    return changes.select(
        "poll_id",
        "family",
        "site_id",
        "polled_at",
        "modified_at",
        "previous_modified_at",
    )


def _runs_to_events(runs: DataFrame) -> DataFrame:
    """Convert runs to poll timeline events, so a running maximum finds the latest run at each poll without a join."""
    run = struct(*RUN_ORDER, *degradation_flags())
    return runs.select(
        "site_id",
        col("finished_at").alias("polled_at"),
        lit(False).alias("is_poll"),
        col("run_id").alias("poll_id"),
        *(
            when(col("family") == name, run).alias(f"{name}_run")
            for name in FAMILY_NAMES
        ),
    )


def _build_poll_timeline(polls: DataFrame, runs: DataFrame | None) -> Timeline:
    """Build a timeline of deduplicated polls with the retraining reasons that do not depend on earlier launches."""
    events = polls.withColumn("is_poll", lit(True))
    aggs = _previous_max_modified_times() | {
        "first_poll_at": preceding("min", when(col("is_poll"), col("polled_at")))
    }
    model_reasons = [lit(None).cast("string")]
    if runs is not None:
        events = union_all([events, _runs_to_events(runs)])
        aggs |= {
            f"{name}_model": preceding("max", f"{name}_run") for name in FAMILY_NAMES
        }
        model_reasons = [
            when(col(f"{name}_model.low_{metric}"), f"{metric}:{name}")
            for name in FAMILY_NAMES
            for metric in ("accuracy", "recall")
        ]
    timeline = Timeline.of(
        events, ["site_id"], ["polled_at", "is_poll", "poll_id"], distinct=True
    ).accumulate(**aggs)
    derived_columns = [
        coalesce("launcher_up", lit(False)).alias("launcher_up"),
        least("first_poll_at", "polled_at").alias("watching_since"),
        _concat_reasons(
            *(when(_has_new_data(name), f"data:{name}") for name in FAMILY_NAMES)
        ).alias("data_reasons"),
        _concat_reasons(*model_reasons).alias("model_reasons"),
        *(
            greatest(f"{name}_modified_at", f"{name}_seen").alias(f"{name}_modified_at")
            for name in FAMILY_NAMES
        ),
    ]
    passthrough_columns = [*timeline.partition, *timeline.order, "is_known_launch"]
    return timeline.apply(
        lambda df: df.filter("is_poll").select(*passthrough_columns, *derived_columns)
    )


def replay_polls(
    polls: DataFrame,
    policy: RetrainingPolicy,
    runs: DataFrame | None = None,
    resume_from: DataFrame | None = None,
) -> DataFrame:
    """Return each poll that has ``reasons`` to retrain, with its ``outcome``: ``launched``, ``cooldown`` or ``failed``.

    If ``runs`` is given, model degradation also triggers retraining. The returned modification times are high-water
    marks as of each poll, so a launch row is a complete checkpoint of its site's state. Pass one launch per site as
    ``resume_from`` to replay only the polls after it.
    """
    polls = polls.select(
        "site_id",
        *POLL_ORDER,
        *MODIFIED_AT_COLUMNS,
        "launcher_up",
        lit(False).alias("is_known_launch"),
    )
    if resume_from is not None:
        known_launches = resume_from.select(
            "site_id",
            *POLL_ORDER,
            *MODIFIED_AT_COLUMNS,
            lit(True).alias("is_known_launch"),
        )
        polls = union_all([polls, known_launches])
    replayed = with_last_accepted(
        _build_poll_timeline(polls, runs), policy.launches, policy.foresee_launches
    )
    last_launch = col("incumbent")
    poll = struct("polled_at", "watching_since")
    reasons = _concat_reasons(
        col("data_reasons"),
        when(policy.is_due(last_launch, poll), "schedule"),
        col("model_reasons"),
    )
    outcome = first_match(
        [
            (policy.is_cooling(last_launch, poll), "cooldown"),
            (col("launcher_up"), "launched"),
        ],
        "failed",
    )
    decisions = replayed.filter("NOT is_known_launch").select(
        "poll_id",
        "site_id",
        "polled_at",
        reasons.alias("reasons"),
        outcome.alias("outcome"),
        *MODIFIED_AT_COLUMNS,
    )
    return decisions.filter(col("reasons").isNotNull())
