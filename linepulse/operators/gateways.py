"""Derive reboots, best channels and channel switch effects from gateway traffic and Wi-Fi counters."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from linepulse.functions.times import HOUR
from linepulse.toolkit.timeline import (
    BoundedWindowColumns,
    Timeline,
    distinct_by_key,
    following,
    preceding,
)

SAMPLE_ORDER = ("measured_at", "sample_id")
REBOOT_HORIZON = 12 * HOUR
_HAS_DEVICE_AND_TIME = "device_id IS NOT NULL AND measured_at IS NOT NULL"


def uptime_timeline(
    counters: DataFrame, window_columns: BoundedWindowColumns, *columns: Column | str
) -> Timeline:
    """Build a per-gateway timeline of deduplicated samples with non-null uptime, including any extra ``columns``."""
    samples = counters.filter(
        f"{_HAS_DEVICE_AND_TIME} AND uptime_s IS NOT NULL"
    ).select("device_id", *SAMPLE_ORDER, "uptime_s", *columns)
    return Timeline.of(
        samples, ["device_id"], SAMPLE_ORDER, distinct=True, nearby=window_columns
    )


def shows_reboot(window: WindowSpec) -> dict[str, Column]:
    """Return the ``rebooted`` window column, which is true when uptime is lower than in the previous sample."""
    return {
        "rebooted": coalesce(col("uptime_s") < lag("uptime_s").over(window), lit(False))
    }


def with_reboot_outcome(timeline: Timeline) -> DataFrame:
    """Add ``next_reboot_at`` and ``reboot_within_12h`` to samples that have a ``rebooted`` column.

    The outcome is null if the gateway's samples end before the twelve-hour horizon with no reboot observed.
    """
    with_lookahead = timeline.accumulate(
        next_reboot_at=following("min", when(col("rebooted"), col("measured_at"))),
        last_sample_at=following("max", "measured_at"),
    )
    horizon = col("measured_at") + REBOOT_HORIZON
    outcome = when(col("next_reboot_at") <= horizon, True).when(
        col("last_sample_at") >= horizon, False
    )
    return (
        with_lookahead.rows()
        .withColumn("reboot_within_12h", outcome)
        .drop("last_sample_at")
    )


def label_reboots(counters: DataFrame) -> DataFrame:
    """Label each sample with whether a reboot was detected and whether one follows within twelve hours."""
    labelled = with_reboot_outcome(
        uptime_timeline(counters, BoundedWindowColumns(shows_reboot, before=1))
    )
    return labelled.select(
        "sample_id",
        "device_id",
        "measured_at",
        "rebooted",
        "next_reboot_at",
        "reboot_within_12h",
    )


def _wifi_samples(counters: DataFrame) -> DataFrame:
    valid_samples = counters.filter(
        f"{_HAS_DEVICE_AND_TIME} AND wifi_channel IS NOT NULL AND wifi_errors >= 0 AND wifi_associations > 0"
    )
    return valid_samples.select(
        "device_id", *SAMPLE_ORDER, "wifi_channel", "wifi_errors", "wifi_associations"
    )


def _wifi_totals() -> list[Column]:
    return [
        F.sum(col("wifi_errors").cast("double")).alias("errors"),
        F.sum("wifi_associations").alias("stations"),
    ]


def find_best_channels(counters: DataFrame) -> DataFrame:
    """Find each gateway's current channel and the one with the fewest errors per station. Ties keep the current one."""
    samples = distinct_by_key(_wifi_samples(counters), ["device_id"], "sample_id")
    per_channel = samples.groupBy("device_id", "wifi_channel")
    channel_totals = per_channel.agg(
        *_wifi_totals(), F.max(struct(*SAMPLE_ORDER)).alias("last_used")
    )
    candidate = expr("struct(errors / stations AS rate, wifi_channel AS channel)")
    gateways = channel_totals.groupBy("device_id").agg(
        max_by(candidate, "last_used").alias("current"),
        F.min(candidate).alias("best"),
        count("*").alias("tried"),
    )
    return gateways.selectExpr(
        "device_id",
        "current.channel AS current_channel",
        "current.rate AS current_rate",
        "if(current.rate = best.rate, current.channel, best.channel) AS best_channel",
        "best.rate AS best_rate",
        "int(tried) AS channels_tried",
    )


def compute_channel_switch_effects(counters: DataFrame) -> DataFrame:
    """Compare error rates in the channel sessions before and after a switch, for each (from, to) channel pair."""

    def flag_switches(window: WindowSpec) -> dict[str, Column]:
        return {
            "switched": when(
                col("wifi_channel") != lag("wifi_channel").over(window), 1
            ).otherwise(0)
        }

    timeline = Timeline.of(
        _wifi_samples(counters),
        ["device_id"],
        SAMPLE_ORDER,
        distinct=True,
        nearby=BoundedWindowColumns(flag_switches, before=1),
    )
    samples = timeline.accumulate(earlier=preceding("sum", "switched")).rows()
    sessions = samples.groupBy(
        "device_id", expr("earlier + switched AS stay_no"), "wifi_channel"
    ).agg(*_wifi_totals())

    # A session is a run of consecutive samples on one channel. Session n follows switch n and precedes switch n + 1.
    session_sql = "struct(wifi_channel, errors, stations)"
    stacked_sessions = sessions.selectExpr(
        "device_id",
        f"stack(2, stay_no, NULL, {session_sql}, stay_no + 1, {session_sql}, NULL) AS (switch_no, old, new)",
    )
    switches = (
        stacked_sessions.groupBy("device_id", "switch_no")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .dropna()
    )
    channel_pair = [
        col("old.wifi_channel").alias("from_channel"),
        col("new.wifi_channel").alias("to_channel"),
    ]
    return switches.groupBy(*channel_pair).agg(
        count("*").alias("switches"),
        expr(
            "count_if(new.errors / new.stations < old.errors / old.stations) AS improved"
        ),
        expr("sum(old.errors) / sum(old.stations) AS rate_before"),
        expr("sum(new.errors) / sum(new.stations) AS rate_after"),
    )
