"""Streaming jobs over model scores: dashboard counts, automatic tickets and diagnosis reply matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    current_timestamp,
    max_by,
    struct,
    when,
)

from linepulse.functions.health import auto_ticket
from linepulse.functions.times import HOUR, elapsed
from linepulse.operators.cleaning import DEVICE_KEY, label_or_unknown
from linepulse.operators.scoring import (
    is_unhealthy,
    get_latest_scores,
    score_order,
    get_valid_scores,
    with_predicted_class,
)
from linepulse.sources.batch_tables import BatchLog, DailyLog, KeyedTable
from linepulse.sources.workspace import Workspace
from linepulse.streaming.runner import DRAIN, StreamOptions, run_stream
from linepulse.toolkit.frames import keep_last, union_all
from linepulse.toolkit.salting import salted_join
from linepulse.toolkit.scratch import materialize
from linepulse.toolkit.small_tables import prefilter_by_keys

GAUGE_SCHEMA = "family STRING, city STRING, predicted_class STRING, devices BIGINT, refreshed_at TIMESTAMP"
MATCH_SCHEMA = """
    score_id BIGINT, family STRING, device_id STRING, predicted_class STRING, reply_id BIGINT, wait_seconds DOUBLE,
    promptness STRUCT<sooner: DOUBLE, lower_id: BIGINT>"""


def stream_gauge_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Publish a full snapshot of device counts per family, city and predicted class on every micro-batch.

    Counts are recomputed from the stream's state (the latest score per device), so no stale groups remain.
    """
    folder = Workspace.at(spark, output_dir).path("streams", "gauge_refresh")
    snapshots = BatchLog(spark, f"{folder}/snapshots", GAUGE_SCHEMA)

    def write_snapshot(devices: DataFrame, batch_id: int) -> None:
        counts = devices.groupBy(*devices.columns).agg(count("*").alias("devices"))
        snapshots.append(
            counts.withColumn("refreshed_at", current_timestamp()), batch_id
        )

    latest_scores = get_latest_scores(
        options.read(spark, data_dir, "model_scores"), ["city"]
    )
    run_stream(
        latest_scores.select("family", label_or_unknown("city"), "predicted_class"),
        "complete",
        write_snapshot,
        snapshots.has,
        folder,
        options,
    )
    return snapshots.read_last().drop("refreshed_at")


def stream_auto_tickets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Upsert one ticket per device that has high-confidence critical scores (signals).

    A ticket records the first and last signal times, the signal count, and whether the latest score is a signal.
    """
    folder = Workspace.at(spark, output_dir).path("streams", "auto_tickets")
    signals = col("signals")
    scores = get_valid_scores(options.read(spark, data_dir, "model_scores")).select(
        *DEVICE_KEY, "score_id", "scored_at", auto_ticket().alias("signals")
    )
    # Only signals are counted, so only their IDs need to be kept in the deduplication state.
    deduped = options.without_copies(
        scores.filter(signals), "score_id", "scored_at"
    ).unionByName(scores.filter(~signals))
    device_stats = deduped.groupBy(*DEVICE_KEY).agg(
        F.min(when(signals, col("scored_at"))).alias("opened_at"),
        F.max(when(signals, col("scored_at"))).alias("last_signal_at"),
        count_if(signals).alias("signals"),
        max_by(signals, score_order()).alias("still_critical"),
    )
    ticket_updates = device_stats.filter(signals > 0)
    tickets = KeyedTable(spark, f"{folder}/tickets", ticket_updates.schema, DEVICE_KEY)
    run_stream(ticket_updates, "update", tickets.upsert, tickets.has, folder, options)
    return tickets.read()


def stream_reply_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Match each degraded or critical score to its first reply within one hour, keeping unmatched scores.

    Scores and replies are logged by day. Each batch is matched against itself and the logs for the same and adjacent
    days, so events may arrive out of order and arbitrarily late. A score is stored with a null reply until it is
    matched, and upserts keep the earliest reply.
    """
    folder = Workspace.at(spark, output_dir).path("streams", "reply_matching")
    scores, replies = (
        options.read(spark, data_dir, table)
        for table in ("model_scores", "diagnosis_replies")
    )
    unhealthy_scores = with_predicted_class(get_valid_scores(scores)).filter(
        is_unhealthy()
    )
    events = union_all(
        [
            unhealthy_scores.select(
                "score_id",
                *DEVICE_KEY,
                "predicted_class",
                col("scored_at").alias("happened_at"),
            ),
            replies.select(
                "score_id", "reply_id", col("received_at").alias("happened_at")
            ),
        ]
    )
    event_log = DailyLog(spark, f"{folder}/events", events.schema, "happened_at")
    matches = KeyedTable(
        spark,
        f"{folder}/matches",
        MATCH_SCHEMA,
        ["score_id"],
        precedence=["promptness"],
    )

    def upsert_matches(batch_df: DataFrame, batch_id: int) -> None:
        new_events = materialize(batch_df.distinct())
        days = {
            day + offset
            for day in event_log.days_of(new_events)
            for offset in (-1, 0, 1)
        }
        related_events = prefilter_by_keys(
            event_log.read(lambda day: day in days, batch_id), new_events, "score_id"
        )
        event_log.append(new_events, batch_id)
        matches.upsert(
            _join_first_replies(new_events.unionByName(related_events)), batch_id
        )

    run_stream(events, "append", upsert_matches, matches.has, folder, options)
    return matches.read().drop("promptness")


def _join_first_replies(events: DataFrame) -> DataFrame:
    """Join each score in ``events`` to its first reply within one hour, if any, ranked by ``promptness``."""
    score_cols = ["score_id", *DEVICE_KEY, "predicted_class"]
    is_reply = col("reply_id").isNotNull()
    scores = (
        events.filter(~is_reply)
        .select(*score_cols, col("happened_at").alias("scored_at"))
        .distinct()
    )
    replies = events.filter(is_reply).select("score_id", "reply_id", "happened_at")
    wait = elapsed("scored_at", "happened_at")
    timely = salted_join(replies, scores, "score_id", spread_by="reply_id").filter(
        wait.between(0, HOUR.total_seconds())
    )
    promptness = struct(
        (-wait).alias("sooner"), bitwise_not("reply_id").alias("lower_id")
    ).alias("promptness")
    candidates = timely.select(
        *score_cols, "reply_id", wait.alias("wait_seconds"), promptness
    )
    return keep_last(
        union_all([candidates, scores.select(*score_cols)]),
        ["score_id"],
        struct("promptness"),
    )
