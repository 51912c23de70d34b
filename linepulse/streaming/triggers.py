"""Streaming version of the retraining watcher."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, row_number, struct, zeroifnull

from linepulse.operators.watcher import (
    DEFAULT_POLICY,
    POLL_ORDER,
    RetrainingPolicy,
    replay_polls,
)
from linepulse.sources.batch_tables import DailyLog, KeyedTable, to_epoch_day
from linepulse.sources.schemas import TABLES
from linepulse.sources.workspace import Workspace
from linepulse.streaming.runner import DRAIN, StreamOptions, run_stream
from linepulse.toolkit.frames import keep_last, union_all
from linepulse.toolkit.scratch import materialize
from linepulse.toolkit.small_tables import broadcast_if_small

LAUNCH = ["site_id", "launch_no"]
LAUNCH_SCHEMA = """
    site_id BIGINT, launch_no INT, poll_id BIGINT, polled_at TIMESTAMP_NTZ, reasons STRING,
    fibre_modified_at TIMESTAMP_NTZ, copper_modified_at TIMESTAMP_NTZ"""


class TriggerTable:
    """Retraining launches per site, recomputed when a late poll changes the outcome.

    A launch captures its site's full state: it resets the cooldown and schedule timers and records the latest data
    seen. New polls therefore only require replaying the log from the last launch before them, and earlier daily
    partitions are not read.
    """

    def __init__(self, workspace: Workspace, policy: RetrainingPolicy):
        self.policy = policy
        self.folder = workspace.path("streams", "retraining_triggers")
        self.polls = DailyLog(
            workspace.spark,
            f"{self.folder}/polls",
            TABLES["watcher_polls"],
            "polled_at",
        )
        self.sites = KeyedTable(
            workspace.spark,
            f"{self.folder}/sites",
            "site_id BIGINT, first_day INT",
            ["site_id"],
        )
        self.table = KeyedTable(
            workspace.spark, f"{self.folder}/launches", LAUNCH_SCHEMA, LAUNCH
        )

    def launches(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current launches. Retracted launches stay in the table as tombstones with a null ``poll_id``."""
        return self.table.read(only).filter(col("poll_id").isNotNull())

    def add(self, polls: DataFrame, batch: int) -> None:
        """Append a batch of polls to the log and update the launches of the affected sites."""
        polls = materialize(polls)
        sort_key = struct(*POLL_ORDER)
        self.polls.append(polls, batch)
        sites = polls.groupBy("site_id").agg(F.min(sort_key).alias("earliest"))
        sites = sites.join(self.sites.read(), "site_id", "left")
        sites = materialize(
            sites.withColumn(
                "first_day", least("first_day", to_epoch_day("earliest.polled_at"))
            )
        )
        self.sites.upsert(sites, batch)
        stored_launches = self.launches(sites.select("site_id")).join(sites, "site_id")
        prior_launch = keep_last(
            stored_launches.filter(sort_key < col("earliest")), ["site_id"], sort_key
        )
        resume_points = prior_launch.select(
            "site_id", sort_key.alias("resumed"), col("launch_no").alias("standing")
        )
        replay_starts = broadcast_if_small(sites.join(resume_points, "site_id", "left"))

        needs_replay = col("resumed").isNull() | (sort_key > col("resumed"))
        min_day = replay_starts.agg(
            F.min(greatest("first_day", to_epoch_day("resumed.polled_at")))
        ).first()[0]
        logged_polls = self.polls.read(
            lambda day: min_day is not None and day >= min_day, batch
        )
        to_replay = (
            polls.unionByName(logged_polls)
            .join(replay_starts, "site_id")
            .filter(needs_replay)
        )
        replayed = replay_polls(
            to_replay, self.policy, resume_from=prior_launch
        ).filter(col("outcome") == "launched")
        # The cooldown bounds a site's launches by elapsed time, regardless of poll volume, so this window stays small.
        launch_no = zeroifnull("standing") + row_number().over(
            Window.partitionBy("site_id").orderBy(*POLL_ORDER)
        )
        numbered = replayed.join(replay_starts, "site_id").withColumn(
            "launch_no", launch_no
        )
        tombstones = stored_launches.filter(sort_key >= col("earliest")).select(*LAUNCH)
        self.table.upsert(
            keep_last(
                union_all([numbered, tombstones]), LAUNCH, col("poll_id").isNotNull()
            ),
            batch,
        )


def stream_retraining_triggers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    policy: RetrainingPolicy = DEFAULT_POLICY,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Run the retraining watcher as a stream, launching on new data or on schedule, except during the cooldown.

    Returns each site's launches, numbered from 1.
    """
    triggers = TriggerTable(Workspace.at(spark, output_dir), policy)
    polls = options.read(spark, data_dir, "watcher_polls")
    run_stream(
        polls, "append", triggers.add, triggers.table.has, triggers.folder, options
    )
    return triggers.launches().select(*LAUNCH, "poll_id", "polled_at", "reasons")
