"""Dashboard gauge reports and the jobs that publish them as a single snapshot."""

import itertools
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    lit,
    map_from_arrays,
    zeroifnull,
)

from linepulse.families import FAMILIES, FAMILY_NAMES, HEALTH_CLASSES, Family
from linepulse.functions.health import class_name
from linepulse.functions.numbers import finite_or_null
from linepulse.functions.trend import RISK_LEVELS
from linepulse.operators import gauges, trend
from linepulse.operators.cleaning import DEVICE_KEY, append_family_placeholders
from linepulse.operators.promotion import MODEL
from linepulse.operators.replies import get_principal_causes
from linepulse.operators.scoring import get_latest_scores
from linepulse.session import log, map_concurrently
from linepulse.sources.batch_tables import BatchLog, KeyedTable
from linepulse.sources.formats import write_parquet
from linepulse.sources.schemas import TABLES
from linepulse.sources.tables import read_fleet, read_table, table_path
from linepulse.sources.workspace import Workspace
from linepulse.toolkit import files
from linepulse.toolkit.files import Listing
from linepulse.toolkit.frames import union_all
from linepulse.toolkit.scratch import materialize, scratch_scope, short_lived_folder
from linepulse.toolkit.small_tables import create_local_dataframe

SNAPSHOT_SCHEMA = "source STRING, gauge STRING, labels MAP<STRING, STRING>, value DOUBLE, refreshed_at TIMESTAMP"
REFRESH_INTERVAL = timedelta(seconds=30)
# Snapshots to export, each mapped to a prefix that prevents gauge name collisions.
EXPORTED = {
    "headline_gauges": "",
    "dashboard_gauges": "",
    "workflow_gauges": "workflow_",
}

Panel = Callable[[DataFrame], DataFrame]
TrendPanel = Callable[[DataFrame, Family], DataFrame]


class GaugeSource(NamedTuple):
    """An input ``path`` and a ``gauges`` function that computes snapshot rows from its file listing."""

    path: str
    gauges: Callable[[Listing], DataFrame]


def model_kpi_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality gauges for each site's current models, overall and by vendor.

    Uses the latest run that has metrics and omits gauges with no value. Unlike the deployment gate,
    ``gatekeeping`` ignores overfitting.
    """
    return gauges.compute_model_gauges(read_table(spark, data_dir, "model_runs"), MODEL)


def class_count_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per predicted health class, in total and by vendor, city and both.

    Each device is counted once, using its latest valid score. Totals include classes with a zero count; breakdowns
    include only observed combinations.
    """
    return _count_by_class(read_table(spark, data_dir, "model_scores"))


def cause_bucket_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnosed devices per principal cause bucket.

    The language model returns free-text causes, so they are bucketed by keyword. A device whose latest reply cannot be
    parsed is counted only in ``diagnosed_total``.
    """
    return gauges.count_cause_buckets(
        get_principal_causes(read_table(spark, data_dir, "diagnosis_replies"))
    )


def risk_level_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per trend risk level, in total and by vendor, city and both.

    Vendor and city come from the tenth reading. Totals include levels with a zero count; breakdowns include only
    observed combinations.
    """
    return gauges.count_devices(
        _compute_fleet_trends(spark, data_dir), "risk_level", RISK_LEVELS
    )


def urgency_slope_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the urgent device count and mean slope, in total and by vendor and city.

    A device is urgent if it is within seven readings of its threshold. Together the gauges show where technician
    visits are due and where the network is degrading.
    """
    return gauges.compute_trend_gauges(_compute_fleet_trends(spark, data_dir))


def population_state_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices that have a trend per labelled health state, by vendor, city and both.

    These counts use technician labels rather than predictions, so they are the baseline for the predicted class counts.
    """
    return _count_by_state(_compute_fleet_trends(spark, data_dir))


def monitoring_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    refreshes: int = 1,
    interval: timedelta = REFRESH_INTERVAL,
    strict: bool = False,
) -> DataFrame:
    """Publish the headline gauges as a single snapshot in ``headline_gauges``.

    Runs ``refreshes`` times, or until stopped if it is 0. Unchanged tables are skipped, and readings are loaded
    incrementally. With ``strict``, the job raises at the end if any source failed in the final refresh.
    """
    workspace = Workspace.at(spark, output_dir)
    sources = _build_input_sources(
        workspace,
        data_dir,
        "headline_gauges",
        HEADLINE_PANELS,
        _headline_trends,
        detailed=False,
    )
    for refresh_count in itertools.count(1):
        snapshot = refresh_gauges(
            workspace, "headline_gauges", sources, strict and refresh_count == refreshes
        )
        if refresh_count == refreshes:
            break
        time.sleep(interval.total_seconds())
    return snapshot.selectExpr(
        "labels.family AS family", "gauge", "value AS gauge_value"
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish all dashboard gauges and their breakdowns as a single snapshot in ``dashboard_gauges``.

    Returns one row per gauge and combination of labels, with ``ALL`` for a label that does not apply. With ``strict``,
    the job raises after publishing if any source failed to refresh.
    """
    workspace = Workspace.at(spark, output_dir)
    sources = _build_input_sources(
        workspace,
        data_dir,
        "dashboard_gauges",
        DASHBOARD_PANELS,
        trend_panel,
        detailed=True,
    )
    snapshot = refresh_gauges(workspace, "dashboard_gauges", sources, strict)
    label_cols = (
        coalesce(col("labels")[name], lit(gauges.ALL)).alias(name)
        for name in ("breakdown", "vendor", "city", "state")
    )
    return snapshot.select(
        col("labels.family").alias("family"),
        "gauge",
        *label_cols,
        col("value").alias("gauge_value"),
    )


def export_gauges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest gauges published in ``data_dir`` to ``exposition`` as text for a metrics scraper."""
    source_workspace = Workspace.at(spark, data_dir)

    def read_latest_snapshot(name: str, prefix: str) -> DataFrame:
        snapshot = BatchLog(
            spark, source_workspace.path(name), SNAPSHOT_SCHEMA
        ).read_last()
        return snapshot.withColumn("gauge", concat(lit(prefix), "gauge"))

    lines = gauges.format_exposition_lines(
        union_all(itertools.starmap(read_latest_snapshot, EXPORTED.items()))
    )
    lines.write.mode("overwrite").text(
        Workspace.at(spark, output_dir).path("exposition")
    )
    return lines


def refresh_gauges(
    workspace: Workspace,
    name: str,
    sources: Mapping[str, GaugeSource],
    strict: bool = False,
) -> DataFrame:
    """Publish the gauges from all sources as the next snapshot of ``name``.

    Sources whose files have not changed are not reread. A source that is missing or fails is reported and retains its
    previous gauges and refresh timestamp.
    """
    spark = workspace.spark
    snapshot_log = BatchLog(spark, workspace.path(name), SNAPSHOT_SCHEMA)
    previous_df = snapshot_log.read_last()
    fingerprints = snapshot_log.last_note() or {}
    failures = {}

    def refresh_source(staging_dir: str, source: str) -> DataFrame:
        gauges_df = previous_df.filter(col("source") == source)
        try:
            listing = files.list_data_files(spark, sources[source].path)
            if fingerprints.get(source) != files.fingerprint(listing):
                with scratch_scope(spark):
                    gauges_df = write_parquet(
                        sources[source].gauges(listing), f"{staging_dir}/{source}"
                    )
                fingerprints[source] = files.fingerprint(listing)
            return gauges_df.withColumns(
                {"source": lit(source), "refreshed_at": current_timestamp()}
            )
        except Exception as error:
            log.warning("the gauges from %s were not refreshed", source, exc_info=True)
            failures[source] = " ".join(str(error).splitlines()[:2])
            return gauges_df

    batch = snapshot_log.next_batch()
    with short_lived_folder(spark) as staging_dir:
        snapshot_log.append(
            union_all(
                map_concurrently(spark, partial(refresh_source, staging_dir), sources)
            ),
            batch,
            fingerprints,
        )
    workspace.report(name, snapshot=batch, failed_sources=failures)
    if strict and failures:
        raise RuntimeError(f"not refreshed: {', '.join(sorted(failures))}")
    return snapshot_log.read([batch])


def _build_input_sources(
    workspace: Workspace,
    data_dir: str,
    name: str,
    panels: Mapping[str, Panel],
    trends: TrendPanel,
    detailed: bool,
) -> dict[str, GaugeSource]:
    """Build a gauge source per input table. With ``detailed``, trends include each device's vendor, city and label."""

    def compute_table_gauges(table: str, _: Listing) -> DataFrame:
        return panels[table](read_table(workspace.spark, data_dir, table))

    def compute_reading_gauges(family: Family, found: Listing) -> DataFrame:
        attributes = [*family.metadata, "health_score"] if detailed else []
        folder = workspace.path(f"{name}_series", family.name)
        series = _update_series(
            workspace.spark, folder, data_dir, family, attributes, found
        )
        return trends(trend.compute_merged_trends(series, family), family)

    gauge_fns = {table: partial(compute_table_gauges, table) for table in panels}
    gauge_fns |= {
        family.table: partial(compute_reading_gauges, family) for family in FAMILIES
    }
    return {
        table: GaugeSource(table_path(data_dir, table), gauge_fn)
        for table, gauge_fn in gauge_fns.items()
    }


def _update_series(
    spark: SparkSession,
    folder: str,
    data_dir: str,
    family: Family,
    attributes: Sequence[str],
    found: Listing,
) -> DataFrame:
    """Merge new files into the per-device series stored in ``folder`` and return the updated series.

    A merge cannot be rolled back, so if a processed file was deleted or modified, the series are rebuilt from all
    files in a new generation.
    """

    def build_partial_series(readings: DataFrame) -> DataFrame:
        return trend.to_partial_series(
            readings.withColumn("signal", finite_or_null(family.signal)), attributes
        )

    schema = build_partial_series(
        create_local_dataframe(spark, TABLES[family.table])
    ).schema
    generation = int(max(files.list_committed_folders(spark, folder), default=0))
    series_table = KeyedTable(
        spark, f"{folder}/{generation:06d}", schema, ["device_id"]
    )
    processed_files = series_table.last_note() or {}
    if any(
        found.get(name) != file_metadata
        for name, file_metadata in processed_files.items()
    ):
        files.commit(spark, f"{folder}/{generation + 1:06d}")
        return _update_series(spark, folder, data_dir, family, attributes, found)
    if new_files := [name for name in found if name not in processed_files]:
        updates_df = trend.merge_partial_series(
            build_partial_series(
                read_table(spark, data_dir, family.table, only=new_files)
            )
        )
        if processed_files:
            updates_df = materialize(updates_df)
            updates_df = trend.merge_partial_series(
                updates_df.unionByName(
                    series_table.read(only=updates_df.select("device_id"))
                )
            )
        series_table.upsert(updates_df, series_table.next_batch(), found)
    return series_table.read()


def _compute_fleet_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.compute_device_trends(
        read_fleet(spark, data_dir, trend.signal_readings),
        ["vendor", "city", "health_score"],
    )


def _count_by_class(scores: DataFrame) -> DataFrame:
    return gauges.count_devices(
        get_latest_scores(scores, ["vendor", "city"]), "predicted_class", HEALTH_CLASSES
    )


def _count_by_state(trends: DataFrame) -> DataFrame:
    states = trends.withColumn("health_state", class_name("health_score", "unknown"))
    return gauges.count_devices(states, "health_state").filter(
        col("breakdown") != gauges.TOTAL
    )


def to_gauge_snapshot(rows: DataFrame) -> DataFrame:
    """Convert ``gauge`` and ``gauge_value`` rows to the snapshot format, using all other columns as labels."""
    label_cols = [name for name in rows.columns if name not in ("gauge", "gauge_value")]
    labels = map_from_arrays(lit(label_cols), array(*label_cols))
    return rows.filter(col("family").isin(*FAMILY_NAMES)).select(
        "gauge", labels.alias("labels"), col("gauge_value").alias("value")
    )


def counts_to_gauge_snapshot(
    counts: DataFrame, gauge: str, state_col: str
) -> DataFrame:
    """Convert ``devices`` counts to snapshot rows for one gauge, using ``state_col`` as the ``state`` label."""
    gauge_cols = {"gauge": lit(gauge), "gauge_value": col("devices").cast("double")}
    return to_gauge_snapshot(
        counts.withColumns(gauge_cols)
        .withColumnRenamed(state_col, "state")
        .drop("devices")
    )


def _aggregate_family_gauges(rows: DataFrame, **aggregates: Column) -> DataFrame:
    aggregated_df = (
        append_family_placeholders(rows)
        .groupBy("family")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return to_gauge_snapshot(
        aggregated_df.select(
            "family", gauges.explode_gauges(**{name: col(name) for name in aggregates})
        )
    )


def _headline_accuracy(runs: DataFrame) -> DataFrame:
    return _aggregate_family_gauges(
        gauges.get_latest_metrics(runs, ["family"]), accuracy=F.max("metrics.accuracy")
    )


def _headline_classes(scores: DataFrame) -> DataFrame:
    counts = {
        f"boxes_{name}": count_if(col("predicted_class") == name)
        for name in HEALTH_CLASSES
    }
    return _aggregate_family_gauges(get_latest_scores(scores), **counts)


def _headline_diagnoses(replies: DataFrame) -> DataFrame:
    return _aggregate_family_gauges(
        replies, diagnosed_total=count_distinct("device_id")
    )


def _headline_trends(trends: DataFrame, family: Family) -> DataFrame:
    aggregates = {
        name: zeroifnull(expr)
        for name, expr in gauges.urgency_and_slope_aggregates().items()
    }
    return filter_by_family(
        _aggregate_family_gauges(
            trends, total_devices=count("device_id"), **aggregates
        ),
        family,
    )


def trend_panel(trends: DataFrame, family: Family) -> DataFrame:
    """Compute all dashboard gauges for one family's device trends."""
    vendor = (
        col("vendor")
        if family.has_vendors
        else lit(None).cast("string").alias("vendor")
    )
    trends = materialize(
        trends.select(
            *DEVICE_KEY,
            vendor,
            "city",
            "health_score",
            "slope",
            "remaining",
            "risk_level",
        )
    )
    device_counts = gauges.aggregate_by_breakdown(
        append_family_placeholders(trends),
        [],
        gauge_value=count("device_id").cast("double"),
    )
    gauge_dfs = [
        counts_to_gauge_snapshot(
            gauges.count_devices(trends, "risk_level", RISK_LEVELS),
            "devices_by_risk",
            "risk_level",
        ),
        counts_to_gauge_snapshot(
            _count_by_state(trends), "devices_by_label", "health_state"
        ),
        to_gauge_snapshot(gauges.compute_trend_gauges(trends)),
        to_gauge_snapshot(
            device_counts.filter(col("breakdown") == gauges.TOTAL).withColumn(
                "gauge", lit("total_devices")
            )
        ),
    ]
    return filter_by_family(union_all(gauge_dfs), family)


def filter_by_family(snapshot: DataFrame, family: Family) -> DataFrame:
    """Return the gauges labelled with the given family."""
    return snapshot.filter(col("labels.family") == family.name)


HEADLINE_PANELS: dict[str, Panel] = {
    "model_runs": _headline_accuracy,
    "model_scores": _headline_classes,
    "diagnosis_replies": _headline_diagnoses,
}

DASHBOARD_PANELS: dict[str, Panel] = {
    "model_runs": lambda runs: to_gauge_snapshot(
        gauges.compute_model_gauges(runs, ["family"])
    ),
    "model_scores": lambda scores: counts_to_gauge_snapshot(
        _count_by_class(scores), "devices_by_class", "predicted_class"
    ),
    "diagnosis_replies": lambda replies: counts_to_gauge_snapshot(
        gauges.count_cause_buckets(get_principal_causes(replies)),
        "devices_by_cause",
        "bucket",
    ),
}
