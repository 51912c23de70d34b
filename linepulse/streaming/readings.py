"""Streaming telemetry jobs: current state, rolling trend, hourly city health and live scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    try_divide,
    when,
)

from linepulse.families import COPPER, FIBRE, HEALTH_CLASSES
from linepulse.functions.numbers import all_finite, finite_or_null
from linepulse.functions.times import floor_to_hours
from linepulse.models.health import predict
from linepulse.operators import history
from linepulse.operators.cleaning import (
    DEVICE_KEY,
    finite_features,
    device_id_or_placeholder,
    label_or_unknown,
    reading_order,
)
from linepulse.operators.scoring import DECISION_COLUMNS, with_decisions
from linepulse.plans.training import get_or_train_serving_model
from linepulse.sources.batch_tables import BatchLog, KeyedTable
from linepulse.sources.tables import union_families
from linepulse.sources.workspace import Workspace
from linepulse.streaming.runner import (
    DRAIN,
    StreamOptions,
    with_batch_cache,
    run_deduplicated_stream,
    run_stream,
)
from linepulse.toolkit.frames import keep_last
from linepulse.toolkit.scratch import materialize

SERIES_SCHEMA = """
    family STRING, device_id STRING,
    series ARRAY<STRUCT<measured_at: TIMESTAMP_NTZ, reading_id: BIGINT, signal: DOUBLE>>"""


def stream_latest_reading(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Maintain the latest reading for each fibre device, handling late, duplicate and out-of-order data.

    Returns one row per device. An older reading never replaces a newer one, and missing values are not imputed.
    """
    folder = Workspace.at(spark, output_dir).path("streams", "latest_reading")
    readings = options.read(spark, data_dir, FIBRE.table)
    cleaned_df = readings.select(
        device_id_or_placeholder(),
        "reading_id",
        "measured_at",
        *finite_features(FIBRE),
        "health_score",
        *FIBRE.metadata,
    )
    latest_df = keep_last(cleaned_df, ["device_id"], reading_order())
    devices = KeyedTable(spark, f"{folder}/devices", latest_df.schema, ["device_id"])
    run_stream(latest_df, "update", devices.upsert, devices.has, folder, options)
    return devices.read()


def stream_rolling_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Maintain each device's trend risk, computed from its ten latest readings.

    The risk table also stores those readings, so no other state is needed. They are merged with each micro-batch
    using a per-task top ten, which a stateful operator could not do for a skewed key (an ID shared by many devices).
    """
    folder = Workspace.at(spark, output_dir).path("streams", "rolling_trend")
    risks = KeyedTable(
        spark,
        f"{folder}/risks",
        f"{SERIES_SCHEMA}, {history.CURRENT_RISK_SCHEMA}",
        DEVICE_KEY,
    )

    def upsert_risks(signals: DataFrame, batch: int) -> None:
        state_df = risks.read(only=signals.select(*DEVICE_KEY).distinct()).select(
            *DEVICE_KEY, inline("series")
        )
        risks.upsert(
            history.with_current_risk(
                history.get_latest_series(signals.unionByName(state_df), DEVICE_KEY)
            ),
            batch,
        )

    signals = union_families(
        lambda family: history.usable_signals(
            options.read(spark, data_dir, family.table), family
        )
    )
    run_stream(
        signals, "append", with_batch_cache(upsert_risks), risks.has, folder, options
    )
    return risks.read().filter(col("risk_level").isNotNull()).drop("series")


def stream_city_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Maintain hourly health counts and received power per city and vendor, updating them for late readings.

    Returns one row per hour, city and vendor, including the latest windows. Redelivered readings are deduplicated.
    """
    folder = Workspace.at(spark, output_dir).path("streams", "city_health")
    keys = ["window_start", "city", "vendor"]
    timestamped_df = options.read(spark, data_dir, FIBRE.table).filter(
        col("measured_at").isNotNull()
    )
    projected_df = timestamped_df.select(
        "reading_id",
        "measured_at",
        label_or_unknown("city"),
        label_or_unknown("vendor"),
        "health_score",
        finite_or_null(FIBRE.signal).alias("rx"),
    )
    additive_aggs = {
        "readings": count("*"),
        **{
            name: count_if(col("health_score") == label)
            for label, name in enumerate(HEALTH_CLASSES)
        },
        "rx_sum": F.sum("rx"),
        "rx_count": count("rx"),
    }

    def aggregate_hourly(readings: DataFrame) -> DataFrame:
        agg_exprs = (expr.alias(name) for name, expr in additive_aggs.items())
        return (
            readings.withColumn("window_start", floor_to_hours("measured_at"))
            .groupBy(*keys)
            .agg(*agg_exprs, F.min("rx").alias("min_rx"))
        )

    hourly_stats = KeyedTable(
        spark, f"{folder}/hours", aggregate_hourly(projected_df).schema, keys
    )

    def upsert_hourly_stats(readings: DataFrame, batch: int) -> None:
        delta_df = materialize(aggregate_hourly(readings))
        earliest_window = lit(
            delta_df.selectExpr("string(min(window_start))").first()[0]
        ).cast("timestamp_ntz")
        state_df = hourly_stats.read(only=delta_df.select(*keys)).filter(
            col("window_start") >= earliest_window
        )
        sums = (F.sum(name).alias(name) for name in additive_aggs)
        hourly_stats.upsert(
            delta_df.unionByName(state_df)
            .groupBy(*keys)
            .agg(*sums, F.min("min_rx").alias("min_rx")),
            batch,
        )

    run_deduplicated_stream(
        projected_df, upsert_hourly_stats, hourly_stats.has, folder, options
    )
    mean_rx = try_divide("rx_sum", "rx_count").alias("mean_rx")
    return hourly_stats.read().select(
        *keys, "readings", *HEALTH_CLASSES, mean_rx, "min_rx"
    )


def stream_health_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Score incoming copper readings with the champion model, and quarantine those with null or non-finite features.

    The model is loaded once, before the stream starts, from ``model_dir`` if given and otherwise from ``output_dir``.
    """
    workspace = Workspace.at(spark, output_dir)
    folder = workspace.path("streams", "health_scoring")
    model, version = get_or_train_serving_model(workspace, data_dir, COPPER, model_dir)
    is_valid = all_finite(COPPER.features)

    def score_readings(readings: DataFrame) -> DataFrame:
        scored_df = with_decisions(predict(model, readings.filter(is_valid), COPPER))
        return scored_df.select(
            "reading_id",
            "device_id",
            *DECISION_COLUMNS,
            lit(version).alias("model_version"),
        )

    def get_invalid_readings(readings: DataFrame) -> DataFrame:
        invalid_features = array_compact(
            array(
                *(when(finite_or_null(name).isNull(), name) for name in COPPER.features)
            )
        )
        return readings.filter(~is_valid).withColumn(
            "unusable_features", invalid_features
        )

    projected_df = options.read(spark, data_dir, COPPER.table).select(
        "reading_id", "device_id", "measured_at", *COPPER.features
    )
    decisions = BatchLog(
        spark, f"{folder}/decisions", score_readings(projected_df).schema
    )
    quarantine = BatchLog(
        spark, f"{folder}/quarantine", get_invalid_readings(projected_df).schema
    )

    def write_batch(readings: DataFrame, batch: int) -> None:
        decisions.append(score_readings(readings), batch)
        quarantine.append(get_invalid_readings(readings), batch)

    run_deduplicated_stream(projected_df, write_batch, quarantine.has, folder, options)
    return decisions.read().drop("model_version")
