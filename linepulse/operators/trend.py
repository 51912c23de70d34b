"""Compute signal trends for devices with a series of exactly ten readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bround,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    struct,
    when,
)

from linepulse.families import Family
from linepulse.functions import wording
from linepulse.functions.numbers import finite_or_null
from linepulse.functions.trend import (
    BAND_DEVIATIONS,
    RISK_LEVELS,
    SERIES_LENGTH,
    endpoint_slope,
    family_threshold,
    outlook,
    readings_to_threshold,
    tendency,
    trend_risk_level,
)
from linepulse.operators.cleaning import (
    fill_with_means,
    finite_features,
    get_latest_readings,
    reading_order,
    append_family_placeholders,
)
from linepulse.toolkit.frames import top_n_with_count

STEPS = range(1, SERIES_LENGTH + 1)
STATISTICS = ("mean", "std", "min", "max", "first", "last")


def signal_readings(readings: DataFrame, family: Family) -> DataFrame:
    """Select the trend input columns in a layout common to both families; non-finite ``signal`` values become null."""
    signal = finite_or_null(family.signal).alias("signal")
    return readings.select(
        "device_id",
        "measured_at",
        "reading_id",
        signal,
        "health_score",
        "root_cause",
        *family.metadata,
    )


def with_trend(series: DataFrame, first: Column, last: Column) -> DataFrame:
    """Add ``slope``, ``remaining`` and ``risk_level`` from the series endpoints and the row's ``family`` threshold."""
    slope = col("slope")
    return (
        series.withColumn("slope", endpoint_slope(first, last))
        .withColumn("remaining", readings_to_threshold(last, slope, family_threshold()))
        .withColumn("risk_level", trend_risk_level(slope, col("remaining")))
    )


def aggregate_series_endpoints(
    signals: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return the ``complete`` flag, trend, and latest signal and attributes per family and device.

    The slope needs only the endpoints, so a single partial aggregation suffices and no task holds a whole series.
    """
    sort_key = reading_order()
    endpoints = (
        signals.filter(col("device_id").isNotNull())
        .groupBy("family", "device_id")
        .agg(
            (F.count("*") == SERIES_LENGTH).alias("complete"),
            min_by("signal", sort_key).alias("first_signal"),
            max_by(
                struct(col("signal").alias("last_signal"), *attributes), sort_key
            ).alias("last"),
        )
        .select("family", "device_id", "complete", "first_signal", "last.*")
    )
    return with_trend(endpoints, col("first_signal"), col("last_signal"))


def compute_device_trends(
    signals: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`aggregate_series_endpoints` and keep the devices with exactly ten readings."""
    return (
        aggregate_series_endpoints(signals, attributes)
        .filter("complete")
        .drop("complete")
    )


def to_partial_series(signals: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Convert each reading with a device id into a single-reading series for :func:`merge_partial_series`."""
    endpoint = struct(
        col("measured_at").isNull().alias("untimed"),
        "measured_at",
        "reading_id",
        "signal",
        *attributes,
    )
    return signals.filter(col("device_id").isNotNull()).select(
        "device_id",
        lit(1).cast("long").alias("readings"),
        endpoint.alias("first"),
        endpoint.alias("last"),
    )


def merge_partial_series(partial_series: DataFrame) -> DataFrame:
    """Merge each device's partial series, in any order, into its ``readings`` count, ``first`` and ``last``."""
    return partial_series.groupBy("device_id").agg(
        F.sum("readings").alias("readings"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


def compute_merged_trends(series: DataFrame, family: Family) -> DataFrame:
    """Return trends and latest attributes for the :func:`merge_partial_series` rows with exactly ten readings."""
    complete = series.filter(col("readings") == SERIES_LENGTH).withColumn(
        "family", lit(family.name)
    )
    return with_trend(complete, col("first.signal"), col("last.signal")).select(
        "*", "last.*"
    )


def build_snapshot_with_trend(readings: DataFrame, family: Family) -> DataFrame:
    """Build the family's snapshot with a ``trend`` struct, null unless exactly ten readings have the device's id."""
    sort_key = when(col("is_named"), reading_order())
    endpoints = struct(
        min_by(family.signal, sort_key).alias("first"),
        max_by(family.signal, sort_key).alias("last"),
    )
    columns = [
        *finite_features(family),
        "health_score",
        *family.metadata,
        isnotnull("device_id").alias("is_named"),
    ]
    latest = get_latest_readings(
        readings, columns, ends=when(count_if("is_named") == SERIES_LENGTH, endpoints)
    )
    imputed = fill_with_means(latest, readings, family.features).withColumn(
        "family", lit(family.name)
    )
    trend = struct(
        "slope", col("remaining").alias("readings_to_threshold"), "risk_level"
    )
    return with_trend(imputed, col("ends.first"), col("ends.last")).select(
        *imputed.drop("is_named", "ends").columns,
        when(col("ends").isNotNull(), trend).alias("trend"),
    )


def wide_schema(family: Family) -> str:
    """Return the output schema of :func:`compute_wide_trends` as a DDL string."""
    prefix = family.signal_prefix
    columns = [
        "device_id STRING",
        *(f"{prefix}_t{step} DOUBLE" for step in STEPS),
        *(f"timestamp_t{step} TIMESTAMP_NTZ" for step in STEPS),
        "health_score INT, root_cause STRING",
        *(f"{name} STRING" for name in family.metadata),
        "slope DOUBLE",
        *(f"{prefix}_{name} DOUBLE" for name in STATISTICS),
        f"ci_lower DOUBLE, ci_upper DOUBLE, {prefix}_threshold DOUBLE, readings_to_threshold DOUBLE, risk_level STRING",
    ]
    return ", ".join(columns)


def pivot_series(readings: DataFrame, family: Family) -> DataFrame:
    """Pivot each device's first readings into one row, flagged ``complete`` if it has exactly ten.

    An eleventh reading is enough to exclude a device, so each task emits at most eleven rows per device. The window
    and the aggregation then share a single shuffle.
    """
    device_window = Window.partitionBy("device_id").orderBy(
        asc_nulls_last("measured_at"), "reading_id"
    )
    numbered = (
        signal_readings(readings, family)
        .filter(col("device_id").isNotNull())
        .withColumn("step", row_number().over(device_window))
        .filter(col("step") <= SERIES_LENGTH + 1)
    )

    def get_step_value(step: int, column: str, alias: str) -> Column:
        return expr(f"max({column}) FILTER (WHERE step = {step}) AS {alias}")

    return numbered.groupBy("device_id").agg(
        *(
            get_step_value(step, "signal", f"{family.signal_prefix}_t{step}")
            for step in STEPS
        ),
        *(get_step_value(step, "measured_at", f"timestamp_t{step}") for step in STEPS),
        *(
            get_step_value(SERIES_LENGTH, name, name)
            for name in ("health_score", "root_cause", *family.metadata)
        ),
        struct(
            avg("signal").alias("mean"),
            stddev_samp("signal").alias("std"),
            F.min("signal").alias("min"),
            F.max("signal").alias("max"),
        ).alias("series"),
        (F.count("*") == SERIES_LENGTH).alias("complete"),
    )


def compute_wide_trends(pivoted: DataFrame, family: Family) -> DataFrame:
    """Return complete :func:`pivot_series` rows with statistics, confidence band, readings to threshold and risk."""
    prefix = family.signal_prefix
    first = col(f"{prefix}_t1")
    last = col(f"{prefix}_t{SERIES_LENGTH}")
    slope = endpoint_slope(first, last)
    remaining = readings_to_threshold(last, slope, family.threshold)
    half_band = BAND_DEVIATIONS * col("series.std")
    return pivoted.filter("complete").select(
        *pivoted.drop("series", "complete").columns,
        slope.alias("slope"),
        *(
            col(f"series.{name}").alias(f"{prefix}_{name}")
            for name in ("mean", "std", "min", "max")
        ),
        first.alias(f"{prefix}_first"),
        last.alias(f"{prefix}_last"),
        (last - half_band).alias("ci_lower"),
        (last + half_band).alias("ci_upper"),
        lit(family.threshold).alias(f"{prefix}_threshold"),
        remaining.alias("readings_to_threshold"),
        trend_risk_level(slope, remaining).alias("risk_level"),
    )


def with_exact_readings_to_threshold(
    wide_trends: DataFrame, family: Family
) -> DataFrame:
    """Recompute the unrounded ``readings_to_threshold`` for a wide table that was stored with two decimals."""
    last = col(f"{family.signal_prefix}_last")
    return wide_trends.withColumn(
        "readings_to_threshold",
        readings_to_threshold(last, col("slope"), family.threshold),
    )


def diagnose_trends(wide_trends: DataFrame, family: Family) -> DataFrame:
    """Add the diagnostic columns ``tendency``, ``outlook``, ``risk_cause`` and ``advice`` to the wide table."""
    slope = col("slope")
    remaining = col("readings_to_threshold")
    level = col("risk_level")
    return wide_trends.withColumns(
        {
            "remaining": remaining,
            "tendency": tendency(slope),
            "outlook": outlook(slope, remaining),
            "risk_cause": wording.risk_cause(col("root_cause"), level, family),
            "advice": wording.advice(level, family),
        }
    )


def trend_records(diagnosed: DataFrame, family: Family) -> DataFrame:
    """Build nested, rounded records for publishing from the output of :func:`diagnose_trends`."""
    prefix = family.signal_prefix

    def round_column(column: str, alias: str, decimals: int = 2) -> Column:
        return bround(column, decimals).alias(alias)

    evolution = [
        round_column(f"{prefix}_{name}", name)
        for name in (*(f"t{step}" for step in STEPS), *STATISTICS)
    ]
    message = wording.outlook_message(
        col("outlook"), col(f"{prefix}_last"), col("remaining"), family
    )
    return diagnosed.select(
        "device_id",
        *family.metadata,
        "health_score",
        "root_cause",
        struct(*evolution, "tendency").alias("evolution"),
        struct(
            round_column("slope", "slope", 4),
            round_column("remaining", "readings_to_threshold"),
            col(f"{prefix}_threshold").alias("threshold"),
            "risk_level",
            struct(
                round_column("ci_lower", "lower"), round_column("ci_upper", "upper")
            ).alias("confidence_band"),
        ).alias("prediction"),
        struct(
            message.alias("message"),
            wording.risk_text(col("risk_cause"), family).alias("identified_risk"),
            col("advice").alias("recommended_action"),
        ).alias("diagnostic"),
    )


def risk_level_counts(level: Column) -> dict[str, Column]:
    """Return aggregate expressions that count the rows at each risk level."""
    return {name: count_if(level == name).alias(name) for name in RISK_LEVELS}


def summarise_trends(signals: DataFrame) -> DataFrame:
    """Return each family's device count, plus the count, mean slope and risk level counts of its complete series."""
    is_complete = col("complete")
    return (
        append_family_placeholders(aggregate_series_endpoints(signals))
        .groupBy("family")
        .agg(
            F.count("device_id").alias("devices_seen"),
            count_if(is_complete).alias("devices"),
            avg(when(is_complete, col("slope"))).alias("mean_slope"),
            *risk_level_counts(when(is_complete, col("risk_level"))).values(),
        )
    )


def get_first_critical_devices(signals: DataFrame, count: int) -> DataFrame:
    """Return each family's first ``count`` critical-risk devices by id, with its total number of critical devices."""
    critical = compute_device_trends(signals).filter(col("risk_level") == "critique")
    projected = critical.select(
        "family", "device_id", "last_signal", "slope", "remaining"
    )
    return top_n_with_count(
        projected, "family", [col("device_id")], count, "critical_devices"
    )
