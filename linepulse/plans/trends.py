"""Jobs and reports for per-device signal trends and forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, bround, col, count, count_if

from linepulse.families import COPPER, FIBRE, Family
from linepulse.functions.trend import is_urgent
from linepulse.operators import history, trend
from linepulse.operators.scoring import is_unhealthy, get_latest_scores
from linepulse.sources.formats import (
    observe_metrics,
    read_csv,
    write_csv,
    write_parquet,
    write_records,
)
from linepulse.sources.tables import read_fleet, read_table
from linepulse.sources.workspace import Workspace, collect_summary


def fibre_trend_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one wide row per fibre device with its readings, slope, band and risk to ``fibre/trend_features``.

    Only devices with exactly ten readings are included. The slope of the received power between the first and tenth
    readings is extrapolated to estimate the number of readings until the -28 dBm threshold.
    """
    workspace = Workspace.at(spark, output_dir)
    write_trend_features(workspace, data_dir, FIBRE)
    return read_trend_features(workspace, FIBRE)


def copper_trend_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one wide row per copper line with its readings, slope, band and risk to ``copper/trend_features``.

    Only lines with exactly ten readings are included. The slope of the noise margin between the first and tenth
    readings is extrapolated to estimate the number of readings until the 6 dB threshold.
    """
    workspace = Workspace.at(spark, output_dir)
    write_trend_features(workspace, data_dir, COPPER)
    return read_trend_features(workspace, COPPER)


def fibre_trend_diagnostics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rebuild: bool = True,
) -> DataFrame:
    """Write each fibre device's tendency, outlook, risk and advice to ``fibre/trend_records``.

    If ``rebuild`` is false, uses the trend feature table already saved in ``output_dir``.
    """
    return _run_diagnostics(Workspace.at(spark, output_dir), data_dir, FIBRE, rebuild)


def copper_trend_diagnostics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rebuild: bool = True,
) -> DataFrame:
    """Write each copper line's tendency, outlook, risk and advice to ``copper/trend_records``.

    If ``rebuild`` is false, uses the trend feature table already saved in ``output_dir``.
    """
    return _run_diagnostics(Workspace.at(spark, output_dir), data_dir, COPPER, rebuild)


def write_trend_features(workspace: Workspace, data_dir: str, family: Family) -> None:
    """Overwrite the family's trend feature table as CSV and report how many devices have a complete series."""
    required = [
        "reading_id",
        "device_id",
        "measured_at",
        family.signal,
        "health_score",
        "root_cause",
        *family.metadata,
    ]
    readings_df = read_table(workspace.spark, data_dir, family.table, require=required)
    series_df, observation = observe_metrics(
        trend.pivot_series(readings_df, family),
        devices_read=count("*"),
        devices_kept=count_if("complete"),
    )
    wide_df = trend.compute_wide_trends(series_df, family).withColumn(
        "readings_to_threshold", bround("readings_to_threshold", 2)
    )
    write_csv(wide_df, workspace.path(family.name, "trend_features"))
    workspace.report(f"{family.name}_trend_features", **observation.get)


def read_trend_features(workspace: Workspace, family: Family) -> DataFrame:
    """Read the family's trend feature table, restoring ``readings_to_threshold`` to full precision."""
    features_df = read_csv(
        workspace.spark,
        workspace.path(family.name, "trend_features"),
        trend.wide_schema(family),
    )
    return trend.with_exact_readings_to_threshold(features_df, family)


def write_trend_records(
    workspace: Workspace, diagnostics_df: DataFrame, family: Family
) -> int:
    """Overwrite the family's nested trend records, report device counts per risk level and return the total."""
    observed_df, observation = observe_metrics(
        diagnostics_df, devices=count("*"), **trend.risk_level_counts(col("risk_level"))
    )
    write_records(
        trend.trend_records(observed_df, family),
        workspace.path(family.name, "trend_records"),
    )
    workspace.report(f"{family.name}_trend_diagnostics", **observation.get)
    return observation.get["devices"]


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family's total and included device counts, mean slope and device count per risk level.

    Only devices with exactly ten readings have a trend, so the difference between the total and included counts is
    the number of unmonitored devices.
    """
    return trend.summarise_trends(read_fleet(spark, data_dir, trend.signal_readings))


def critical_shortlist(
    spark: SparkSession, data_dir: str, *, length: int = 5
) -> DataFrame:
    """Return each family's first ``length`` devices at critical trend risk, for the run report.

    Devices are selected in ID order. Each row also includes the family's total number of critical devices.
    """
    return trend.get_first_critical_devices(
        read_fleet(spark, data_dir, trend.signal_readings), length
    )


def hidden_risk_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices that the health model classifies as optimal but are within seven readings of their threshold.

    The model uses only the latest reading, so it misses devices that are still healthy but degrading quickly.
    """
    trends_df = trend.compute_device_trends(
        read_fleet(spark, data_dir, trend.signal_readings), ["city"]
    )
    optimal_df = get_latest_scores(read_table(spark, data_dir, "model_scores")).filter(
        ~is_unhealthy()
    )
    at_risk_df = trends_df.filter(is_urgent(col("remaining"))).join(
        optimal_df, ["family", "device_id"]
    )
    return at_risk_df.select(
        "family", "device_id", "city", "score_id", "p_optimal", "slope", "remaining"
    )


def rolling_trend_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend risk over a rolling window of ten readings, which also covers devices with long histories.

    Returns one row per distinct reading with at least nine earlier usable readings, regardless of their age.
    """
    return history.compute_rolling_risk(
        read_fleet(spark, data_dir, history.usable_signals)
    )


def alert_lead_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute how long before each device's actual threshold breach the trend alert would have fired.

    Returns one row per device that fell below its threshold, with a null ``alert_at`` if no alert preceded the breach.
    The lead time is how long operations would have had to respond; its mean per family is reported.
    """
    workspace = Workspace.at(spark, output_dir)
    breaches_df = write_parquet(
        history.lead_times(read_fleet(spark, data_dir, history.usable_signals)),
        workspace.path("lead_times"),
    )
    summary_df = breaches_df.groupBy("family").agg(
        count("*").alias("breaches"),
        (count("alert_at") / count("*")).alias("share_warned"),
        avg("lead_hours").alias("mean_lead_hours"),
    )
    workspace.report("alert_lead_time", families=collect_summary(summary_df))
    return breaches_df


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the slope forecast and its confidence band against the next actual reading, per family and day.

    Also returns the error of a naive no-change baseline. The slope forecast is only useful where its error is lower.
    """
    return history.backtest(read_fleet(spark, data_dir, history.usable_signals))


def days_to_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the calendar days until each device reaches its threshold from a least-squares fit of its full history.

    Returns one row per device. Days are counted from the last usable reading. The value is negative if the fitted line
    has already crossed the threshold, and null if no line can be fitted or its slope is not negative.
    """
    return history.forecast_threshold_crossings(
        read_fleet(spark, data_dir, history.timed_signals)
    )


def laser_bias_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast when each fibre device's laser bias current will exceed its limit, so it can be replaced in time.

    Bias current increases as a laser ages. Returns one row per device with at least two distinct reading timestamps,
    including the slope per day between its first and last readings.
    """
    return history.forecast_laser_wear(read_table(spark, data_dir, FIBRE.table))


def _run_diagnostics(
    workspace: Workspace, data_dir: str, family: Family, rebuild: bool
) -> DataFrame:
    if rebuild:
        write_trend_features(workspace, data_dir, family)
    diagnostics_df = trend.diagnose_trends(
        read_trend_features(workspace, family), family
    )
    write_trend_records(workspace, diagnostics_df, family)
    diagnostic_columns = [
        "slope",
        "remaining",
        "risk_level",
        "tendency",
        "outlook",
        "risk_cause",
        "advice",
    ]
    return diagnostics_df.select(
        "device_id", *family.metadata, "root_cause", *diagnostic_columns
    )
