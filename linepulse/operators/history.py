"""Trend analysis over each device's full reading history, regardless of its length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from linepulse.families import Family
from linepulse.functions.line_rules import LASER_LIMIT_UA
from linepulse.functions.numbers import first_match, is_finite
from linepulse.functions.times import DAY, HOUR, elapsed
from linepulse.functions.trend import (
    BAND_DEVIATIONS,
    SERIES_LENGTH,
    endpoint_slope,
    family_threshold,
    is_urgent,
    readings_to_threshold,
)
from linepulse.operators.cleaning import DEVICE_KEY, TIME_ORDER, has_device_and_time
from linepulse.operators.trend import with_trend
from linepulse.toolkit.timeline import BoundedWindowColumns, Timeline, distinct_by_key

LOOKBACK_STEPS = SERIES_LENGTH - 1
MIN_STEPS_TO_ALERT = 2
TIME_ORIGIN = "2026-01-01"
ROUNDING_TOLERANCE_DB = 1e-9
CURRENT_RISK_SCHEMA = """
    last_at TIMESTAMP_NTZ, last_signal DOUBLE, slope DOUBLE, signal_std DOUBLE, remaining DOUBLE, risk_level STRING"""


def select_valid_signals(readings: DataFrame, signal_col: str) -> DataFrame:
    """Select readings with a device ID, a timestamp and a finite ``signal_col``, aliased as ``signal``."""
    valid_df = readings.filter(has_device_and_time() & is_finite(signal_col))
    return valid_df.select("device_id", *TIME_ORDER, col(signal_col).alias("signal"))


def usable_signals(readings: DataFrame, family: Family) -> DataFrame:
    """Apply :func:`select_valid_signals` to the family's signal column."""
    return select_valid_signals(readings, family.signal)


def with_mean_and_std(df: DataFrame, exprs: Sequence[str]) -> DataFrame:
    """Add ``signal_mean`` and ``signal_std`` (sample stddev) across SQL expressions; null if any input is null."""
    # Subtract the first value so that a stuck sensor has a standard deviation of exactly 0.
    offsets = [f"({expr} - {exprs[0]})" for expr in exprs[1:]]
    total = F.expr(" + ".join(offsets))
    sum_squares = F.expr(" + ".join(f"{offset} * {offset}" for offset in offsets))
    variance = (sum_squares - total * total / len(exprs)) / len(offsets)
    return df.withColumns(
        {
            "signal_mean": F.expr(exprs[0]) + total / len(exprs),
            "signal_std": sqrt(variance),
        }
    )


def build_rolling_series(signals: DataFrame, look_ahead: bool = False) -> DataFrame:
    """Return the result of :func:`build_rolling_timeline` as a DataFrame."""
    return build_rolling_timeline(signals, look_ahead).rows()


def build_rolling_timeline(signals: DataFrame, look_ahead: bool = False) -> Timeline:
    """Compute rolling statistics over each distinct reading and up to nine preceding ones (counted in ``steps``).

    Uses lag columns because Spark would re-aggregate a sliding window frame for every row.
    """
    lag_offsets = {f"back_{step}": step for step in range(LOOKBACK_STEPS, 0, -1)}

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {
            name: lag("signal", step).over(window) for name, step in lag_offsets.items()
        }
        columns["steps"] = least(row_number().over(window) - 1, lit(LOOKBACK_STEPS))
        return columns | (
            {"next_signal": lead("signal").over(window)} if look_ahead else {}
        )

    window_columns = BoundedWindowColumns(
        build_window_columns, before=LOOKBACK_STEPS, after=int(look_ahead)
    )
    timeline = Timeline.of(
        signals, DEVICE_KEY, TIME_ORDER, distinct=True, nearby=window_columns
    )
    signal_cols = [*lag_offsets, "signal"]
    return timeline.apply(
        lambda df: with_mean_and_std(df, signal_cols).withColumn(
            "series_start", coalesce(*signal_cols)
        )
    )


def compute_rolling_risk(signals: DataFrame) -> DataFrame:
    """Compute the trend and risk over a rolling window of ten readings, skipping incomplete windows."""
    full_windows = build_rolling_series(signals).filter(col("steps") == LOOKBACK_STEPS)
    trends = with_trend(full_windows, col("series_start"), col("signal"))
    reading_cols = ["family", "reading_id", "device_id", "measured_at"]
    return trends.select(
        *reading_cols, "slope", "signal_mean", "signal_std", "remaining", "risk_level"
    )


def lead_times(signals: DataFrame) -> DataFrame:
    """Return the first breach, first prior alert and lead time for each device that falls below its threshold."""
    signal = col("signal")
    steps = col("steps")
    sort_key = struct(*TIME_ORDER)
    slope = when(
        steps >= MIN_STEPS_TO_ALERT, endpoint_slope(col("series_start"), signal, steps)
    )
    first_events = (
        build_rolling_timeline(signals)
        .per_block(
            F.min(when(signal < family_threshold(), sort_key)).alias("breach"),
            F.min(
                when(
                    is_urgent(readings_to_threshold(signal, slope, family_threshold())),
                    sort_key,
                )
            ).alias("alert"),
        )
        .filter(coalesce("breach", "alert").isNotNull())
        .groupBy(*DEVICE_KEY)
        .agg(F.min("breach").alias("breach"), F.min("alert").alias("alert"))
    )
    alert_at = when(col("alert") < col("breach"), col("alert.measured_at"))
    return first_events.filter(col("breach").isNotNull()).select(
        *DEVICE_KEY,
        col("breach.measured_at").alias("breach_at"),
        alert_at.alias("alert_at"),
        elapsed(alert_at, "breach.measured_at", HOUR).alias("lead_hours"),
    )


def backtest(signals: DataFrame) -> DataFrame:
    """Compute the MAE of the slope and naive forecasts, and the prediction band coverage, per family and day."""
    signal = col("signal")
    actual = col("next_signal")
    cases = build_rolling_series(signals, look_ahead=True).filter(
        (col("steps") == LOOKBACK_STEPS) & actual.isNotNull()
    )
    forecast = signal + endpoint_slope(col("series_start"), signal)
    in_band = F.abs(actual - signal) <= BAND_DEVIATIONS * col("signal_std")
    return cases.groupBy(
        "family", col("measured_at").cast("date").alias("case_date")
    ).agg(
        F.count("*").alias("cases"),
        avg(F.abs(forecast - actual)).alias("forecast_mae"),
        avg(F.abs(signal - actual)).alias("naive_mae"),
        avg(in_band.cast("double")).alias("band_coverage"),
    )


def get_latest_series(signals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each device's latest distinct readings (up to ten) into a ``series`` array, oldest first."""
    latest_first_window = Window.partitionBy(*keys).orderBy(*map(desc, TIME_ORDER))
    latest_df = (
        signals.distinct()
        .withColumn("age", row_number().over(latest_first_window))
        .filter(col("age") <= SERIES_LENGTH)
    )
    return latest_df.groupBy(*keys).agg(
        sort_array(collect_list(struct(*TIME_ORDER, "signal"))).alias("series")
    )


def with_current_risk(series_df: DataFrame) -> DataFrame:
    """Add the :data:`CURRENT_RISK_SCHEMA` columns to :func:`get_latest_series` output; null for incomplete series."""
    first = get("series", 0)
    last = get("series", LOOKBACK_STEPS)
    stats_df = with_mean_and_std(
        series_df, [f"get(series, {step}).signal" for step in range(SERIES_LENGTH)]
    ).drop("signal_mean")
    return with_trend(stats_df, first["signal"], last["signal"]).withColumns(
        {
            "last_at": last["measured_at"],
            "last_signal": last["signal"],
            "risk_level": when(last.isNotNull(), col("risk_level")),
        }
    )


def timed_signals(readings: DataFrame, family: Family) -> DataFrame:
    """Select readings with a device ID, setting ``measured_at`` and ``signal`` to null unless both are valid."""
    is_valid = has_device_and_time() & is_finite(family.signal)
    return readings.filter(col("device_id").isNotNull()).select(
        "device_id",
        "reading_id",
        when(is_valid, col("measured_at")).alias("measured_at"),
        when(is_valid, col(family.signal)).alias("signal"),
    )


def forecast_threshold_crossings(signals: DataFrame) -> DataFrame:
    """Fit a least-squares line to each device's :func:`timed_signals` and forecast the days to its threshold.

    Unlike the endpoint slope, this uses every reading and the actual time between readings. ``r_squared`` reports
    the goodness of fit. Devices with fewer than two distinct timestamps get a null fit.
    """
    # Whole microseconds are exact in a double, and a recent origin preserves the precision of their means.
    seconds = (col("measured_at") - lit(TIME_ORIGIN).cast("timestamp_ntz")).cast(
        "decimal(18,6)"
    )
    deduplicated = Timeline.of(signals, DEVICE_KEY, ["reading_id"], distinct=True)
    timeline = deduplicated.apply(
        lambda df: df.withColumn("tick", (seconds * 1_000_000).cast("double"))
    )
    fits = _fit_least_squares(timeline)
    rate = col("rate")
    change = rate * col("since_middle")
    slope = rate * (DAY / DAY.resolution)
    fitted = col("level") + change
    return fits.select(
        *DEVICE_KEY,
        "readings",
        "last_at",
        slope.alias("slope_per_day"),
        "r_squared",
        fitted.alias("fitted_signal"),
        when(
            change < -ROUNDING_TOLERANCE_DB, (family_threshold() - fitted) / slope
        ).alias("days_to_threshold"),
    )


def _fit_least_squares(timeline: Timeline) -> DataFrame:
    """Regress ``signal`` (y) on ``tick`` (x) for each device by pooling per-block means and moments."""
    signal = col("signal")
    tick = col("tick")
    count = col("readings")

    def clamped_mean(value: Column) -> Column:
        # Clamp to the value range so that the block means of a stuck clock or sensor are exactly equal.
        return least(greatest(avg(value), F.min(value)), F.max(value))

    def mean_offset(axis: str) -> Column:
        return try_divide(F.sum(count * col(f"{axis}_offset")), F.sum(count))

    def pooled_moment(left: str, right: str) -> Column:
        weighted = count * col(f"{left}_offset")
        return F.sum(left + right) + (
            F.sum(weighted * col(f"{right}_offset"))
            - F.sum(weighted) * mean_offset(right)
        )

    block_stats = timeline.per_block(
        F.count(signal).alias("readings"),
        F.max("measured_at").alias("last_at"),
        F.max(tick).alias("last_tick"),
        clamped_mean(tick).alias("x"),
        clamped_mean(signal).alias("y"),
        regr_sxx(signal, tick).alias("xx"),
        regr_sxy(signal, tick).alias("xy"),
        regr_syy(signal, tick).alias("yy"),
    )
    offsets = {
        f"{axis}_offset": col(axis) - F.min(axis).over(Window.partitionBy(*DEVICE_KEY))
        for axis in "xy"
    }
    xx = pooled_moment("x", "x")
    xy = pooled_moment("x", "y")
    yy = pooled_moment("y", "y")
    by_device = block_stats.withColumns(offsets).groupBy(*DEVICE_KEY)
    return by_device.agg(
        zeroifnull(F.sum(count)).alias("readings"),
        F.max("last_at").alias("last_at"),
        try_divide(xy, xx).alias("rate"),
        try_divide(xy**2, xx * yy).alias("r_squared"),
        (F.min("y") + mean_offset("y")).alias("level"),
        (F.max("last_tick") - F.min("x") - mean_offset("x")).alias("since_middle"),
    )


def forecast_laser_wear(readings: DataFrame) -> DataFrame:
    """Compute each fibre device's laser bias current slope and forecast the days until it exceeds the limit."""
    reading = struct(*TIME_ORDER, "signal")
    endpoints = (
        distinct_by_key(
            select_valid_signals(readings, "bias_current_ua"),
            ["device_id"],
            "reading_id",
        )
        .groupBy("device_id")
        .agg(
            F.count("*").alias("readings"),
            F.min(reading).alias("first"),
            F.max(reading).alias("last"),
        )
        .filter(col("first.measured_at") < col("last.measured_at"))
    )
    bias = col("last.signal")
    slope = (bias - col("first.signal")) / elapsed(
        "first.measured_at", "last.measured_at", DAY
    )
    return endpoints.select(
        "device_id",
        "readings",
        bias.alias("last_bias"),
        slope.alias("slope_per_day"),
        when(slope > 0, (LASER_LIMIT_UA - bias) / slope).alias("days_to_limit"),
        first_match(
            [(bias > LASER_LIMIT_UA, "over_limit"), (slope > 0, "rising")], "steady"
        ).alias("status"),
    )
