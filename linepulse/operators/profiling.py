"""Data profiling for readings: row counts, label and feature distributions, drift and unstable devices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    regr_syy,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    substring_index,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from linepulse.families import Family
from linepulse.functions.health import is_health_class
from linepulse.functions.numbers import finite_or_null, is_finite
from linepulse.functions.times import week_start
from linepulse.functions.trend import SERIES_LENGTH
from linepulse.operators.cleaning import (
    finite_features,
    has_device_and_time,
    device_id_or_placeholder,
    label_or_unknown,
    append_family_placeholders,
)
from linepulse.operators.gauges import ALL
from linepulse.toolkit.scratch import materialize
from linepulse.toolkit.timeline import (
    Timeline,
    distinct_by_key,
    aggregate_over_key,
    preceding,
)

FEATURE_KEYS = ("family", "feature")
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
QUANTILE_ACCURACY = 5_000
SKETCH_SIZE_LOG2 = 14
UNSTABLE_QUANTILE = 0.75
UNSTABLE_MARGIN = 1e-6


def unpivot_features(
    readings: DataFrame, family: Family, id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot readings into ``feature`` and ``value`` rows, keeping ``id_columns`` and dropping non-finite values."""
    return readings.unpivot(
        list(id_columns), list(family.features), "feature", "value"
    ).filter(is_finite("value"))


def summarise_fleet(readings: DataFrame) -> DataFrame:
    """Count rows, devices, superseded rows and complete series per family and id prefix, with family totals."""
    devices = readings.groupBy("family", device_id_or_placeholder()).agg(
        count("*").alias("rows"), count("device_id").alias("named")
    )
    with_prefix = append_family_placeholders(devices).withColumn(
        "id_prefix", substring_index("device_id", "_", 1)
    )
    counts = with_prefix.groupingSets(
        [["family", "id_prefix"], ["family"]], "family", "id_prefix"
    ).agg(
        (grouping("id_prefix") == 1).alias("is_total"),
        zeroifnull(F.sum("rows")).alias("row_count"),
        count("device_id").alias("devices"),
        count_if(col("named") == SERIES_LENGTH).alias("ten_row_devices"),
    )
    summary = counts.filter("is_total OR devices > 0").fillna(ALL, "id_prefix")
    removed_rows = (col("row_count") - col("devices")).alias("removed_rows")
    return summary.select(
        "family",
        "is_total",
        "id_prefix",
        "row_count",
        "devices",
        removed_rows,
        "ten_row_devices",
    )


def compute_label_distribution(readings: DataFrame) -> DataFrame:
    """Count readings per health class and per root cause, with percentages of all rows, including unlabelled ones."""
    pair_counts = readings.groupBy(
        col("health_score").cast("string"), "root_cause"
    ).count()
    labels = pair_counts.unpivot(
        "count", ["health_score", "root_cause"], "label_column", "label_value"
    )
    counts = (
        labels.dropna()
        .groupBy("label_column", "label_value")
        .agg(F.sum("count").alias("readings"))
    )
    return counts.withColumn(
        "share_percent", 100 * col("readings") / readings.agg(count("*")).scalar()
    )


def describe_features(readings: DataFrame, family: Family) -> DataFrame:
    """Compute each feature's counts, mean, range and Pearson correlation with the health class in one pass."""
    label = when(is_health_class(), col("health_score").cast("double"))

    def build_feature_stats(name: str) -> Column:
        value = finite_or_null(name)
        denominator = sqrt(regr_sxx(label, value) * regr_syy(label, value))
        return struct(
            lit(name).alias("feature"),
            count(value).alias("present"),
            count_if(value.isNull()).alias("missing"),
            avg(value).alias("mean_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            try_divide(regr_sxy(label, value), denominator).alias("correlation"),
        )

    return readings.agg(
        array(*map(build_feature_stats, family.features)).alias("features")
    ).select(inline("features"))


def rank_by_correlation(feature_stats: DataFrame) -> DataFrame:
    """Rank features by descending absolute correlation within each family, which has only a few features."""
    rank_window = Window.partitionBy("family").orderBy(
        F.abs("correlation").desc_nulls_last(), "feature"
    )
    return feature_stats.withColumn("strength_rank", row_number().over(rank_window))


def estimate_class_quantiles(feature_values: DataFrame) -> DataFrame:
    """Estimate :data:`PERCENTILES` for each feature and health class using mergeable quantile sketches."""
    estimates = percentile_approx(
        "value", [pct / 100 for pct in PERCENTILES], QUANTILE_ACCURACY
    )
    groups = feature_values.filter(is_health_class()).groupBy(
        *FEATURE_KEYS, "health_score"
    )
    summaries = groups.agg(
        count("*").alias("n"),
        lit(list(PERCENTILES)).alias("pct"),
        estimates.alias("estimate"),
    )
    exploded = summaries.select(
        *FEATURE_KEYS, "health_score", "n", inline(arrays_zip("pct", "estimate"))
    )
    return exploded.select(*FEATURE_KEYS, "health_score", "pct", "n", "estimate")


def estimate_active_devices(readings: DataFrame) -> DataFrame:
    """Estimate distinct devices per day and city, merging HyperLogLog sketches for rollups to avoid a rescan."""
    valid = readings.filter(has_device_and_time())
    # Hash the id first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("device_id"), SKETCH_SIZE_LOG2).alias("sketch")
    daily = valid.groupBy(
        "family", col("measured_at").cast("date").alias("day"), label_or_unknown("city")
    ).agg(sketch)
    grouping_sets = [
        ["family", *dimensions]
        for dimensions in (["day", "city"], ["day"], ["city"], [])
    ]
    merged = daily.groupingSets(grouping_sets, "family", "day", "city").agg(
        get(lit(["day_city", "day", "city", "total"]), grouping_id().cast("int")).alias(
            "breakdown"
        ),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("devices"),
    )
    report_day = col("day").cast("string").alias("report_day")
    return merged.select("family", "breakdown", report_day, "city", "devices").fillna(
        ALL
    )


def weekly_values(readings: DataFrame, family: Family) -> DataFrame:
    """Deduplicate timestamped readings and apply :func:`unpivot_features`, tagging each row with its ``week_start``."""
    timestamped = readings.filter(col("measured_at").isNotNull())
    weekly = timestamped.select(
        "reading_id", week_start("measured_at").alias("week_start"), *family.features
    )
    return unpivot_features(weekly.distinct(), family, ["week_start"])


def compute_weekly_drift(feature_values: DataFrame) -> DataFrame:
    """Compute each feature's week-over-week mean shift and exact Kolmogorov-Smirnov distance.

    Rows are pre-aggregated into value counts, so both cumulative distributions are running sums over distinct values.
    """
    keys = [*FEATURE_KEYS, "week_start"]
    value_counts = feature_values.groupBy(*keys, "value").count()
    current_and_previous = expr(
        "stack(2, week_start, count, 0L, date_add(week_start, 7), 0L, count) AS (week_start, now, before)"
    )
    stacked = value_counts.select(*FEATURE_KEYS, "value", current_and_previous)
    histogram = materialize(
        stacked.groupBy(*keys, "value").agg(
            F.sum("now").alias("now"), F.sum("before").alias("before")
        )
    )
    cumulative = Timeline.of(histogram, keys, ["value"]).accumulate(
        below=preceding("sum", "now"),
        below_before=preceding("sum", "before"),
        n=aggregate_over_key("sum", "now"),
        n_before=aggregate_over_key("sum", "before"),
    )
    comparable = cumulative.rows().filter("n > 0 AND n_before > 0")
    return comparable.groupBy(*keys, "n", "n_before").agg(
        expr("sum(value * now) / n - sum(value * before) / n_before AS mean_shift"),
        expr(
            "max(abs((below + now) / n - (below_before + before) / n_before)) AS ks_distance"
        ),
    )


def device_spreads(readings: DataFrame, family: Family) -> DataFrame:
    """Compute the count and standard deviation for each device and feature with at least two distinct finite readings."""

    def build_spread_stats(name: str) -> Column:
        stats = {
            "feature": lit(name),
            "readings": count(name),
            "deviation": stddev_samp(name),
        }
        return struct(*(value.alias(key) for key, value in stats.items()))

    device_readings = readings.filter(col("device_id").isNotNull()).select(
        "device_id", "reading_id", *finite_features(family)
    )
    by_device = distinct_by_key(device_readings, ["device_id"], "reading_id").groupBy(
        "device_id"
    )
    spreads = by_device.agg(
        array(*map(build_spread_stats, family.features)).alias("features")
    )
    return spreads.select("device_id", inline("features")).filter("readings > 1")


def exact_quantile(
    df: DataFrame, keys: Sequence[str], column: str, tiebreaker: str, fraction: float
) -> DataFrame:
    """Compute a column's linearly interpolated ``quantile`` per group without collecting any group into one task."""
    one = lit(1)
    timeline = Timeline.of(
        df.select(*keys, column, tiebreaker), keys, [column, tiebreaker]
    )
    ranked = timeline.accumulate(
        place=preceding("sum", one), size=aggregate_over_key("sum", one)
    ).rows()
    position = fraction * (col("size") - 1)
    bounds = ranked.filter(col("place").between(floor(position), ceil(position)))
    weight = F.max(position - floor(position))
    return bounds.groupBy(*keys).agg(
        (F.min(column) + weight * (F.max(column) - F.min(column))).alias("quantile")
    )


def find_unstable_devices(spreads: DataFrame) -> DataFrame:
    """Return :func:`device_spreads` rows whose deviation exceeds the 75th percentile for their family and feature."""
    spreads = materialize(spreads)
    thresholds = exact_quantile(
        spreads, FEATURE_KEYS, "deviation", "device_id", UNSTABLE_QUANTILE
    )
    # Safe to broadcast: one threshold per feature, nine rows at most.
    joined = spreads.join(broadcast(thresholds), list(FEATURE_KEYS))
    unstable = joined.filter(col("deviation") - col("quantile") > UNSTABLE_MARGIN)
    return unstable.select(*spreads.columns, col("quantile").alias("fleet_p75"))
