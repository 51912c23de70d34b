"""Fleet-wide data profiling reports on device readings."""

from pyspark.sql import DataFrame, SparkSession

from linepulse.operators import profiling
from linepulse.operators.incidents import find_incidents
from linepulse.sources.tables import read_fleet


def fleet_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, devices, superseded readings and trend-ready devices per family and vendor id prefix.

    Shows what the snapshot and trend jobs will exclude, and exposes ids shared by many devices.
    """
    return profiling.summarise_fleet(_read_fleet_columns(spark, data_dir, "device_id"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per health class and per root cause, with their share of the dataset.

    Labels are not normalised, so invalid classes and inconsistent spellings stay visible. Unlabelled readings have no
    output row but count towards the total.
    """
    return read_fleet(
        spark,
        data_dir,
        lambda readings, _: profiling.compute_label_distribution(readings),
    )


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each model feature's missing values and range, ranked by correlation with the health class.

    Returns one row per family and feature. Outliers are retained so that they show up in the range.
    """
    return profiling.rank_by_correlation(
        read_fleet(spark, data_dir, profiling.describe_features)
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's quantiles per health class, to validate alarm thresholds against fleet data.

    Returns seven percentiles per family, feature and class. Each estimate is an observed value with a rank error well
    below one percent.
    """
    feature_values = read_fleet(
        spark,
        data_dir,
        lambda readings, family: profiling.unpivot_features(
            readings, family, ["health_score"]
        ),
    )
    return profiling.estimate_class_quantiles(feature_values)


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting devices per day and city, with totals across each dimension.

    A sudden drop in one city suggests a collector failure or an outage. Estimates are typically within one percent.
    """
    return profiling.estimate_active_devices(
        _read_fleet_columns(spark, data_dir, "device_id", "measured_at", "city")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week drift for each model feature.

    Drift can reveal a stale model before labels do. Returns one row per family, feature and week, with
    the mean shift and the Kolmogorov-Smirnov distance.
    """
    return profiling.compute_weekly_drift(
        read_fleet(spark, data_dir, profiling.weekly_values)
    )


def unstable_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose measurements fluctuate more than those of most of the fleet.

    Several root causes appear as high variance rather than an abnormal level. Returns one row per device and feature
    whose standard deviation is above its family's upper quartile.
    """
    return profiling.find_unstable_devices(
        read_fleet(spark, data_dir, profiling.device_spreads)
    )


def city_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which most devices in a city were degraded at the same time.

    This suggests a network fault rather than device faults. Returns one row per sequence of consecutive six-hour
    windows, with the number of affected devices.
    """
    return find_incidents(
        _read_fleet_columns(
            spark, data_dir, "device_id", "measured_at", "city", "health_score"
        )
    )


def _read_fleet_columns(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return read_fleet(spark, data_dir, lambda readings, _: readings.select(*names))
