"""Clean and deduplicate raw data into one row per reading or per device."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, lower, struct, trim

from linepulse.families import FAMILY_NAMES, Family
from linepulse.functions.health import is_health_class
from linepulse.functions.numbers import all_finite, to_column, finite_or_null
from linepulse.functions.times import week_start
from linepulse.toolkit.frames import keep_last
from linepulse.toolkit.small_tables import add_placeholder_rows

DEVICE_KEY = ["family", "device_id"]
TIME_ORDER = ("measured_at", "reading_id")
MISSING_DEVICE = "nan"
UNKNOWN = "UNKNOWN"


def reading_order() -> Column:
    """Return the sort key for a device's readings: timestamp (nulls last), then ``reading_id``."""
    return struct(col("measured_at").isNull(), "measured_at", "reading_id")


def has_device_and_time() -> Column:
    """Check whether a row has both a device ID and a timestamp."""
    return col("device_id").isNotNull() & col("measured_at").isNotNull()


def device_id_or_placeholder() -> Column:
    """Return ``device_id`` with nulls replaced by a single shared placeholder."""
    return coalesce("device_id", lit(MISSING_DEVICE)).alias("device_id")


def label_or_unknown(name: str) -> Column:
    """Return a label column with nulls replaced by ``UNKNOWN``."""
    return coalesce(name, lit(UNKNOWN)).alias(name)


def normalize_label(label: Column | str) -> Column:
    """Trim and lowercase a free-text label."""
    return lower(trim(to_column(label)))


def finite_features(family: Family) -> list[Column]:
    """Return the family's feature columns as doubles, with NaN and infinite values replaced by null."""
    return [finite_or_null(name).alias(name) for name in family.features]


def append_family_placeholders(df: DataFrame) -> DataFrame:
    """Append a placeholder row per family so that families with no data still appear in aggregates."""
    return add_placeholder_rows(df, ["family"], zip(FAMILY_NAMES))


def get_latest_readings(
    readings: DataFrame, columns: Sequence[Column | str], **aggregates: Column
) -> DataFrame:
    """Return ``device_id`` and ``columns`` of each device's latest reading, plus aggregates over all its readings."""
    projected = readings.select(
        device_id_or_placeholder(), "measured_at", "reading_id", *columns
    )
    return keep_last(projected, ["device_id"], reading_order(), **aggregates).drop(
        "measured_at", "reading_id"
    )


def fill_nulls_from(df: DataFrame, defaults: DataFrame) -> DataFrame:
    """Fill nulls from the same-named columns of ``defaults``, which must be a single-row aggregate."""
    filled_columns = {
        name: coalesce(name, f"_defaults.{name}") for name in defaults.columns
    }
    return (
        df.withColumn("_defaults", defaults.select(struct("*")).scalar())
        .withColumns(filled_columns)
        .drop("_defaults")
    )


def fill_with_means(
    df: DataFrame, population: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Impute nulls in ``columns`` with the mean of each column's finite values in ``population``."""
    return fill_nulls_from(
        df, population.agg(*(avg(finite_or_null(name)).alias(name) for name in columns))
    )


def build_device_snapshot(
    readings: DataFrame, family: Family, attributes: Sequence[str] | None = None
) -> DataFrame:
    """Return each device's latest features and attributes, imputing missing features with fleet-wide means."""
    attributes = (
        ("health_score", *family.metadata) if attributes is None else attributes
    )
    return fill_with_means(
        get_latest_readings(readings, [*finite_features(family), *attributes]),
        readings,
        family.features,
    )


def build_weekly_examples(readings: DataFrame, family: Family) -> DataFrame:
    """Return the features and label of the latest complete, labelled reading per device and week."""
    valid_readings = readings.filter(
        has_device_and_time() & is_health_class() & all_finite(family.features)
    )
    week = week_start("measured_at").alias("week_start")
    projected = valid_readings.select(
        "device_id", week, *TIME_ORDER, *finite_features(family), "health_score"
    )
    latest = keep_last(projected, ["device_id", "week_start"], struct(*TIME_ORDER))
    return latest.select("week_start", *family.features, "health_score")
