"""Detect periods of city-wide degradation, which indicate a network fault rather than device faults."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, row_number

from linepulse.functions.health import is_health_class
from linepulse.functions.times import HOUR, elapsed, floor_to_hours
from linepulse.operators.cleaning import has_device_and_time
from linepulse.toolkit.scratch import materialize
from linepulse.toolkit.small_tables import broadcast_if_small

WINDOW_HOURS = 6
MIN_AFFECTED_DEVICES = 3


def find_incidents(readings: DataFrame) -> DataFrame:
    """Return one row per run of consecutive unhealthy six-hour windows in a city.

    A window is unhealthy if a majority of its reporting devices, and at least three, are degraded or critical.
    """
    city_key = ["family", "city"]
    window_duration = WINDOW_HOURS * HOUR
    valid_df = readings.filter(
        has_device_and_time() & is_health_class() & col("city").isNotNull()
    )
    by_device_window = valid_df.groupBy(
        *city_key,
        floor_to_hours("measured_at", WINDOW_HOURS).alias("slot"),
        "device_id"
    )
    device_status = materialize(
        by_device_window.agg(F.max(col("health_score") > 0).alias("affected"))
    )

    affected_count = count_if("affected")
    is_unhealthy = (affected_count >= MIN_AFFECTED_DEVICES) & (
        2 * affected_count > count("*")
    )
    unhealthy_df = (
        device_status.groupBy(*city_key, "slot")
        .agg(is_unhealthy.alias("is_bad"))
        .filter("is_bad")
    )
    # Window partitions stay small: each city has at most four rows per day, regardless of its device count.
    city_window = Window.partitionBy(*city_key).orderBy("slot")
    runs = unhealthy_df.select(
        *city_key,
        "slot",
        (col("slot") - row_number().over(city_window) * lit(window_duration)).alias(
            "run"
        )
    )

    affected_df = device_status.filter("affected").join(
        broadcast_if_small(runs), [*city_key, "slot"]
    )
    device_spans = affected_df.groupBy(*city_key, "run", "device_id").agg(
        F.min("slot").alias("first"), F.max("slot").alias("last")
    )
    started_at = F.min("first")
    ended_at = F.max("last") + window_duration
    incidents = device_spans.groupBy(*city_key, "run").agg(
        started_at.alias("started_at"),
        ended_at.alias("ended_at"),
        elapsed(started_at, ended_at, window_duration).cast("int").alias("windows"),
        count("*").alias("affected_devices"),
    )
    return incidents.drop("run")
