"""Predict gateway reboots within twelve hours from error counters and optical power."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    try_divide,
    when,
)

from linepulse.families import SEED
from linepulse.functions.numbers import finite_or_null
from linepulse.functions.times import HOUR, elapsed
from linepulse.models import fitting
from linepulse.operators.gateways import (
    shows_reboot,
    uptime_timeline,
    with_reboot_outcome,
)
from linepulse.toolkit.timeline import BoundedWindowColumns

LOOK_BACK = 8
FEATURES = (
    "received_rate",
    "sent_rate",
    "received_surge",
    "sent_surge",
    "rx_power_dbm",
    "rx_fall",
    "uptime_s",
)
# Lower than any real value, so a tree can split off samples with missing measurements.
MISSING_VALUE_SENTINEL = -1000.0
FOREST_PARAMS = {"numTrees": 30, "maxDepth": 6, "minInstancesPerNode": 5}
# A missed reboot costs more than a false alarm.
REBOOT_WEIGHT = 3.0


def _feature_expressions(window: WindowSpec) -> dict[str, Column]:
    """Build the reboot flag, optical power drop, recent hourly error rates and their ratios to the rates since boot."""
    uptime = col("uptime_s")
    rx_power = col("rx_power_dbm")
    interval = uptime - lag(uptime).over(window)
    columns = shows_reboot(window) | {
        "rx_fall": F.max(rx_power).over(window.rowsBetween(-LOOK_BACK, 0)) - rx_power
    }
    for direction in ("received", "sent"):
        errors = col(f"errors_{direction}").cast("double")
        rate_since_boot = try_divide(errors, uptime)
        recent_rate = coalesce(
            when(interval > 0, (errors - lag(errors).over(window)) / interval),
            rate_since_boot,
        )
        columns[f"{direction}_rate"] = recent_rate * HOUR.total_seconds()
        columns[f"{direction}_surge"] = try_divide(recent_rate, rate_since_boot)
    return columns


def build_reboot_examples(counters: DataFrame) -> DataFrame:
    """Return samples with a known ``will_reboot`` label. Features use only the current and earlier samples."""
    measurements = [
        "errors_received",
        "errors_sent",
        finite_or_null("rx_power_dbm").alias("rx_power_dbm"),
    ]
    samples = with_reboot_outcome(
        uptime_timeline(
            counters,
            BoundedWindowColumns(_feature_expressions, before=LOOK_BACK),
            *measurements,
        )
    )
    labelled = samples.withColumnRenamed("reboot_within_12h", "will_reboot").filter(
        col("will_reboot").isNotNull()
    )
    features = (
        coalesce(finite_or_null(name), lit(MISSING_VALUE_SENTINEL)).alias(name)
        for name in FEATURES
    )
    return labelled.select(
        "sample_id",
        "device_id",
        "measured_at",
        "next_reboot_at",
        "will_reboot",
        *features,
    )


def fit_reboot_model(train: DataFrame) -> PipelineModel:
    """Fit a random forest for ``will_reboot``."""
    weighted = train.withColumn(
        "weight", when(col("will_reboot"), REBOOT_WEIGHT).otherwise(1.0)
    )
    forest = RandomForestClassifier(
        weightCol="weight", seed=SEED, predictionCol="", **FOREST_PARAMS
    )
    return fitting.fit(
        forest, fitting.with_class_label(weighted, col("will_reboot"), 2), FEATURES
    )


def with_reboot_predictions(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the reboot ``probability`` and the ``predicted`` flag."""
    scored = model.transform(examples).select(
        *examples.columns, fitting.class_probabilities()[1].alias("probability")
    )
    return scored.withColumn("predicted", col("probability") >= 0.5)


def evaluate_reboot_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with sample-level recall and precision, and the mean hours from first warning to reboot."""
    is_true_positive = col("predicted") & col("will_reboot")
    per_reboot = predictions.groupBy("device_id", "next_reboot_at").agg(
        count_if(is_true_positive).alias("hits"),
        count_if("predicted").alias("warnings"),
        count_if("will_reboot").alias("due"),
        F.max(
            when(is_true_positive, elapsed("measured_at", "next_reboot_at", HOUR))
        ).alias("lead"),
    )
    return per_reboot.agg(
        try_divide(F.sum("hits"), F.sum("due")).alias("recall"),
        try_divide(F.sum("hits"), F.sum("warnings")).alias("precision"),
        avg("lead").alias("mean_lead_hours"),
    )
