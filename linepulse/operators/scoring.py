"""Build decision records from logged or newly predicted class probabilities."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    collect_list,
    count,
    expr,
    inline,
    size,
    sort_array,
    struct,
)

from linepulse.families import HEALTH_CLASSES
from linepulse.functions import health
from linepulse.functions.health import PROBABILITY_COLUMNS
from linepulse.toolkit.frames import keep_last

DECISION_COLUMNS = (
    "predicted_class",
    *PROBABILITY_COLUMNS,
    "confidence",
    "health",
    "risk_score",
    "risk_level",
    "priority_level",
    "recommended_action",
    "auto_ticket",
)

DECISION_SECTIONS_SCHEMA = """
    prediction STRUCT<
        predicted_class: STRING,
        class_probabilities: STRUCT<optimal: DOUBLE, degraded: DOUBLE, critical: DOUBLE>,
        confidence: DOUBLE>,
    health_metrics STRUCT<health_score: DOUBLE, risk_score: DOUBLE, risk_level: STRING>,
    decision_support STRUCT<recommended_action: STRING, priority_level: INT, auto_ticket: BOOLEAN>"""


def score_order() -> Column:
    """Return the sort key for a device's scores."""
    return struct("scored_at", "score_id")


def flatten_scores(scores: DataFrame) -> DataFrame:
    """Flatten logged class probabilities into the columns ``p_optimal``, ``p_degraded`` and ``p_critical``."""
    columns = {
        column: col("class_probabilities")[name]
        for column, name in zip(PROBABILITY_COLUMNS, HEALTH_CLASSES, strict=True)
    }
    return scores.withColumns(columns).drop("class_probabilities")


def has_valid_probabilities() -> Column:
    """Check whether all three probabilities are in [0, 1]."""
    return reduce(and_, (col(name).between(0, 1) for name in PROBABILITY_COLUMNS))


def get_valid_scores(scores: DataFrame) -> DataFrame:
    """Apply :func:`flatten_scores` and drop scores with a missing or out-of-range probability."""
    return flatten_scores(scores).filter(has_valid_probabilities())


def with_predicted_class(scores: DataFrame) -> DataFrame:
    """Add the name of the most probable class."""
    return scores.withColumn(
        "predicted_class", health.class_name(health.most_probable_class())
    )


def get_latest_scores(
    scores: DataFrame,
    attributes: Sequence[str] = (),
    keys: Sequence[str] = ("family", "device_id"),
) -> DataFrame:
    """Return each device's latest valid score, with its ``predicted_class`` and the given attributes."""
    projected = get_valid_scores(scores).select(
        *keys, "scored_at", "score_id", *PROBABILITY_COLUMNS, *attributes
    )
    return with_predicted_class(keep_last(projected, keys, score_order()))


def is_unhealthy() -> Column:
    """Check whether the predicted class is degraded or critical."""
    return col("predicted_class") != HEALTH_CLASSES[0]


def with_decisions(scores: DataFrame) -> DataFrame:
    """Add all of :data:`DECISION_COLUMNS` to rows that have the three probabilities."""
    risk = col("risk_score")
    return (
        with_predicted_class(scores)
        .withColumns({"confidence": health.confidence(), "health": health.health()})
        .withColumn("risk_score", bround(1 - col("health"), health.DECIMALS))
        .withColumns(
            {
                "risk_level": health.risk_level(risk),
                "priority_level": health.priority_level(risk),
                "recommended_action": health.recommended_action(),
                "auto_ticket": health.auto_ticket(),
            }
        )
    )


def decision_sections() -> list[Column]:
    """Build the three struct columns of a published decision record; see :data:`DECISION_SECTIONS_SCHEMA`."""
    probabilities = (
        bround(f"p_{name}", health.DECIMALS).alias(name) for name in HEALTH_CLASSES
    )
    return [
        struct(
            "predicted_class",
            struct(*probabilities).alias("class_probabilities"),
            "confidence",
        ).alias("prediction"),
        struct(col("health").alias("health_score"), "risk_score", "risk_level").alias(
            "health_metrics"
        ),
        struct("recommended_action", "priority_level", "auto_ticket").alias(
            "decision_support"
        ),
    ]


def compare_versions(scores: DataFrame) -> DataFrame:
    """Compare predicted classes per family and pair of model versions, over the devices scored by both.

    Devices are pre-aggregated by their pattern of predictions across versions, so the self-join pairs versions per
    distinct pattern, not per device. A pattern has one entry per version, however often a device was scored.
    """
    latest = get_latest_scores(scores, keys=("family", "device_id", "model_version"))
    entry = struct(
        struct("model_version", health.most_probable_class().alias("label")).alias(
            "verdict"
        ),
        "p_critical",
    )
    devices = latest.groupBy("family", "device_id").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    patterns = (
        devices.filter(size("entries") > 1)
        .select("family", col("entries.verdict").alias("pattern"), inline("entries"))
        .groupBy("family", "pattern", "verdict.model_version", "verdict.label")
        .agg(count("*").alias("devices"), F.sum("p_critical").alias("critical_sum"))
    )
    pairs = (
        patterns.alias("a")
        .join(patterns.alias("b"), ["family", "pattern"])
        .filter("a.model_version < b.model_version")
    )
    versions = (
        col("a.model_version").alias("version_a"),
        col("b.model_version").alias("version_b"),
    )
    return pairs.groupBy("family", *versions).agg(
        expr("sum(a.devices) AS devices"),
        expr("sum(if(b.label > a.label, a.devices, 0)) AS escalated"),
        expr("sum(if(b.label < a.label, a.devices, 0)) AS relaxed"),
        expr("sum(if(b.label = a.label, a.devices, 0)) / sum(a.devices) AS agreement"),
        expr(
            "sum(b.critical_sum - a.critical_sum) / sum(a.devices) AS mean_critical_shift"
        ),
    )
