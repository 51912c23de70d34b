"""Derive the predicted health class and operational decisions from the three class probabilities."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, col, greatest, when

from linepulse.families import HEALTH_CLASSES
from linepulse.functions.numbers import to_column, map_lookup

PROBABILITY_COLUMNS = tuple(f"p_{name}" for name in HEALTH_CLASSES)
DECIMALS = 3

# Decision policy thresholds.
LOW_RISK_BELOW, MEDIUM_RISK_BELOW = 0.3, 0.6
FIRST_PRIORITY_ABOVE = 0.8
SECOND_PRIORITY_ABOVE = 0.5
DISPATCH_THRESHOLD = 0.7
TICKET_THRESHOLD = 0.8


def is_health_class(label: Column | str = "health_score") -> Column:
    """Check whether a label is a valid health class (0, 1 or 2)."""
    return to_column(label).isin(*range(len(HEALTH_CLASSES)))


def class_name(label: Column | str, default: str | None = None) -> Column:
    """Map a class index to ``optimal``, ``degraded`` or ``critical``."""
    return map_lookup(label, dict(enumerate(HEALTH_CLASSES)), default)


def top_probability() -> Column:
    """Return the highest class probability."""
    return greatest(*PROBABILITY_COLUMNS)


def most_probable_class() -> Column:
    """Return the index of the most probable class, breaking ties in favour of the healthier class."""
    max_prob = top_probability()
    return (
        when(col("p_optimal") == max_prob, 0)
        .when(col("p_degraded") == max_prob, 1)
        .otherwise(2)
    )


def confidence() -> Column:
    """Return the highest class probability, rounded for output."""
    return bround(top_probability(), DECIMALS)


def health() -> Column:
    """Compute expected health from 0 to 1, weighting the degraded class at 0.5."""
    return bround(col("p_optimal") + col("p_degraded") / 2, DECIMALS)


def risk_level(risk: Column) -> Column:
    """Bucket a risk score into ``low``, ``medium`` or ``high``."""
    return (
        when(risk < LOW_RISK_BELOW, "low")
        .when(risk < MEDIUM_RISK_BELOW, "medium")
        .otherwise("high")
    )


def priority_level(risk: Column) -> Column:
    """Map a risk score to a priority from 1 (highest) to 3."""
    return (
        when(risk > FIRST_PRIORITY_ABOVE, 1)
        .when(risk > SECOND_PRIORITY_ABOVE, 2)
        .otherwise(3)
    )


def needs_technician() -> Column:
    """Check whether ``p_critical`` exceeds the technician dispatch threshold."""
    return col("p_critical") > DISPATCH_THRESHOLD


def recommended_action() -> Column:
    """Return the recommended operational action for the device."""
    needs_monitoring = col("p_degraded") > DISPATCH_THRESHOLD
    return (
        when(needs_technician(), "dispatch_technician")
        .when(needs_monitoring, "monitor")
        .otherwise("no_action")
    )


def auto_ticket() -> Column:
    """Check whether both ``p_critical`` and the confidence exceed the automatic ticketing threshold."""
    return (col("p_critical") > TICKET_THRESHOLD) & (confidence() > TICKET_THRESHOLD)
