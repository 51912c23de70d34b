"""Trend metrics derived from a signal's slope: time to threshold, risk level, trend label and outlook."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from linepulse.families import FAMILIES
from linepulse.functions.numbers import first_match, map_lookup

SERIES_LENGTH = 10
BAND_DEVIATIONS = 1.96
RISK_LEVELS = ("critique", "eleve", "modere", "faible", "stable")
URGENT_LEVELS = RISK_LEVELS[:2]

# Upper bounds on remaining readings, equivalent to 0, 2, 7 and 30 inclusive once output is rounded to two decimals.
CROSSED_UPPER_BOUND = 0.005
RISK_LEVEL_UPPER_BOUNDS = {"critique": 2.005, "eleve": 7.005, "modere": 30.005}

# Minimum slope per reading for each trend label. Steeper declines get STEEPEST_DECLINE_LABEL.
TREND_LOWER_BOUNDS = {
    "amélioration rapide": 0.5,
    "amélioration légère": 0.1,
    "stable": -0.1,
    "dégradation légère": -0.5,
    "dégradation modérée": -1.0,
}
STEEPEST_DECLINE_LABEL = "dégradation rapide"


def family_threshold() -> Column:
    """Look up the signal threshold for the row's ``family``."""
    return map_lookup("family", {family.name: family.threshold for family in FAMILIES})


def endpoint_slope(
    first: Column, last: Column, steps: Column | int = SERIES_LENGTH - 1
) -> Column:
    """Compute the mean change per reading between the first and last values of a series."""
    return (last - first) / steps


def readings_to_threshold(
    signal: Column, slope: Column, threshold: Column | float
) -> Column:
    """Estimate the number of readings until the threshold: negative if already crossed, null if not declining."""
    return when(slope < 0, (threshold - signal) / slope)


def trend_risk_level(slope: Column, remaining: Column) -> Column:
    """Classify a trend into :data:`RISK_LEVELS`. A null slope maps to ``faible`` (monitor without alerting)."""
    risk_cases = (
        (remaining < upper_bound, level)
        for level, upper_bound in RISK_LEVEL_UPPER_BOUNDS.items()
    )
    return first_match([(slope >= 0, "stable"), *risk_cases], "faible")


def is_urgent(remaining: Column) -> Column:
    """Check whether a declining signal has crossed the threshold or will reach it within seven readings."""
    return remaining < RISK_LEVEL_UPPER_BOUNDS["eleve"]


def tendency(slope: Column) -> Column:
    """Map a slope to its trend label."""
    return first_match(
        ((slope >= bound, label) for label, bound in TREND_LOWER_BOUNDS.items()),
        STEEPEST_DECLINE_LABEL,
    )


def outlook(slope: Column, remaining: Column) -> Column:
    """Return the threshold crossing status: ``expected``, ``crossed``, ``undetermined`` or ``stable``."""
    cases = [
        (slope >= 0, "stable"),
        (slope.isNull(), "undetermined"),
        (remaining < CROSSED_UPPER_BOUND, "crossed"),
    ]
    return first_match(cases, "expected")
