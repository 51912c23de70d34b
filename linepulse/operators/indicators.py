"""Rank root causes using indicators based on a device's full history and its neighbours.

An indicator is a Spark SQL predicate on a row of :func:`build_history_profiles`. Each row has one struct per feature,
with the statistics ``last``, ``first``, ``lowest``, ``highest``, ``deviation`` and ``peak_drop`` (off-peak mean minus
evening peak mean) and the flags ``rising``, ``falling``, ``unstable`` and ``steady``. Each row also has a
``neighbours_unhealthy`` column.
"""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    hour,
    lit,
    max_by,
    min_by,
    stddev_samp,
    struct,
    when,
)

from linepulse.families import Family
from linepulse.functions.numbers import all_finite
from linepulse.operators.causes import with_top_causes
from linepulse.operators.cleaning import (
    TIME_ORDER,
    finite_features,
    has_device_and_time,
)
from linepulse.operators.line_checks import PEAK_HOURS
from linepulse.operators.profiling import (
    UNSTABLE_MARGIN,
    UNSTABLE_QUANTILE,
    exact_quantile,
)
from linepulse.toolkit.scratch import materialize
from linepulse.toolkit.small_tables import broadcast_if_small
from linepulse.toolkit.timeline import distinct_by_key

Rules = Mapping[str, Sequence[str]]

MIN_UNHEALTHY_NEIGHBOURS = 3

# Known causes and their indicators for each family. Tied causes are ranked in the order listed.
DEFAULT_RULES: dict[str, Rules] = {
    "fibre": {
        "environment": [
            "rx_power_dbm.last < -24 AND rx_power_dbm.unstable",
            "temperature_c.last NOT BETWEEN 10 AND 65",
            "bias_current_ua.last > 13000 AND bias_current_ua.unstable",
            "supply_voltage_v.unstable",
        ],
        "configuration": [
            "rx_power_dbm.last BETWEEN -20 AND -10",
            "bias_current_ua.last < 12000",
            "temperature_c.last < 60",
        ],
        "zone": ["rx_power_dbm.peak_drop > 1.999999", "neighbours_unhealthy"],
        "distance": [
            "rx_power_dbm.last < -24 AND rx_power_dbm.steady",
            "bias_current_ua.last > 12000",
            "temperature_c.last BETWEEN 55 AND 65",
        ],
        "throttling": [
            "rx_power_dbm.last BETWEEN -20 AND -10",
            "bias_current_ua.last < 11000",
            "temperature_c.last < 55",
            "supply_voltage_v.last BETWEEN 3.25 AND 3.35",
        ],
        "ageing": [
            "bias_current_ua.last > 13000 AND bias_current_ua.rising",
            "rx_power_dbm.falling",
            "temperature_c.lowest > 60",
            "supply_voltage_v.unstable",
        ],
        "power": [
            "supply_voltage_v.last NOT BETWEEN 3.1 AND 3.5",
            "bias_current_ua.unstable",
            "rx_power_dbm.unstable",
        ],
        "macrobend": [
            "rx_power_dbm.last < -24",
            "bias_current_ua.last > 12000",
            "temperature_c.last > 58",
            "supply_voltage_v.last BETWEEN 3.1 AND 3.5",
        ],
        "rupture": [
            "rx_power_dbm.last < -28",
            "bias_current_ua.last > 16000",
            "temperature_c.last > 70",
        ],
    },
    "copper": {
        "degradation": [
            "attenuation_down_db.last > 45",
            "snr_margin_down_db.last < 12",
            "downstream_curr_rate_kbps.last < downstream_max_rate_kbps.last / 2",
            "crc_errors_total.last > 100",
        ],
        "noise": [
            "snr_margin_down_db.last < 6",
            "crc_errors_total.last > 200",
            "downstream_curr_rate_kbps.unstable",
            "attenuation_down_db.steady",
        ],
        "crosstalk": [
            "snr_margin_down_db.last < 10",
            "crc_errors_total.last > 50",
            "downstream_curr_rate_kbps.last < downstream_max_rate_kbps.last / 2",
            "snr_margin_down_db.peak_drop > 1.999999",
        ],
        "configuration": [
            "downstream_curr_rate_kbps.last < downstream_max_rate_kbps.last / 2",
            "snr_margin_down_db.last > 12",
            "attenuation_down_db.last < 40",
            "crc_errors_total.last < 50",
        ],
        "interruptions": [
            "crc_errors_total.last > 500",
            "snr_margin_down_db.unstable",
            "downstream_curr_rate_kbps.unstable",
            "downstream_max_rate_kbps.unstable",
        ],
        "distance": [
            "attenuation_down_db.last > 55",
            "downstream_max_rate_kbps.last < 4000",
            "snr_margin_down_db.last < 8",
            "downstream_curr_rate_kbps.last > 0.9 * downstream_max_rate_kbps.last",
        ],
        "throttling": [
            "snr_margin_down_db.last > 20",
            "attenuation_down_db.last < 25",
            "crc_errors_total.last < 10",
            "downstream_curr_rate_kbps.last < downstream_max_rate_kbps.last / 2",
        ],
        "ageing": [
            "crc_errors_total.rising",
            "snr_margin_down_db.falling",
            "downstream_curr_rate_kbps.falling",
            "downstream_max_rate_kbps.falling",
        ],
        "infrastructure": ["attenuation_down_db.last < 40", "neighbours_unhealthy"],
    },
}


def build_history_profiles(readings: DataFrame, family: Family) -> DataFrame:
    """Build one profile row per device whose latest complete reading is labelled degraded or critical.

    Only distinct readings with a timestamp and all features are used. A feature is unstable if its standard deviation
    exceeds the 75th percentile across all devices. A device's neighbours are the devices last read in the same city on
    the same day, including itself. ``neighbours_unhealthy`` is true if a majority, and at least three, are unhealthy.
    """
    sort_key = struct(*TIME_ORDER)
    is_peak = hour("measured_at").between(*PEAK_HOURS)

    def summarize_feature(name: str) -> Column:
        stats = {
            "last": max_by(name, sort_key),
            "first": min_by(name, sort_key),
            "lowest": F.min(name),
            "highest": F.max(name),
            "deviation": stddev_samp(name),
            "peak_drop": avg(when(~is_peak, col(name))) - avg(when(is_peak, col(name))),
        }
        return struct(*(value.alias(key) for key, value in stats.items())).alias(name)

    complete_df = readings.filter(has_device_and_time() & all_finite(family.features))
    projected_df = complete_df.select(
        "device_id", *TIME_ORDER, *finite_features(family), "health_score", "city"
    )
    is_unhealthy = col("health_score").isin(1, 2).alias("unhealthy")
    state = struct("city", col("measured_at").cast("date").alias("day"), is_unhealthy)
    by_device = distinct_by_key(projected_df, ["device_id"], "reading_id").groupBy(
        "device_id"
    )
    by_device = by_device.agg(
        max_by(state, sort_key).alias("state"), *map(summarize_feature, family.features)
    )
    device_stats = materialize(
        by_device.select("device_id", "state.*", *family.features)
    )
    thresholds = _compute_instability_thresholds(device_stats, family)

    def with_flags(name: str) -> Column:
        feature = col(name)
        is_unstable = coalesce(
            feature["deviation"] - thresholds.get(name, 0.0) > UNSTABLE_MARGIN,
            lit(False),
        )
        flagged = feature.withField("rising", feature["last"] > feature["first"])
        flagged = flagged.withField("falling", feature["last"] < feature["first"])
        return (
            flagged.withField("unstable", is_unstable)
            .withField("steady", ~is_unstable)
            .alias(name)
        )

    unhealthy_count = count_if("unhealthy")
    is_widespread = (unhealthy_count >= MIN_UNHEALTHY_NEIGHBOURS) & (
        2 * unhealthy_count > count("*")
    )
    areas = device_stats.groupBy("city", "day").agg(
        is_widespread.alias("neighbours_unhealthy")
    )
    areas = broadcast_if_small(areas.filter("neighbours_unhealthy"))
    joined_df = (
        device_stats.filter("unhealthy")
        .join(areas, ["city", "day"], "left")
        .fillna({"neighbours_unhealthy": False})
    )
    return joined_df.select(
        "device_id", *map(with_flags, family.features), "neighbours_unhealthy"
    )


def _compute_instability_thresholds(
    device_stats: DataFrame, family: Family
) -> dict[str, float]:
    deviations = device_stats.select(
        "device_id", *(col(name)["deviation"].alias(name) for name in family.features)
    )
    unpivoted_df = deviations.unpivot(
        "device_id", list(family.features), "feature", "deviation"
    ).dropna()
    return dict(
        exact_quantile(
            unpivoted_df, ["feature"], "deviation", "device_id", UNSTABLE_QUANTILE
        ).collect()
    )


def unusable_indicators(profiles: DataFrame, rules: Rules) -> dict[str, str]:
    """Map each indicator that is not a valid predicate on ``profiles`` to its Spark error condition."""
    errors = {}
    for indicator in dict.fromkeys(
        indicator for indicators in rules.values() for indicator in indicators
    ):
        try:
            profiles.filter(indicator)
        except AnalysisException as error:
            errors[indicator] = error.getCondition()
    return errors


def with_indicated_causes(
    profiles: DataFrame, rules: Rules, invalid_indicators: Mapping[str, str]
) -> DataFrame:
    """Add ``ranking``: the top three causes by fraction of matching indicators. Invalid indicators count as false."""

    def score_cause(cause_id: int, cause: str) -> Column:
        match_count = sum(
            when(F.expr(expr), 1).otherwise(0)
            for expr in rules[cause]
            if expr not in invalid_indicators
        )
        score = lit(match_count) / max(len(rules[cause]), 1)
        return struct(
            (-score).alias("negated"),
            lit(cause_id).alias("cause_id"),
            lit(cause).alias("cause"),
        )

    return with_top_causes(
        profiles, array(*(score_cause(*entry) for entry in enumerate(rules, 1)))
    )
