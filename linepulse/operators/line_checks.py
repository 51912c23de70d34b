"""Check readings against engineering rules and line physics. All checks deduplicate readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    hour,
    lit,
    try_divide,
    when,
)

from linepulse.functions import line_rules
from linepulse.functions.health import is_health_class
from linepulse.functions.numbers import finite_or_null, is_finite, map_lookup
from linepulse.operators.cleaning import has_device_and_time, normalize_label
from linepulse.toolkit.timeline import distinct_by_key

RATE = "downstream_curr_rate_kbps"
MAX_RATE = "downstream_max_rate_kbps"
SNR = "snr_margin_down_db"
ATTENUATION = "attenuation_down_db"
ERRORS = "crc_errors_total"

PEAK_HOURS = (18, 23)
CROSSTALK_DROP_DB = 2


def classify_optics(fibre_df: DataFrame) -> DataFrame:
    """Classify fibre readings by temperature and laser bias current, and flag agreement with valid labels."""
    rule_class = line_rules.classify_optical_health(
        finite_or_null("temperature_c"), finite_or_null("bias_current_ua")
    )
    matches_label = when(is_health_class(), rule_class == col("health_score"))
    return fibre_df.select(
        "reading_id",
        "device_id",
        rule_class.alias("rule_class"),
        matches_label.alias("agrees"),
    ).distinct()


def classify_lines(copper_df: DataFrame) -> DataFrame:
    """Classify copper readings by rate and CRC errors, and separately by SNR margin and attenuation."""
    ratio = line_rules.rate_ratio(col(RATE), col(MAX_RATE))
    return copper_df.select(
        "reading_id",
        "device_id",
        ratio.alias("rate_ratio"),
        line_rules.rate_class(ratio, col(ERRORS)).alias("rate_class"),
        line_rules.line_class(finite_or_null(SNR), finite_or_null(ATTENUATION)).alias(
            "line_class"
        ),
    ).distinct()


def _filter_valid_readings(copper_df: DataFrame) -> DataFrame:
    return copper_df.filter(
        (col(MAX_RATE) > 0) & is_finite(SNR) & is_finite(ATTENUATION)
    )


def classify_by_profile(copper_df: DataFrame) -> DataFrame:
    """Classify complete copper readings whose root cause has a matching fault profile rule."""
    profiled_df = (
        _filter_valid_readings(copper_df)
        .filter(col(RATE).isNotNull())
        .withColumn("profile", normalize_label("root_cause"))
    )
    ratio = line_rules.rate_ratio(col(RATE), col(MAX_RATE))
    rules = line_rules.profile_rules(col(SNR), col(ATTENUATION), ratio)
    matched_df = profiled_df.filter(col("profile").isin(*rules))
    return matched_df.select(
        "reading_id",
        "device_id",
        "profile",
        map_lookup("profile", rules).alias("rule_class"),
    ).distinct()


def capacity(copper_df: DataFrame) -> DataFrame:
    """Compute each reading's theoretical line rate and compare it with the actual rate."""
    theoretical_rate = col(MAX_RATE) * line_rules.attainable_rate_ratio(
        col(SNR), col(ATTENUATION)
    )
    rates = _filter_valid_readings(copper_df).select(
        "reading_id",
        "device_id",
        RATE,
        MAX_RATE,
        theoretical_rate.alias("theoretical_kbps"),
    )
    return rates.distinct().select(
        "reading_id",
        "device_id",
        "theoretical_kbps",
        try_divide(RATE, "theoretical_kbps").alias("efficiency"),
        (col(RATE) / col(MAX_RATE)).alias("bandwidth_ratio"),
        (col("theoretical_kbps") - col(RATE)).alias("shortfall_kbps"),
    )


def compute_peak_snr_drop(copper_df: DataFrame) -> DataFrame:
    """Compare each line's mean evening peak and off-peak SNR margins; a large drop indicates crosstalk."""
    valid_df = copper_df.filter(has_device_and_time() & is_finite(SNR))
    readings = valid_df.select(
        "reading_id",
        "device_id",
        hour("measured_at").between(*PEAK_HOURS).alias("peak"),
        SNR,
    )
    is_peak = col("peak")
    snr_drop = col("offpeak_snr") - col("peak_snr")
    by_device = distinct_by_key(readings, ["device_id"], "reading_id").groupBy(
        "device_id"
    )
    snr_stats = by_device.agg(
        count_if(is_peak).alias("peak_readings"),
        count_if(~is_peak).alias("offpeak_readings"),
        avg(when(is_peak, col(SNR))).alias("peak_snr"),
        avg(when(~is_peak, col(SNR))).alias("offpeak_snr"),
    )
    is_suspect = coalesce(F.round(snr_drop, 6) >= CROSSTALK_DROP_DB, lit(False))
    return snr_stats.withColumns({"drop_db": snr_drop, "crosstalk_suspect": is_suspect})


def find_crc_outliers(copper_df: DataFrame) -> DataFrame:
    """Return readings whose CRC error count is outside the expected range for their SNR margin."""
    bounds = line_rules.expected_crc_errors(col(SNR))
    errors = col(ERRORS)
    outliers = copper_df.filter(
        is_finite(SNR) & ~errors.between(bounds["crc_low"], bounds["crc_high"])
    )
    deduplicated_df = outliers.select("reading_id", "device_id", SNR, ERRORS).distinct()
    return deduplicated_df.withColumns(
        {
            "crc_low": bounds["crc_low"],
            "crc_high": bounds["crc_high"],
            "side": when(errors < bounds["crc_low"], "low").otherwise("high"),
        }
    )
