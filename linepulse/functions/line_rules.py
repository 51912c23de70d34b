"""Engineering heuristics and line physics. Null, NaN and infinite measurements never trigger a rule."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, log2, struct, when

from linepulse.functions.numbers import first_match

LASER_LIMIT_UA = 15000

# Expected CRC errors per period, with noise tolerance: (exclusive SNR margin upper bound in dB, min, max).
# CLEAN_LINE_CRC applies to all higher margins.
CRC_BANDS = (
    (4, 480, 5400),
    (6, 320, 3888),
    (8, 160, 2592),
    (10, 64, 1296),
    (12, 32, 756),
    (15, 9, 324),
)
CLEAN_LINE_CRC = (0, 172)


def _classify_health(is_critical: Column, is_degraded: Column) -> Column:
    return when(is_critical, 2).when(is_degraded, 1).otherwise(0)


def classify_optical_health(temperature: Column, bias: Column) -> Column:
    """Classify a fibre gateway's health by temperature and laser bias current."""
    return _classify_health(
        (temperature > 65) | (bias > LASER_LIMIT_UA),
        (temperature > 55) | (bias > 13000),
    )


def rate_ratio(current_rate: Column, max_rate: Column) -> Column:
    """Return the ratio of current to maximum line rate, or null if the maximum is not positive."""
    return when(max_rate > 0, current_rate / max_rate)


def rate_class(ratio: Column, crc_errors: Column) -> Column:
    """Classify a copper line's health by rate ratio and CRC error count."""
    return _classify_health(
        (ratio < 0.3) | (crc_errors > 3000), (ratio < 0.6) | (crc_errors > 1000)
    )


def line_class(snr: Column, attenuation: Column) -> Column:
    """Classify a copper line's health by SNR margin and attenuation."""
    return _classify_health(
        (snr < 6) | (attenuation > 55), (snr < 10) | (attenuation > 45)
    )


def attainable_rate_ratio(snr: Column, attenuation: Column) -> Column:
    """Estimate the attainable fraction of the maximum rate from Shannon capacity, discounted for attenuation."""
    bits_per_symbol = log2(1 + F.pow(lit(10.0), snr / 10))
    return least(
        lit(1.0), bits_per_symbol / 10 * greatest(lit(0.1), 1 - attenuation / 80)
    )


def profile_rules(snr: Column, attenuation: Column, ratio: Column) -> dict[str, Column]:
    """Return a health class expression for each copper fault profile."""
    never, always = lit(False), lit(True)
    return {
        "normal": _classify_health(never, (snr < 10) | (attenuation >= 45)),
        "line degradation": line_class(snr, attenuation),
        "high interference / noise": _classify_health(snr < 8, always),
        "crosstalk / saturation": _classify_health(snr < 7, snr < 10),
        "configuration / ports overload": _classify_health(
            never, ratio < attainable_rate_ratio(snr, attenuation) / 2
        ),
    }


def expected_crc_errors(snr: Column) -> Column:
    """Return the expected CRC error range for an SNR margin, as a struct of ``crc_low`` and ``crc_high``."""

    def band(low: int, high: int) -> Column:
        return struct(
            lit(low).cast("long").alias("crc_low"),
            lit(high).cast("long").alias("crc_high"),
        )

    return first_match(
        ((snr < margin, band(low, high)) for margin, low, high in CRC_BANDS),
        band(*CLEAN_LINE_CRC),
    )
