"""Reports that check readings against engineering rules and physical line limits."""

from pyspark.sql import DataFrame, SparkSession

from linepulse.families import COPPER, FIBRE
from linepulse.operators import line_checks
from linepulse.sources.tables import read_table


def fibre_rule_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every fibre reading by temperature and laser-current thresholds, and compare with its label.

    Returns one row per distinct reading. The rule serves as a baseline for models and as a sanity check on the
    labels.
    """
    return line_checks.classify_optics(read_table(spark, data_dir, FIBRE.table))


def copper_rule_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every copper reading twice: by rate ratio and errors, and by noise margin and attenuation.

    Returns one row per distinct reading. The first class describes the subscriber's service quality, and the second
    the physical condition of the line.
    """
    return line_checks.classify_lines(read_table(spark, data_dir, COPPER.table))


def copper_profile_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify copper readings using the rule for their fault profile.

    The same noise margin is interpreted differently for crosstalk and for line degradation. Readings with any other
    root cause or incomplete measurements are excluded.
    """
    return line_checks.classify_by_profile(read_table(spark, data_dir, COPPER.table))


def line_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the theoretical rate, efficiency and bandwidth shortfall for each copper reading.

    A rate far below what the noise margin and attenuation allow indicates a bottleneck other than the physical line.
    """
    return line_checks.capacity(read_table(spark, data_dir, COPPER.table))


def peak_hour_snr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each copper line's peak-hour drop in noise margin, an indicator of crosstalk.

    Returns one row per line. A line is flagged if its mean margin from 18:00 to midnight is at least 2 dB below its
    off-peak mean.
    """
    return line_checks.compute_peak_snr_drop(read_table(spark, data_dir, COPPER.table))


def crc_band_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return copper readings whose CRC error count is outside the expected range for their noise margin.

    Too many errors suggest impulse noise; too few suggest a faulty counter. Each row includes the expected range and
    whether the count is above or below it.
    """
    return line_checks.find_crc_outliers(read_table(spark, data_dir, COPPER.table))
