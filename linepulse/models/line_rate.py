"""Regression model that predicts a copper line's expected rate from its physical measurements."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linepulse.families import COPPER, SEED
from linepulse.functions.line_rules import attainable_rate_ratio
from linepulse.functions.numbers import all_finite
from linepulse.models import fitting
from linepulse.operators.cleaning import finite_features, get_latest_readings
from linepulse.operators.line_checks import ATTENUATION, ERRORS, MAX_RATE, RATE, SNR

INPUT_FEATURES = (MAX_RATE, SNR, ATTENUATION, ERRORS, "theoretical_kbps")
FOREST_PARAMS = {
    "numTrees": 30,
    "maxDepth": 8,
    "maxBins": 64,
    "minInstancesPerNode": 2,
    "featureSubsetStrategy": "all",
}


def get_latest_line_readings(copper_df: DataFrame) -> DataFrame:
    """Return each line's latest reading, dropping it unless all its features are finite."""
    latest_df = get_latest_readings(
        copper_df.filter(col("device_id").isNotNull()), finite_features(COPPER)
    )
    return latest_df.filter(all_finite(COPPER.features))


def _with_theoretical_rate(lines_df: DataFrame) -> DataFrame:
    """Add ``theoretical_kbps`` as an interaction feature, since trees approximate a three-way product poorly."""
    return lines_df.withColumn(
        "theoretical_kbps",
        col(MAX_RATE) * attainable_rate_ratio(col(SNR), col(ATTENUATION)),
    )


def fit_rate_model(train_df: DataFrame) -> PipelineModel:
    """Fit a random forest to predict the current downstream rate."""
    return fitting.fit(
        RandomForestRegressor(labelCol=RATE, seed=SEED, **FOREST_PARAMS),
        _with_theoretical_rate(train_df),
        INPUT_FEATURES,
    )


def compute_rate_gaps(model: PipelineModel, lines_df: DataFrame) -> DataFrame:
    """Return each line's actual rate, expected rate, and gap (expected minus actual)."""
    return model.transform(_with_theoretical_rate(lines_df)).select(
        "device_id",
        "data_split",
        col(RATE).alias("actual_kbps"),
        col("prediction").alias("expected_kbps"),
        (col("prediction") - col(RATE)).alias("gap_kbps"),
    )
