"""Forecast a device's signal three readings ahead from its previous seven readings.

The model is piecewise linear in the offsets of those readings from their median. Each offset is clipped at several
thresholds, giving one feature per threshold, so that noise, real drift and sensor glitches can be weighted separately.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size, sort_array

from linepulse.families import Family
from linepulse.functions.trend import SERIES_LENGTH
from linepulse.models import fitting
from linepulse.operators.history import get_latest_series, usable_signals

HISTORY_LENGTH = 7
CLIPS_DB = (0.5, 2.0, 6.0, 12.0)
OFFSETS = {
    f"offset_{step}_{clip_index}": (step, clip)
    for step in range(HISTORY_LENGTH)
    for clip_index, clip in enumerate(CLIPS_DB)
}


def get_recent_signals(readings: DataFrame, family: Family) -> DataFrame:
    """Return each device's ten latest signal values as ``signals``, dropping devices that have fewer."""
    series = get_latest_series(usable_signals(readings, family), ["device_id"])
    return series.filter(size("series") == SERIES_LENGTH).select(
        "device_id", col("series.signal").alias("signals")
    )


def _offset(step: int, clip: float) -> Column:
    return expr(f"greatest({-clip}D, least({clip}D, signals[{step}] - level))")


def _with_offsets(devices: DataFrame) -> DataFrame:
    with_median = devices.withColumn(
        "level", sort_array(F.slice("signals", 1, HISTORY_LENGTH))[HISTORY_LENGTH // 2]
    )
    return with_median.withColumns(
        {name: _offset(*offset_args) for name, offset_args in OFFSETS.items()}
    )


def fit_forecaster(train: DataFrame) -> PipelineModel:
    """Fit the model in one pass over the devices."""
    labelled = _with_offsets(train).withColumn(
        "label", _offset(SERIES_LENGTH - 1, max(CLIPS_DB))
    )
    return fitting.fit(
        LinearRegression(solver="normal", regParam=1e-3), labelled, OFFSETS
    )


def predict_signals(model: PipelineModel, devices: DataFrame) -> DataFrame:
    """Return each device's last known signal, with the actual and forecast values of its tenth reading."""
    return model.transform(_with_offsets(devices)).select(
        "family",
        "device_id",
        "data_split",
        col("signals")[HISTORY_LENGTH - 1].alias("last_known"),
        col("signals")[SERIES_LENGTH - 1].alias("actual"),
        (col("level") + col("prediction")).alias("forecast"),
    )
