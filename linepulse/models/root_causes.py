"""Root-cause classifier trained on technicians' labels."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrays_zip,
    avg,
    col,
    count,
    lit,
    when,
)

from linepulse.families import SEED, Family
from linepulse.functions.numbers import all_finite
from linepulse.models import fitting
from linepulse.operators.cleaning import (
    finite_features,
    get_latest_readings,
    normalize_label,
)

FOREST_PARAMS = {"numTrees": 40, "maxDepth": 7, "minInstancesPerNode": 2}


def labelled_faults(
    readings: DataFrame, family: Family, labels: Sequence[str]
) -> DataFrame:
    """Return devices whose latest reading is unhealthy and has finite features and a known ``true_cause``."""
    label = normalize_label("root_cause")
    true_cause = when(label.isin(*labels), label).alias("true_cause")
    latest = get_latest_readings(
        readings.filter(col("device_id").isNotNull()),
        [*finite_features(family), "health_score", true_cause],
    )
    return latest.filter("health_score IN (1, 2) AND true_cause IS NOT NULL").filter(
        all_finite(family.features)
    )


def fit_cause_model(
    train: DataFrame, family: Family, labels: Sequence[str]
) -> PipelineModel:
    """Fit a random forest classifier with ``labels`` as its classes."""
    label_index = array_position(lit(list(labels)), col("true_cause")) - 1
    forest = RandomForestClassifier(
        seed=SEED, **FOREST_PARAMS, **fitting.PROBABILITY_ONLY
    )
    return fitting.fit(
        forest,
        fitting.with_class_label(train, label_index, len(labels)),
        family.features,
    )


def with_candidates(
    model: PipelineModel, devices: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Add ``candidates``, an array with one struct per label: its ``probability`` and its name (``candidate``)."""
    probabilities = F.slice(fitting.class_probabilities(), 1, len(labels))
    candidates = arrays_zip(
        probabilities.alias("probability"), lit(list(labels)).alias("candidate")
    )
    return model.transform(devices).select(
        *devices.columns, candidates.alias("candidates")
    )


def accuracy_per_cause(scored: DataFrame) -> DataFrame:
    """Compute the device count and top-1 accuracy for each true cause."""
    is_correct = array_max("candidates")["candidate"] == col("true_cause")
    return scored.groupBy("true_cause").agg(
        count("*").alias("devices"), avg(is_correct.cast("double")).alias("accuracy")
    )
