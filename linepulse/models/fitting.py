"""Shared helpers for assembling features and for fitting, saving and loading models."""

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

FEWEST_PARTITIONS, PARTITION_ROWS = 8, 1_000_000
# Disable all classifier output columns except the probabilities.
PROBABILITY_ONLY = {"predictionCol": "", "rawPredictionCol": ""}


class EmptyTrainingSetError(ValueError):
    """Raised when the training set has no rows."""


def require_rows(train_df: DataFrame, description: str) -> DataFrame:
    """Return ``train_df``, or raise :class:`EmptyTrainingSetError` if it is empty."""
    if train_df.isEmpty():
        raise EmptyTrainingSetError(f"there are no {description} to train on")
    return train_df


def get_train_split(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(col("data_split") == "train")


def get_test_split(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(col("data_split") == "test")


def with_class_label(df: DataFrame, label: Column, n_classes: int) -> DataFrame:
    """Add ``label`` with the class count in its metadata, so that unseen classes still get a probability (of 0)."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(n_classes, 2)}}
    return df.select("*", label.cast("double").alias("label", metadata=metadata))


def build_assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    """Build the first stage of every model, which selects features by name regardless of input column order."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features")


def order_deterministically(train_df: DataFrame) -> DataFrame:
    """Repartition and sort a materialised DataFrame by row hash.

    This makes seeded training reproducible regardless of file layout or cluster.
    """
    row_hash = xxhash64(*sorted(train_df.columns))
    n_partitions = max(FEWEST_PARTITIONS, train_df.count() // PARTITION_ROWS)
    return train_df.repartition(n_partitions, row_hash).sortWithinPartitions(row_hash)


def fit(
    estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str]
) -> PipelineModel:
    """Fit an estimator on the given feature columns of a materialised DataFrame."""
    assembler = build_assembler(feature_cols)
    return PipelineModel(
        [
            assembler,
            estimator.fit(assembler.transform(order_deterministically(train_df))),
        ]
    )


def class_probabilities(col_name: str = "probability") -> Column:
    """Convert a classifier's probability vector to an array."""
    return vector_to_array(col(col_name))


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the model to ``path``, overwriting any existing model."""
    model.write().session(spark).overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a model written by :func:`save_model`."""
    return PipelineModel.read().session(spark).load(path)
