"""Column expressions for embeddings of symptom descriptions and causes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    array_size,
    coalesce,
    lit,
    zip_with,
)

DIMENSIONS = 32


def is_valid_embedding(embedding: Column) -> Column:
    """Check whether an embedding has the expected dimension and only finite values. The result is never null."""
    is_complete = (array_size(embedding) == DIMENSIONS) & (
        array_size(array_compact(embedding)) == DIMENSIONS
    )
    is_finite = (array_min(embedding) > float("-inf")) & (
        array_max(embedding) < float("inf")
    )
    return coalesce(is_complete & is_finite, lit(False))


def squared_distance(left: Column, right: Column) -> Column:
    """Compute the squared Euclidean distance between two valid embeddings in double precision."""
    diffs = zip_with(left, right, lambda x, y: x.cast("double") - y.cast("double"))
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)
