"""Helpers for tables small enough to broadcast, either by construction or as verified by a size check."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 * 1024 * 1024
FILTER_WORDS = 2 * 1024 * 1024


class CollectedResult(NamedTuple):
    """A small collected result, as an Arrow table (``values``) and a DataFrame without lineage (``table``)."""

    values: pa.Table
    table: DataFrame


def pin(rows: DataFrame) -> CollectedResult:
    """Collect ``rows`` to the driver. The caller must ensure that the row count is bounded."""
    # Arrow rejects a null struct that has a non-nullable field.
    schema = rows.schema.toNullable()
    arrow_table = rows.select(
        *(col(field.name).cast(field.dataType) for field in schema)
    ).toArrow()
    # Spark omits the offsets of an empty nested list. Arrow still reads them (e.g. in ``nbytes``), which can crash
    # the process. Copying the rows rebuilds the offsets.
    arrow_table = arrow_table.take(np.arange(arrow_table.num_rows))
    return CollectedResult(
        arrow_table, rows.sparkSession.createDataFrame(arrow_table, schema)
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Return a broadcast copy of ``rows`` if it fits the size limits, otherwise ``rows`` itself for a shuffle join.

    Row sizes are measured on the executors. Rows over the per-row byte budget are only collected once the whole
    table is known to fit.
    """
    row = struct("*")
    row_size = octet_length(row.cast("string"))
    small_row = when(row_size <= BROADCAST_BYTES // BROADCAST_ROWS, row)
    head, head_df = pin(
        rows.select(row_size.alias("size"), small_row.alias("row")).limit(
            BROADCAST_ROWS + 1
        )
    )
    if (
        head.num_rows > BROADCAST_ROWS
        or max(head.nbytes, sum(head["size"].to_pylist())) > BROADCAST_BYTES
    ):
        return rows
    return broadcast(
        pin(rows).table if head["row"].null_count else head_df.select("row.*")
    )


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` is in ``keys_df``, without shuffling ``rows``. May include false positives."""
    return split_by_keys(rows, keys_df, key)[0]


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``keys_df`` and those whose key definitely is not.

    The keys are broadcast as a Bloom filter of at most :data:`FILTER_WORDS` longs, regardless of their number.
    Matching is null-safe.
    """
    word_index = pmod(xxhash64(key), lit(FILTER_WORDS)).alias("_word")
    bit_mask = expr(
        f"shiftleft(1L, hash({key}, 1) & 63) | shiftleft(1L, hash({key}, 2) & 63)"
    )
    bloom_filter = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    probed = rows.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    might_match = zeroifnull("_bits").bitwiseAND(bit_mask) == bit_mask
    return probed.where(might_match).select(*rows.columns), probed.where(
        ~might_match
    ).select(*rows.columns)


def create_local_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow embeds them in the query plan and avoids Python tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def add_placeholder_rows(
    rows: DataFrame, columns: Sequence[str], keys: Iterable[Sequence]
) -> DataFrame:
    """Append one row per key, null except for ``columns``, so that every key appears in downstream aggregations."""
    placeholders = create_local_dataframe(
        rows.sparkSession, rows.select(*columns).schema, keys
    )
    return rows.unionByName(placeholders, allowMissingColumns=True)
