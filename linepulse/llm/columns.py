"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    length,
    lit,
    regexp_replace,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"
# Matches any whitespace run except a single space, which needs no replacement. In Java, \s is ASCII only.
IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"


def document_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def id_sort_key(*tie_breakers: Column | str) -> Column:
    """Build a sort key that orders documents by id, nulls last."""
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", *tie_breakers)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space."""
    return regexp_replace(text, IRREGULAR_WHITESPACE_PATTERN, " ")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return transform(array(value), lambda computed: func(computed))[0]


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the given UTF-8 byte ranges from the text. The ranges must be ascending and disjoint."""

    def concat_remaining(data: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], length(data))
        parts = zip_with(
            starts,
            stops,
            lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
        )
        return array_join(parts, "")

    return when(
        size(spans) > 0, bind_once(text.cast("binary"), concat_remaining)
    ).otherwise(text)
