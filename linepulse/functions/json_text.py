"""Strict JSON parsing that preserves value types."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    instr,
    length,
    lit,
    schema_of_variant,
    substring_index,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damaged",
}


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse text into a struct. Return null unless it is exactly one JSON object matching ``fields_ddl``.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array with
    a trailing sentinel and is accepted only if the sentinel is parsed directly after the first value.
    """
    sentinel = xxhash64(text)
    wrapped = concat(
        lit('{"_values":['), text, lit(',{"_end":'), sentinel.cast("string"), lit("}]}")
    )
    parsed = from_json(
        wrapped,
        f"_values ARRAY<STRUCT<{fields_ddl}, _end: VARIANT>>, _damaged STRING",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_value(record: Column) -> Column:
        values = record["_values"]
        is_followed_by_sentinel = get(values, 1)["_end"].try_cast("bigint") == sentinel
        return when(
            record["_damaged"].isNull() & is_followed_by_sentinel, get(values, 0)
        )

    return get(transform(array(parsed), extract_single_value), 0)


def extract_object_text(text: Column) -> Column:
    """Extract the substring from the first ``{`` to the last ``}``, or null if there is no such pair."""
    start = instr(text, "{")
    end = length(text) - length(substring_index(text, "}", -1))
    return when((start > 0) & (end > start), text.substr(start, end - start + 1))


def string_value(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string, otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def number_value(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number, otherwise return null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
