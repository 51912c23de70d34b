"""Column expressions for parsing CSV text.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. Each upload has its own
header and needs line-level rejection, so uploads are parsed with regular expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    when,
)

_FIELD = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_QUOTED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def header_line(text: Column) -> Column:
    """Return the first line, stripped of its byte order mark and line ending."""
    return regexp_replace(substring_index(text, "\n", 1), "\\A\ufeff|\r\\z", "")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_WELL_QUOTED), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_fields`. Return null if it is empty."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
