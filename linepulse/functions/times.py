"""Wall-clock timestamp arithmetic, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import hour, make_dt_interval, trunc, when

from linepulse.functions.numbers import to_column

TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d++)?\z"
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp with optional fractional seconds. Return null if invalid."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def elapsed(
    start: Column | str, end: Column | str, unit: timedelta = timedelta(seconds=1)
) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in the given unit, including the fractional part."""
    seconds = (to_column(end) - to_column(start)).cast("decimal(18,6)").cast("double")
    return seconds / unit.total_seconds()


def week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start date of its week (Monday)."""
    return trunc(to_column(timestamp).cast("date"), "week")


def floor_to_hours(timestamp: Column | str, hours: int = 1) -> Column:
    """Floor a timestamp to buckets of the given number of hours, aligned to midnight each day."""
    timestamp = to_column(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp) - hour(timestamp) % hours)
