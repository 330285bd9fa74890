"""Date and time helpers. All use UTC, regardless of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, timestamp_seconds

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The only formats allowed in the action log: yyyy-MM-dd and yyyy-MM-dd HH:mm:ss.
_DAY_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def is_valid_date(column: str) -> Column:
    """Check whether a string is a valid date in strict ``yyyy-MM-dd`` format; false for null."""
    return _is_valid_datetime(column, _DAY_PATTERN)


def is_valid_timestamp(column: str) -> Column:
    """Check whether a string is a valid timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format; false for null."""
    return _is_valid_datetime(column, _TIME_PATTERN)


def _is_valid_datetime(column: str, pattern: str) -> Column:
    return expr(
        f"{column} RLIKE r'{pattern}' AND try_cast({column} AS date) IS NOT NULL"
    )


def parse_timestamp(column: str) -> Column:
    """Parse a string as a UTC timestamp. Parsing is lenient, so validate the input with ``is_valid_timestamp``."""
    return expr(f"try_cast(concat({column}, 'Z') AS timestamp)")


def time_bucket_index(column: str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket that contains a timestamp."""
    return expr(f"floor(unix_seconds({column}) / {bucket_seconds})")


def time_bucket_start(column: str, bucket_seconds: int) -> Column:
    """Return the start of the epoch-aligned time bucket that contains a timestamp."""
    return timestamp_seconds(time_bucket_index(column, bucket_seconds) * bucket_seconds)


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(column, DAY).cast("int"))


def format_hour_minute(column: str) -> Column:
    """Format a timestamp's time of day as ``HH:mm``."""
    second_of_day = f"pmod(unix_seconds({column}), {DAY})"
    return expr(
        f"concat(lpad({second_of_day} div {HOUR}, 2, '0'), ':', lpad({second_of_day} % {HOUR} div {MINUTE}, 2, '0'))"
    )


def week_start(column: str) -> Column:
    """Return the Monday on or before a date."""
    return expr(f"date_sub({column}, weekday({column}))")


def to_epoch_seconds(day: dt.date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return (day - dt.date(1970, 1, 1)).days * DAY
