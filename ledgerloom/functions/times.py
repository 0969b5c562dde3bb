"""Block timestamp helpers: TAI64 labels, Unix seconds, UTC dates, arithmetic and range checks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    split,
    substr,
    timestamp_micros,
    timestamp_seconds,
    try_element_at,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

from ledgerloom.functions.columns import ColumnOrName, as_column, require_parsed
from ledgerloom.functions.integers import AMOUNT_TYPE, parse_signed

# The TAI64 label of the Unix epoch.
TAI64_EPOCH = 2**62 + 10

SECONDS_PER_UNIT = {"seconds": 1, "minutes": 60, "hours": 3600, "days": 86400}

# A Spark timestamp is a signed 64-bit count of microseconds.
_MAX_UNIX_SECONDS = (2**63 - 1) // 1_000_000


def tai64_to_unix(label: ColumnOrName) -> Column:
    """Convert a TAI64 label to Unix seconds."""
    return as_column(label) - TAI64_EPOCH


def unix_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert Unix seconds to a timestamp; null if out of range."""
    seconds = as_column(seconds)
    return timestamp_seconds(
        when(seconds.between(-_MAX_UNIX_SECONDS, _MAX_UNIX_SECONDS), seconds)
    )


def parse_unix_timestamp(text: ColumnOrName) -> Column:
    """Parse a string of Unix seconds into a timestamp."""
    return unix_to_timestamp(parse_signed(text))


def extract_query_parameter(query_string: ColumnOrName, name: str) -> Column:
    """Return the undecoded value of the last `name` parameter in a URL query string."""
    matching_params = F.filter(
        split(query_string, "&"), lambda param: param.startswith(f"{name}=")
    )
    return substr(try_element_at(matching_params, lit(-1)), lit(len(name) + 2))


def to_epoch_period(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods of `period_seconds` since the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def to_epoch_day(timestamp: ColumnOrName) -> Column:
    """Return the number of whole UTC days since the Unix epoch."""
    return to_epoch_period(timestamp, SECONDS_PER_UNIT["days"])


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(to_epoch_day(timestamp).cast("int"))


def shift_timestamp(
    timestamp: ColumnOrName, amount: int, unit: str = "seconds"
) -> Column:
    """Truncate a timestamp to seconds and shift it by `amount` units. An overflow fails the job."""
    seconds = (
        unix_seconds(timestamp).cast(AMOUNT_TYPE)
        + lit(amount).cast(AMOUNT_TYPE) * SECONDS_PER_UNIT[unit]
    )
    return require_parsed(unix_to_timestamp(seconds), seconds, "unix time")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start`, truncating each to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start`, truncating each to whole milliseconds first."""
    return unix_millis(end) - unix_millis(start)


def is_between(
    timestamp: ColumnOrName, start: Column, end: Column, *, strict: bool = False
) -> Column:
    """Check whether the timestamp is between `start` and `end`, inclusive unless `strict` is set."""
    timestamp = as_column(timestamp)
    return (
        (timestamp > start) & (timestamp < end)
        if strict
        else timestamp.between(start, end)
    )


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def subtract_duration(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Subtract an exact duration. Subtracting an interval would be affected by DST in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) - micros(duration))


def is_within_days(timestamp: ColumnOrName, days: int, now: ColumnOrName) -> Column:
    """Check whether the timestamp is at most `days` days before `now`. Future timestamps also match."""
    return as_column(timestamp) >= subtract_duration(now, timedelta(days=days))
