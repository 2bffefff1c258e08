"""Exact time arithmetic in UTC, independent of the session's time zone."""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_millis,
)
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType

# A timedelta or an ISO-8601 duration string such as "PT5S".
Duration = timedelta | str

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_DURATION = re.compile(
    r"P(?=.)(?:(?P<days>\d+)D)?"
    r"(?:T(?=.)(?:(?P<hours>\d+)H)?(?:(?P<minutes>\d+)M)?(?:(?P<seconds>\d+(?:[.,]\d{1,6})?)S)?)?",
    re.IGNORECASE | re.ASCII,
)


def parse_duration(value: Duration) -> timedelta:
    """Parse an ISO-8601 day-time duration, such as `PT5S` or `P1DT12H`."""
    if isinstance(value, timedelta):
        if value < timedelta(0):
            raise ValueError(f"a duration cannot be negative: {value}")
        return value
    match = _ISO_DURATION.fullmatch(value.strip())
    if not match:
        raise ValueError(f"not an ISO-8601 duration such as PT5S or P1DT12H: {value!r}")
    parts = match.groupdict(default="0")
    return timedelta(
        **{unit: float(amount.replace(",", ".")) for unit, amount in parts.items()}
    )


def micros(duration: Duration) -> int:
    """Convert a duration to microseconds."""
    return parse_duration(duration) // timedelta(microseconds=1)


def interval_text(duration: Duration) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{micros(duration)} microseconds"


def epoch_micros(df: DataFrame, time_col: str) -> Column:
    """Convert a time column to microseconds since the epoch.

    Timestamps without a time zone are interpreted as UTC, and integers as epoch milliseconds.
    """
    data_type = df.schema[time_col].dataType
    if isinstance(data_type, TimestampType):
        return unix_micros(time_col)
    if isinstance(data_type, TimestampNTZType):
        since_epoch = col(time_col) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return (since_epoch.cast("decimal(19,6)") * 1_000_000).cast("long")
    if isinstance(data_type, IntegralType):
        return col(time_col).cast("long") * 1000
    raise TypeError(
        f"{time_col!r} is not a time: it has type {data_type.simpleString()}"
    )


def event_timestamp(df: DataFrame, time_col: str) -> Column:
    """Convert a time column of any type supported by `epoch_micros` to a timestamp."""
    if isinstance(df.schema[time_col].dataType, TimestampType):
        return col(time_col)
    return timestamp_micros(epoch_micros(df, time_col))


def instant(epoch_us: int | None) -> Column:
    """Return a timestamp literal from epoch microseconds, or a null timestamp for None."""
    return timestamp_micros(lit(epoch_us).cast("long"))


def floor_to(number: Column, step: int) -> Column:
    """Round `number` toward negative infinity to a multiple of `step`."""
    return number - pmod(number, step)


def shifted(time_col: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed offset, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(time_col) + offset // timedelta(microseconds=1))


def truncate(time_col: Column | str, step: Duration) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned interval of length `step`."""
    return timestamp_micros(floor_to(unix_micros(time_col), micros(step)))


def period_number(time_col: Column | str, step: Duration) -> Column:
    """Return the index of the epoch-aligned interval of length `step` containing `time_col`."""
    start = floor_to(unix_micros(time_col), micros(step))
    return call_function("div", start, lit(micros(step)))


def utc_date(time_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(time_col, DAY).cast("int"))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_millis(end) - unix_millis(start)
