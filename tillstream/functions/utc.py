"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // SECOND} seconds"


def timestamp_literal(epoch_micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of periods from the epoch to ``timestamp``, rounded down. Negative before 1970."""
    return F.floor(F.unix_seconds(timestamp) / (period // SECOND))


def period_start(index: Column, period: timedelta) -> Column:
    return F.timestamp_seconds(index.cast("long") * (period // SECOND))


def floor_to_period(timestamp: Column | str, period: timedelta) -> Column:
    return period_start(period_index(timestamp, period), period)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to ``timestamp``. A day is always 24 hours."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def whole_periods_between(
    start: Column | str, end: Column | str, period: timedelta
) -> Column:
    """Return the number of periods from ``start`` to ``end``, truncated towards zero."""
    return F.call_function("div", micros_between(start, end), F.lit(to_micros(period)))


def to_utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def start_of_week(timestamp: Column | str) -> Column:
    """Return the Monday on or before ``timestamp``."""
    return F.trunc(to_utc_date(timestamp), "week")


def hour_of_day(timestamp: Column | str) -> Column:
    return F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int")
