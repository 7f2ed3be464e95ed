"""Timestamp helpers for UTC days and weeks, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    trunc,
    unix_micros,
    unix_seconds,
)


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(period_index(timestamp, 86_400).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in microseconds."""
    return unix_micros(end) - unix_micros(start)
