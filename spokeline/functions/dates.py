"""Date and time parts in UTC. Spark's ``to_date`` and ``hour`` use the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    unix_timestamp,
    weekday,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def as_utc(timestamp_ntz: Column) -> Column:
    """Interpret a timestamp without a time zone as UTC, truncated to whole seconds."""
    return timestamp_seconds(unix_timestamp(timestamp_ntz))


def time_slot(timestamp: Column | str, slot_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / slot_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def second_of_day(timestamp: Column | str) -> Column:
    return pmod(unix_seconds(timestamp), lit(DAY))


def utc_hour(timestamp: Column | str) -> Column:
    return (second_of_day(timestamp) / HOUR).cast("int")


def is_weekend(date: Column | str) -> Column:
    return weekday(date) >= 5


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, truncating each to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)
