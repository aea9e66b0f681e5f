"""Audit and correct recorded timestamps and durations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    from_utc_timestamp,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from spokeline.functions.dates import DAY, seconds_between, utc_date
from spokeline.operators.harmonize import wall_clock_duration, harmonize
from spokeline.schema import L1

LOCAL_ZONE = "US/Central"


def audit_durations(raw_trips: DataFrame, tolerance_seconds: float = 1.0) -> DataFrame:
    """Audit the reported durations of raw trips in the older L1 layout, per start date.

    Counts durations that are unparseable, have a thousands separator, or don't match the timestamps.
    ``avg_without_comma_rows`` is the mean you would get if parsing dropped values with a separator.
    """
    trips = harmonize(
        raw_trips, L1, keep=[col("tripduration").contains(",").alias("has_comma")]
    )
    duration = col("tripduration")
    has_comma = col("has_comma")
    return trips.groupBy(utc_date("started_at").alias("start_date")).agg(
        count("*").alias("trip_count"),
        count_if(duration.isNull()).alias("unreadable_count"),
        count_if(duration.isNotNull() & has_comma).alias("comma_count"),
        count_if(F.abs(duration - wall_clock_duration()) > tolerance_seconds).alias(
            "mismatch_count"
        ),
        avg(duration).alias("avg_trip_duration"),
        avg(when(~has_comma, duration)).alias("avg_without_comma_rows"),
    )


def with_utc_timestamps(trips: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Convert trip timestamps from wall-clock time in ``timezone`` to UTC.

    Adds ``started_utc``, ``ended_utc``, ``clock_seconds`` and ``elapsed_seconds``. A time in a
    DST gap uses the offset from before the transition. An ambiguous time resolves to the earlier
    instant, unless that would put a trip's end before its start.
    """
    trips = trips.withColumns(
        {
            "started_utc": to_utc_timestamp("started_at", timezone),
            "ended_utc": to_utc_timestamp("ended_at", timezone),
        }
    )
    next_day = timestamp_seconds(unix_seconds("ended_utc") + DAY)
    next_day_offset = seconds_between(next_day, from_utc_timestamp(next_day, timezone))
    later_end = timestamp_micros(unix_micros("ended_at") - next_day_offset * 1_000_000)
    ends_before_start = col("ended_utc") < col("started_utc")
    is_same_local_time = from_utc_timestamp(later_end, timezone) == col("ended_at")
    resolved_end = when(ends_before_start & is_same_local_time, later_end).otherwise(
        col("ended_utc")
    )
    return trips.withColumn("ended_utc", resolved_end).withColumns(
        {
            "clock_seconds": seconds_between("started_at", "ended_at"),
            "elapsed_seconds": seconds_between("started_utc", "ended_utc"),
        }
    )
