"""Per-bike analytics on raw trips in the older layout, the only layout with bike ids.

To limit skew, each bike's history is sorted in weekly partitions and week boundaries are handled in
a second pass. Even for a placeholder id with a third of all trips, a window partition holds at most
one row per second of a week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    lead,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from spokeline.functions.dates import WEEK, seconds_between, time_slot
from spokeline.functions.parsing import parse_time
from spokeline.operators.tally import aggregate_non_null_groups

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def relocations(raw_trips: DataFrame) -> DataFrame:
    """Count relocations and distinct relocated bikes for each station pair.

    A bike was relocated if its trip starts at a different station from where its previous trip
    ended. Records are deduplicated by bike and start time, keeping the smallest station ids.
    """
    records = raw_trips.dropna(
        subset=["bikeid", "from_station_id", "to_station_id"]
    ).select(
        "bikeid",
        parse_time(col("start_time")).alias("start"),
        struct("from_station_id", "to_station_id").alias("route"),
    )
    deduplicated = aggregate_non_null_groups(
        records, ["bikeid", "start"], F.min("route").alias("route")
    )
    trips = deduplicated.select("bikeid", "start", "route.*")
    week_window = Window.partitionBy("bikeid", time_slot("start", WEEK)).orderBy(
        "start"
    )
    lagged_trips = trips.withColumns(
        {
            "taken_from": lag("to_station_id").over(week_window),
            "ends_week": lead("start").over(week_window).isNull(),
        }
    )
    is_first_in_week = col("taken_from").isNull()
    previous_end_station = lag("to_station_id").over(
        Window.partitionBy("bikeid").orderBy("start")
    )
    boundary_trips = lagged_trips.where(is_first_in_week | col("ends_week")).withColumn(
        "taken_from", when(is_first_in_week, previous_end_station)
    )
    relocated = lagged_trips.unionByName(boundary_trips).where(
        col("taken_from") != col("from_station_id")
    )
    return relocated.groupBy(
        "taken_from", col("from_station_id").alias("brought_to")
    ).agg(count("*").alias("relocations"), count_distinct("bikeid").alias("bikes"))


def utilization(raw_trips: DataFrame) -> DataFrame:
    """Compute each bike's time in use and longest idle period. Overlapping time is counted once."""
    records = raw_trips.where(col("bikeid").isNotNull()).select(
        "bikeid",
        parse_time(col("start_time")).alias("start"),
        parse_time(col("end_time")).alias("end"),
    )
    prior_weeks_window = (
        Window.partitionBy("bikeid").orderBy("week").rowsBetween(*_PRECEDING_ROWS)
    )
    weekly_stats = _weekly_idle_times(_spans(records)).withColumn(
        "carried_until", F.max("until").over(prior_weeks_window)
    )
    boundary_gap = greatest(col("since") - col("carried_until"), lit(0))
    # A record that covers an entire week has no interval in it, but that week has no idle time.
    is_week_covered = col("carried_until") >= (col("week") + 1) * WEEK
    idle_seconds = when(is_week_covered, 0).otherwise(boundary_gap + col("rest"))
    longest_idle_seconds = when(is_week_covered, 0).otherwise(
        greatest(boundary_gap, "longest_rest")
    )

    first_start = timestamp_seconds(F.min("since"))
    last_end = timestamp_seconds(F.max("until"))
    lifetime_seconds = seconds_between(first_start, last_end)
    busy_seconds = lifetime_seconds - F.sum(idle_seconds)
    return weekly_stats.groupBy("bikeid").agg(
        F.sum("records").alias("trip_count"),
        first_start.alias("first_start"),
        last_end.alias("last_end"),
        busy_seconds.alias("busy_seconds"),
        F.max(longest_idle_seconds).alias("longest_idle_seconds"),
        (busy_seconds / lifetime_seconds).alias("utilization"),
    )


def _spans(records: DataFrame) -> DataFrame:
    """Return one usage interval per bike and start time, counting the ``records`` that start then.

    A record that ends in a later week also emits an interval from the start of that week, so each
    week can be processed independently. Times are Unix seconds, which compress better than
    timestamps.
    """
    start = unix_seconds("start")
    end = unix_seconds("end")
    interval_start = col("since")
    final_week_start = time_slot("end", WEEK) * WEEK
    interval_starts = when(
        final_week_start > start, array(start, final_week_start)
    ).when(end > start, array(start))
    return (
        records.withColumn("since", explode(interval_starts))
        .groupBy("bikeid", "since")
        .agg(
            F.max(end).alias("until"),
            count_if(interval_start == start).alias("records"),
        )
    )


def _weekly_idle_times(intervals: DataFrame) -> DataFrame:
    """Compute the first start, last end, and total and longest idle time per bike and week."""
    preceding_window = (
        Window.partitionBy("bikeid", "week")
        .orderBy("since")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    idle_seconds = greatest(
        col("since") - F.max("until").over(preceding_window), lit(0)
    )
    idle_gaps = intervals.withColumn("week", floor(col("since") / WEEK)).withColumn(
        "rest", idle_seconds
    )
    return idle_gaps.groupBy("bikeid", "week").agg(
        F.sum("records").alias("records"),
        F.min("since").alias("since"),
        F.max("until").alias("until"),
        F.sum("rest").alias("rest"),
        F.max("rest").alias("longest_rest"),
    )
