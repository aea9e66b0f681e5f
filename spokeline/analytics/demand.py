"""Hourly, daily and monthly demand trends. All functions take prepared trips.

Trips are aggregated to one row per date before sorting, so the size of each date-ordered window is
bounded by the date range, regardless of trip volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    dense_rank,
    explode,
    get,
    grouping_id,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    timestamp_seconds,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from spokeline.functions.dates import DAY, is_weekend, second_of_day, utc_date, utc_hour
from spokeline.operators.tally import (
    TRIP_STATS_COLUMNS,
    aggregate_non_null_groups,
    mean_duration,
    aggregate_trip_stats,
    trip_stats_exprs,
)


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Compute trip count, trips per day and mean duration by start hour and weekday/weekend."""
    day_type = when(is_weekend("start_date"), "weekend").otherwise("weekday")
    day_type_window = Window.partitionBy("day_type")
    hourly_stats = (
        aggregate_non_null_groups(
            trips.withColumn("hour", utc_hour("started_at")), ["start_date", "hour"]
        )
        .withColumn("day_type", day_type)
        .withColumn("date_no", dense_rank().over(day_type_window.orderBy("start_date")))
        .withColumn("dates", F.max("date_no").over(day_type_window))
    )
    trips_per_day = (col("trip_count") / col("dates")).alias("trips_per_day")
    return aggregate_trip_stats(hourly_stats, "day_type", "hour", "dates").select(
        "day_type", "hour", "trip_count", trips_per_day, mean_duration()
    )


def monthly_change(trips: DataFrame) -> DataFrame:
    """Compute each month's trip count, active days and month-over-month change."""
    trip_count = col("trip_count")
    previous_count = col("previous_count")
    # Each date counts towards its own month and towards the next month's baseline.
    daily_stats = aggregate_non_null_groups(trips, ["start_date"]).withColumn(
        "ahead", explode(lit([0, 1]))
    )
    is_same_month = col("ahead") == 0
    month = add_months(trunc("start_date", "month"), "ahead")
    monthly_stats = daily_stats.groupBy(
        year(month).alias("year"), F.month(month).alias("month")
    ).agg(
        F.sum(when(is_same_month, trip_count)).alias("trip_count"),
        count_if(is_same_month).alias("active_days"),
        F.sum(when(is_same_month, 0).otherwise(trip_count)).alias("previous_count"),
    )
    change_percent = try_divide(100 * (trip_count - previous_count), previous_count)
    return monthly_stats.where(trip_count > 0).withColumn(
        "change_percent", change_percent
    )


def rolling_trend(trips: DataFrame) -> DataFrame:
    """Return gap-filled daily trip counts with seven-day rolling averages and a running total."""
    rolling_window = _date_ordered_window("start_date").rowsBetween(-6, 0)
    avg_duration = try_divide(
        F.sum("duration_sum").over(rolling_window),
        F.sum("duration_count").over(rolling_window),
    )
    return daily_series(trips).select(
        "start_date",
        "trip_count",
        avg("trip_count").over(rolling_window).alias("avg_trips_7d"),
        avg_duration.alias("avg_duration_7d"),
        F.sum("trip_count")
        .over(_date_ordered_window("start_date"))
        .alias("cumulative_trips"),
    )


def unusual_days(
    trips: DataFrame, lookback_weeks: int = 4, factor: float = 2.0
) -> DataFrame:
    """Find dates whose trip count is above ``baseline * factor`` or below ``baseline / factor``.

    The baseline is the median for the same weekday over the previous ``lookback_weeks`` weeks and
    requires at least two observations.
    """
    trip_count = col("trip_count")
    expected_count = col("expected_count")
    lagged_counts = (
        lag(trip_count, 7 * n).over(_date_ordered_window("start_date"))
        for n in range(1, lookback_weeks + 1)
    )
    daily_stats = daily_series(trips).withColumn(
        "peers", sort_array(array_compact(array(*lagged_counts)))
    )
    sample_size = size("peers")
    lower, upper = (
        get("peers", (n / 2).cast("int")) for n in (sample_size - 1, sample_size)
    )
    with_baseline = daily_stats.where(sample_size >= 2).select(
        "start_date", trip_count, ((lower + upper) / 2).alias("expected_count")
    )
    direction = when(trip_count > factor * expected_count, "high").when(
        factor * trip_count < expected_count, "low"
    )
    return with_baseline.withColumn("direction", direction).where(
        col("direction").isNotNull()
    )


def peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute each date's peak number of concurrent trips and the first second it is reached.

    Uses a sweep line where starts count +1 and ends -1. The sweep is partitioned by date, with at
    most 86,400 rows each. A date's opening count is the sum of the net changes on earlier dates.
    """
    start_delta = (col("ended_at") > col("started_at")).cast("int")
    events = trips.select(
        stack(lit(2), "started_at", start_delta, "ended_at", -start_delta).alias(
            "at", "step"
        )
    )
    deltas = (
        events.where(col("step") != 0)
        .groupBy(
            utc_date("at").alias("event_date"), second_of_day("at").alias("second")
        )
        .agg(F.sum("step").alias("step"))
    )
    running_delta = F.sum("step").over(
        Window.partitionBy("event_date").orderBy("second")
    )
    daily_stats = (
        deltas.withColumn("rise", running_delta)
        .groupBy("event_date")
        .agg(
            F.sum("step").alias("net"),
            F.min("second").alias("first_second"),
            F.max("rise").alias("top_rise"),
            max_by("second", struct("rise", -col("second"))).alias("top_second"),
        )
    )
    closing_count = F.sum("net").over(_date_ordered_window("event_date"))
    gap_filled = daily_stats.withColumns(
        {"closing": closing_count, "span": _dates_until_next_row("event_date")}
    ).select("*", explode("span").alias("trip_date"))

    has_events = col("trip_date") == col("event_date")
    opening_count = col("closing") - when(has_events, col("net")).otherwise(0)
    # The opening count is reached first, unless an event changes it at exactly midnight.
    peaks_at_event = has_events & ((col("top_rise") > 0) | (col("first_second") == 0))
    peak_count = opening_count + when(peaks_at_event, col("top_rise")).otherwise(0)
    peak_second = when(peaks_at_event, col("top_second")).otherwise(0)
    midnight = unix_date("trip_date").cast("bigint") * DAY
    return gap_filled.where(peak_count > 0).select(
        "trip_date",
        peak_count.alias("peak_trips"),
        timestamp_seconds(midnight + peak_second).alias("peak_at"),
    )


def dashboard_cube(trips: DataFrame) -> DataFrame:
    """Cube trip count, mean duration and distinct start stations by month, rider, bike and gender.

    ``level`` is the grouping id, with one bit per rolled-up dimension, from 8 for month down to 1
    for gender. Trips are pre-aggregated because the cube expands each input row to sixteen.
    """
    dimensions = ("month_start", "member_casual", "rideable_type", "gender")
    with_month = trips.withColumn("month_start", trunc("start_date", "month"))
    pre_aggregated = aggregate_trip_stats(with_month, *dimensions, "start_station_id")
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"),
        *trip_stats_exprs(pre_aggregated),
        count_distinct("start_station_id").alias("start_stations"),
    )
    return cube.select(
        "level", *dimensions, "trip_count", mean_duration(), "start_stations"
    )


def daily_series(trips: DataFrame) -> DataFrame:
    """Return daily trip stats from the first start date to the last, zero-filling missing dates."""
    daily_stats = aggregate_non_null_groups(trips, ["start_date"]).withColumn(
        "span", _dates_until_next_row("start_date")
    )
    gap_filled = daily_stats.select(
        posexplode("span").alias("offset", "start_date"), *TRIP_STATS_COLUMNS
    )
    has_trips = col("offset") == 0
    stat_columns = (
        when(has_trips, col(name)).otherwise(0).alias(name)
        for name in TRIP_STATS_COLUMNS
    )
    return gap_filled.select("start_date", *stat_columns)


def _date_ordered_window(date_col: str) -> WindowSpec:
    """Return an unpartitioned, date-ordered window for a series with one row per date."""
    return Window.orderBy(date_col)


def _dates_until_next_row(date_col: str) -> Column:
    """Return an array of the row's date followed by any missing dates before the next row."""
    day_before_next = date_sub(lead(date_col).over(_date_ordered_window(date_col)), 1)
    return sequence(date_col, coalesce(day_before_next, date_col))
