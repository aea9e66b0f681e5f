"""The six standard reports, each sorted with deterministic tie-breaking.

Every report accepts prepared trips, or trips pre-aggregated at its ``grain`` or finer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    when,
)

from spokeline.operators.prepare import MAX_AGE, MIN_AGE
from spokeline.operators.ranking import RECENT_DAYS, top_k_per_group
from spokeline.operators.tally import mean_duration, aggregate_trip_stats

# Stations are keyed by both ID and name, so a renamed station counts as two.
STATION_COLUMNS = ("start_station_id", "start_station_name")
GENDERS = ("Male", "Female")
MIN_TRIPS_PER_AGE = 10


def average_trip_duration_per_day(trips: DataFrame) -> DataFrame:
    """Return the mean duration per start date. Null dates are grouped in the first row."""
    return (
        aggregate_trip_stats(trips, "start_date")
        .select("start_date", mean_duration())
        .orderBy("start_date")
    )


def trips_per_day(trips: DataFrame) -> DataFrame:
    """Return the trip count per start date. Null dates are grouped in the first row."""
    return (
        aggregate_trip_stats(trips, "start_date")
        .select("start_date", "trip_count")
        .orderBy("start_date")
    )


def most_popular_starting_station_per_month(trips: DataFrame) -> DataFrame:
    """Return the start station with the most trips in each month."""
    top_stations = busiest_stations(trips, ["year", "month"], k=1)
    return top_stations.drop("rank").orderBy("year", "month")


def top_stations_of_recent_days(
    trips: DataFrame, k: int = 3, days: int = RECENT_DAYS
) -> DataFrame:
    """Return the top ``k`` start stations for the latest date and each of the preceding ``days``.

    All dates are ranked before filtering, so the same scan also yields the latest date. Trips with
    a null station may determine that date, so they are ranked separately and dropped afterwards.
    """
    counts = station_counts(trips, ["start_date"]).withColumn(
        "docked", isnotnull("start_station_id")
    )
    top_stations = top_k_per_group(
        counts, ["start_date", "docked"], _station_rank_order(), k
    )
    # This unpartitioned window holds at most 2 * k rows per calendar date.
    age_days = datediff(F.max("start_date").over(Window.partitionBy()), "start_date")
    recent_df = top_stations.withColumn("age", age_days).where(
        col("docked") & (col("age") <= days)
    )
    return recent_df.drop("docked", "age").orderBy("start_date", "rank")


def duration_by_gender(trips: DataFrame, genders: Sequence[str] = GENDERS) -> DataFrame:
    """Return the mean duration and trip count for each of ``genders``, longest mean first."""
    gender_stats = aggregate_trip_stats(
        trips.where(col("gender").isin(*genders)), "gender"
    )
    report = gender_stats.select("gender", mean_duration(), "trip_count")
    return report.orderBy(desc_nulls_last("avg_trip_duration"), "gender")


def ages_with_extreme_durations(
    trips: DataFrame, n: int = 10, min_trips: int = MIN_TRIPS_PER_AGE
) -> DataFrame:
    """Return the ``n`` ages with the longest mean duration, then the ``n`` with the shortest.

    Only valid ages with at least ``min_trips`` trips qualify. If few do, the lists may overlap.
    """
    age_stats = aggregate_trip_stats(
        trips.where(col("age").between(MIN_AGE, MAX_AGE)), "age"
    )
    candidates = age_stats.where(col("trip_count") >= min_trips).select(
        "age",
        mean_duration(),
        "trip_count",
        explode(array(lit("longest"), lit("shortest"))).alias("category"),
    )
    avg_duration = col("avg_trip_duration")
    longest_first = when(col("category") == "longest", avg_duration).desc_nulls_last()
    ranked_ages = top_k_per_group(
        candidates, ["category"], [longest_first, avg_duration, "age"], n
    )
    return ranked_ages.orderBy("category", "rank").drop("rank")


def station_counts(trips: DataFrame, period_columns: Sequence[str] = ()) -> DataFrame:
    """Count trips per period and start station, as ``station_count``."""
    counts = aggregate_trip_stats(trips, *period_columns, *STATION_COLUMNS)
    return counts.select(
        *period_columns, *STATION_COLUMNS, col("trip_count").alias("station_count")
    )


def busiest_stations(
    trips: DataFrame, period_columns: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` start stations per period. Ties sort lexicographically by ID, then name."""
    counts = station_counts(
        trips.where(col("start_station_id").isNotNull()), period_columns
    )
    return top_k_per_group(counts, period_columns, _station_rank_order(), k)


def _station_rank_order() -> list[Column | str]:
    return [desc("station_count"), *STATION_COLUMNS]


@dataclass(frozen=True)
class Report:
    """A report definition: file name, build function, aggregation grain and output schema."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    grain: tuple[str, ...]
    schema: str


_BY_DAY_AND_STATION = ("start_date", "year", "month", *STATION_COLUMNS)
_BY_RIDER = ("gender", "age")
_STATION_COUNT_SCHEMA = (
    "start_station_id string, start_station_name string, station_count bigint"
)

REPORTS = (
    Report(
        "average_trip_duration_per_day",
        average_trip_duration_per_day,
        _BY_DAY_AND_STATION,
        "start_date date, avg_trip_duration double",
    ),
    Report(
        "trips_per_day",
        trips_per_day,
        _BY_DAY_AND_STATION,
        "start_date date, trip_count bigint",
    ),
    Report(
        "most_popular_starting_station_per_month",
        most_popular_starting_station_per_month,
        _BY_DAY_AND_STATION,
        f"year int, month int, {_STATION_COUNT_SCHEMA}",
    ),
    Report(
        "top_3_stations_last_two_weeks",
        top_stations_of_recent_days,
        _BY_DAY_AND_STATION,
        f"start_date date, {_STATION_COUNT_SCHEMA}, rank int",
    ),
    Report(
        "gender_trip_duration_analysis",
        duration_by_gender,
        _BY_RIDER,
        "gender string, avg_trip_duration double, trip_count bigint",
    ),
    Report(
        "top_ages_longest_shortest_trips",
        ages_with_extreme_durations,
        _BY_RIDER,
        "age int, avg_trip_duration double, trip_count bigint, category string",
    ),
)
