"""Standard report queries for the trip tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.reports import standard
from spokeline.sources.tables import read_prepared_trips


def average_trip_duration_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip duration per day."""
    return standard.average_trip_duration_per_day(read_prepared_trips(spark, data_dir))


def trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count per day."""
    return standard.trips_per_day(read_prepared_trips(spark, data_dir))


def most_popular_starting_station_per_month(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the start station with the most trips in each month."""
    return standard.most_popular_starting_station_per_month(
        read_prepared_trips(spark, data_dir)
    )


def top_3_stations_last_two_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest start stations per day for the last two weeks of data."""
    return standard.top_stations_of_recent_days(read_prepared_trips(spark, data_dir))


def gender_trip_duration_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip duration and trip count for male and female riders."""
    return standard.duration_by_gender(read_prepared_trips(spark, data_dir))


def top_ages_longest_shortest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten ages by mean trip duration."""
    return standard.ages_with_extreme_durations(read_prepared_trips(spark, data_dir))
