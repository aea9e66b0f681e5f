"""Analytics queries over the trip tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.analytics import (
    bikes,
    demand,
    durations,
    riders,
    routes,
    sketches,
    stations,
)
from spokeline.operators.sampling import stratified_sample
from spokeline.schema import L1, TRIP_COLUMNS
from spokeline.sources.tables import read_prepared_trips, read_table
from spokeline.sources.upsert_table import UpsertTable
from spokeline.storage import create_scratch_folder


def weekday_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly demand and mean trip duration for weekdays and weekends."""
    return demand.hourly_profile(read_prepared_trips(spark, data_dir))


def monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trip counts and the month-over-month change."""
    return demand.monthly_change(read_prepared_trips(spark, data_dir))


def daily_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series with seven-day rolling averages and a running total."""
    return demand.rolling_trend(read_prepared_trips(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with over twice, or under half, the baseline trip count for their weekday."""
    return demand.unusual_days(read_prepared_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's peak concurrent trips, which is the fleet size required that day."""
    return demand.peak_concurrency(read_prepared_trips(spark, data_dir))


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for every combination of month, rider type, bike type and gender."""
    return demand.dashboard_cube(read_prepared_trips(spark, data_dir))


def duration_percentiles_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum trip duration per day."""
    return durations.daily_percentiles(read_prepared_trips(spark, data_dir))


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips with an unusually long duration for their route."""
    return durations.find_route_outliers(read_prepared_trips(spark, data_dir))


def top_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten routes by trip count, with their mean duration."""
    return routes.top_routes_per_month(read_prepared_trips(spark, data_dir))


def gender_gap_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute female minus male mean duration per ten-year age band, with its standard error."""
    return riders.gender_gap_by_age_band(read_prepared_trips(spark, data_dir, L1))


def rider_type_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare members and casual riders by month, normalizing the labels of both layouts."""
    return riders.rider_types_by_month(read_prepared_trips(spark, data_dir))


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per station with its most frequent name, position and traffic."""
    return stations.build_station_directory(read_prepared_trips(spark, data_dir))


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's name history with validity periods."""
    return stations.name_history(read_prepared_trips(spark, data_dir))


def station_monthly_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank start stations by trip count within each month; ties share a rank."""
    return stations.monthly_ranks(read_prepared_trips(spark, data_dir))


def trending_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rising and top ten falling stations by trips in the last two weeks."""
    return stations.trending(read_prepared_trips(spark, data_dir))


def station_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily arrivals and departures to show which stations fill up or run empty."""
    return stations.daily_balance(read_prepared_trips(spark, data_dir))


def station_daily_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and free docks each station needed per day without rebalancing."""
    return stations.daily_capacity(read_prepared_trips(spark, data_dir))


def station_idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of a week or more in which a station had no activity."""
    return stations.find_idle_periods(read_prepared_trips(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bike relocations (moves without a trip) for each station pair."""
    return bikes.relocations(read_table(spark, data_dir, "trips_l1"))


def bike_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bike's time in use and longest idle period."""
    return bikes.utilization(read_table(spark, data_dir, "trips_l1"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail durations for each start station."""
    return sketches.duration_quantiles(read_prepared_trips(spark, data_dir))


def approx_distinct_bikes_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct bikes and routes per day, week and month from stored sketches."""
    scratch_folder = create_scratch_folder(spark, "job")
    sketch_table = UpsertTable(
        spark, scratch_folder, sketches.DAILY_SKETCH_SCHEMA, key=["start_date"]
    )
    sketch_table.upsert(
        sketches.build_daily_sketches(read_table(spark, data_dir, "trips_l1"))
    )
    return sketches.estimate_distinct_per_period(sketch_table.read())


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.1% of all trips, with estimated counts."""
    return sketches.find_frequent_routes(read_prepared_trips(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 10% sample of each day's trips for quick trial runs."""
    trips = read_prepared_trips(spark, data_dir).select(*TRIP_COLUMNS, "start_date")
    return stratified_sample(trips, ["start_date"])
