"""Geospatial queries over the trip tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.geo import maps, positions
from spokeline.geo.nearest import find_nearest_stations
from spokeline.schema import L1, L2
from spokeline.sources.tables import read_trips


def trip_distance_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the straight-line distance and speed of every trip in the newer layout."""
    return maps.with_distance_and_speed(read_trips(spark, data_dir, L2)).select(
        "ride_id",
        "rideable_type",
        "started_at",
        "tripduration",
        "distance_m",
        "speed_kmh",
    )


def departure_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departures per grid cell at three zoom levels, for heat maps."""
    return maps.departure_density(read_trips(spark, data_dir, L2))


def dockless_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots of dockless trip starts and ends, as candidate sites for new stations."""
    return maps.dockless_hotspots(read_trips(spark, data_dir, L2))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station within 500 m for every trip with a dockless start."""
    trips = read_trips(spark, data_dir, L2)
    return find_nearest_stations(trips, positions.station_positions(trips)).select(
        "ride_id", "start_lat", "start_lng", "nearest_station_id", "distance_m"
    )


def backfill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill coordinates on older-layout trips using station positions from the newer layout."""
    station_positions = positions.station_positions(read_trips(spark, data_dir, L2))
    return positions.backfill_coordinates(
        read_trips(spark, data_dir, L1).drop("layout"), station_positions
    )
