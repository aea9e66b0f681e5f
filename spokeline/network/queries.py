"""Network queries over the trip tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.network import stations
from spokeline.sources.tables import read_trips


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's PageRank score in the trip network."""
    return stations.compute_station_pagerank(read_trips(spark, data_dir))


def service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the station network."""
    return stations.service_areas(read_trips(spark, data_dir))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return communities of stations that are densely connected by trips."""
    return stations.detect_station_communities(read_trips(spark, data_dir))


def travel_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel time from the busiest station to each reachable station."""
    return stations.travel_times_from_hub(read_trips(spark, data_dir))
