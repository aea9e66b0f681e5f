"""Graph analyses of the station network built from canonical trips.

Trips are aggregated by route first, and all later iterations operate on routes. This limits skew:
even a station that starts a third of all trips has no more edges than there are stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, desc, lit

from spokeline.network.communities import detect_communities
from spokeline.network.pagerank import pagerank
from spokeline.network.paths import shortest_paths
from spokeline.operators.components import connected_components
from spokeline.operators.lookup import lookup
from spokeline.operators.prepare import (
    ROUTE_KEY,
    filter_known_routes,
    nullify_nonpositive_durations,
)
from spokeline.operators.quantiles import lower_median, order_statistics
from spokeline.storage import checkpoint


def compute_station_pagerank(trips: DataFrame) -> DataFrame:
    """Return each station's PageRank ``score``, with routes weighted by trip count."""
    return pagerank(checkpoint(_build_edges(filter_known_routes(trips)))).toDF(
        "station_id", "score"
    )


def service_areas(trips: DataFrame) -> DataFrame:
    """Return each station's area (connected component) with its station and departure counts.

    An area is identified by its smallest station id. An isolated station forms its own area.
    """
    edges = checkpoint(_build_edges(trips.dropna(how="all", subset=list(ROUTE_KEY))))
    # A trip with only one known station becomes a self-loop on that station.
    non_null_edges = edges.select(coalesce("src", "dst"), coalesce("dst", "src")).toDF(
        "src", "dst"
    )
    assignments = connected_components(non_null_edges)
    departures = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("departures")
    )
    areas = (
        assignments.join(departures, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("area_id"),
            count("*").alias("area_stations"),
            coalesce(F.sum("departures"), lit(0)).alias("area_departures"),
        )
    )
    joined = lookup(assignments, areas, ["component"])
    return joined.drop("component").withColumnRenamed("node", "station_id")


def detect_station_communities(trips: DataFrame) -> DataFrame:
    """Return each station's Louvain community, identified by its smallest station id."""
    assignments = checkpoint(
        detect_communities(_build_edges(_exclude_round_trips(trips)))
    )
    communities = assignments.groupBy("community").agg(
        F.min("node").alias("community_id"), count("*").alias("community_size")
    )
    joined = lookup(assignments, communities, ["community"])
    return joined.drop("community").withColumnRenamed("node", "station_id")


def travel_times_from_hub(trips: DataFrame) -> DataFrame:
    """Return the shortest travel time from the busiest start station to each reachable station.

    Each route is weighted by the median of its positive durations, rounded up to whole seconds.
    """
    start_stations = trips.select(col("start_station_id").alias("node")).dropna()
    hub = checkpoint(
        start_stations.groupBy("node").count().orderBy(desc("count"), "node").limit(1)
    )
    cleaned_trips = nullify_nonpositive_durations(_exclude_round_trips(trips))
    medians = order_statistics(
        cleaned_trips, ROUTE_KEY, "tripduration", {"median": lower_median}
    )
    edges = medians.select(*ROUTE_KEY, ceil("median")).toDF("src", "dst", "weight")
    return shortest_paths(edges, hub).select(
        col("node").alias("station_id"),
        hub.select("node").scalar().alias("hub_id"),
        col("cost").alias("travel_seconds"),
        col("hops").alias("legs"),
    )


def _build_edges(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*ROUTE_KEY).count().toDF("src", "dst", "weight")


def _exclude_round_trips(trips: DataFrame) -> DataFrame:
    return trips.where(col("start_station_id") != col("end_station_id"))
