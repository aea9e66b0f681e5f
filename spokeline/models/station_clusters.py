"""Cluster stations by hourly departure profile to separate commuter and leisure stations."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from spokeline.functions.dates import is_weekend, utc_hour
from spokeline.operators.tally import aggregate_non_null_groups
from spokeline.storage import checkpoint

log = logging.getLogger(__name__)

# 24 weekday hours followed by 24 weekend hours.
_PROFILE_DIMENSIONS = 48
_MAX_ITERATIONS = 100


def build_hourly_profiles(trips: DataFrame, min_departures: int = 10) -> DataFrame:
    """Return each start station's ``departures`` and hourly distribution from prepared trips."""
    slot = utc_hour("started_at") + when(is_weekend("start_date"), 24).otherwise(0)
    keys = ["start_station_id", "slot"]
    counts = aggregate_non_null_groups(
        trips.withColumn("slot", slot), keys, count("*").alias("count")
    )
    stations = counts.groupBy("start_station_id").agg(
        F.sum("count").alias("departures"),
        map_from_entries(collect_list(struct("slot", "count"))).alias("by_slot"),
    )
    profile = transform(
        sequence(lit(0), lit(_PROFILE_DIMENSIONS - 1)),
        lambda slot: coalesce(try_element_at("by_slot", slot), lit(0))
        / col("departures"),
    )
    return stations.where(col("departures") >= min_departures).select(
        "start_station_id", "departures", profile.alias("profile")
    )


def cluster_stations(
    trips: DataFrame, k: int = 4, restarts: int = 8, seed: int = 0
) -> DataFrame:
    """Return each station's k-means ``cluster`` and its ``distance`` from the cluster centroid."""
    profiles = checkpoint(
        build_hourly_profiles(trips).withColumn("features", array_to_vector("profile"))
    )
    # KMeans fails if it can't find k distinct initial centroids.
    k = profiles.select("profile").distinct().limit(k).count()
    if k < 2:
        assignments = profiles.withColumn("cluster", lit(0))
    else:
        assignments = _fit_best_kmeans(
            profiles, k, range(seed, seed + restarts)
        ).transform(profiles)
    centroids = assignments.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    squared_diffs = zip_with("profile", "mean", lambda x, mean: (x - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there are at most k centroids.
    return assignments.join(broadcast(centroids), "cluster").select(
        "start_station_id", "departures", "cluster", distance.alias("distance")
    )


def _fit_best_kmeans(profiles: DataFrame, k: int, seeds: range) -> KMeansModel:
    """Fit one model per seed in parallel and return the one with the lowest training cost.

    A single run can converge to a poor local optimum or leave a cluster empty.
    """

    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=k, seed=seed, initSteps=k, maxIter=_MAX_ITERATIONS, tol=5e-4
        )
        return estimator.setPredictionCol("cluster").fit(profiles)

    spark = profiles.sparkSession
    with ThreadPoolExecutor(len(seeds)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), seed) for seed in seeds
        ]
    best_model = min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        log.warning(
            "The station clusters hadn't settled after %d iterations", _MAX_ITERATIONS
        )
    return best_model
