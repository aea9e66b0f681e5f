"""Predict a trip's destination from the information available at departure."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sort_array,
    struct,
)

from spokeline.operators.lookup import Measured, lookup, materialize
from spokeline.operators.prepare import ROUTE_KEY, filter_known_routes
from spokeline.operators.ranking import top_k_per_group
from spokeline.storage import checkpoint_with_totals

# Pseudo-count added to each start station, following the network-wide destination distribution.
_PRIOR_TRIPS = 20


@dataclass(frozen=True)
class DestinationModel:
    """The top-k destinations per start station, with a network-wide fallback for unseen stations.

    The prior smooths the noisy counts of low-volume stations towards popular destinations.
    """

    per_station: Measured
    favourites: list[str]

    @classmethod
    def fit(cls, trips: DataFrame, k: int = 3) -> DestinationModel:
        routes, totals = checkpoint_with_totals(
            filter_known_routes(trips)
            .groupBy(*ROUTE_KEY)
            .agg(count("*").alias("trips")),
            trips=F.sum("trips"),
        )
        arrivals = routes.groupBy("end_station_id").agg(F.sum("trips").alias("trips"))
        prior = (_PRIOR_TRIPS * col("trips") / lit(totals.trips)).alias("prior")
        priors = materialize(arrivals.select("end_station_id", prior))
        top_rows = priors.rows.orderBy(desc("prior"), "end_station_id").take(k)
        top_station_ids = [row.end_station_id for row in top_rows]

        # An unseen route can only rank in the top k if it ends at a network-wide top destination.
        fallback_routes = (
            routes.select("start_station_id")
            .distinct()
            .withColumns(
                {"end_station_id": explode(_id_list(top_station_ids)), "trips": lit(0)}
            )
        )
        candidates = (
            routes.unionByName(fallback_routes)
            .groupBy(*ROUTE_KEY)
            .agg(F.sum("trips").alias("trips"))
        )
        top_routes = top_k_per_group(
            lookup(candidates, priors, ["end_station_id"]),
            ["start_station_id"],
            [(col("trips") + col("prior")).desc(), "end_station_id"],
            k,
        )
        ranked = sort_array(collect_list(struct("rank", "end_station_id")))
        per_station = top_routes.groupBy("start_station_id").agg(
            ranked["end_station_id"].alias("likeliest")
        )
        return cls(materialize(per_station), top_station_ids)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_stations``, ordered from most to least likely."""
        enriched = lookup(trips, self.per_station, ["start_station_id"], "left")
        predicted = coalesce("likeliest", _id_list(self.favourites))
        return enriched.select(*trips.columns, predicted.alias("predicted_stations"))


def _id_list(ids: list[str]) -> Column:
    return lit(ids).cast("array<string>")
