"""Route reports. A route is an ordered pair of start and end stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from spokeline.operators.prepare import ROUTE_KEY, filter_known_routes
from spokeline.operators.ranking import top_k_per_group
from spokeline.operators.tally import aggregate_non_null_groups, mean_duration


def top_routes_per_month(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's ``k`` busiest routes and their mean duration, from prepared trips."""
    route_stats = aggregate_non_null_groups(
        filter_known_routes(trips), ["year", "month", *ROUTE_KEY]
    )
    top_routes = top_k_per_group(
        route_stats, ["year", "month"], [desc("trip_count"), *ROUTE_KEY], k
    )
    return top_routes.select(
        "year", "month", "rank", *ROUTE_KEY, "trip_count", mean_duration()
    )
