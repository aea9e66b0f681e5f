"""Exact trip duration statistics that are robust to a few multi-day trips."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, floor, least

from spokeline.operators.lookup import lookup
from spokeline.operators.prepare import (
    ROUTE_KEY,
    filter_known_routes,
    nullify_nonpositive_durations,
)
from spokeline.operators.quantiles import order_statistics


def daily_percentiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute linearly interpolated duration percentiles and the maximum for each start date."""

    def percentile_rank(percentile: int, round_fn, count: Column) -> Column:
        return round_fn(percentile * (count - 1) / 100) + 1

    def interpolate(percentile: int) -> Column:
        lower = col(f"below{percentile}")
        upper = col(f"above{percentile}")
        fraction = percentile * (col("value_count") - 1) % 100 / 100
        return least(lower + fraction * (upper - lower), upper).alias(f"p{percentile}")

    rank_fns = {"max_duration": lambda count: count}
    for percentile in percentiles:
        rank_fns[f"below{percentile}"] = partial(percentile_rank, percentile, floor)
        rank_fns[f"above{percentile}"] = partial(percentile_rank, percentile, ceil)
    return order_statistics(trips, ["start_date"], "tripduration", rank_fns).select(
        "start_date",
        col("value_count").alias("duration_count"),
        *map(interpolate, percentiles),
        "max_duration",
    )


def find_route_outliers(
    trips: DataFrame, min_trips: int = 10, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return trips whose duration exceeds ``Q3 + iqr_multiplier * IQR`` for their route.

    Only positive durations are used, and a route must have at least ``min_trips`` of them.
    """
    duration = col("tripduration")
    route_trips = filter_known_routes(trips).select(
        "ride_id", "started_at", *ROUTE_KEY, duration
    )
    rank_fns = {
        "q1": lambda count: ceil(count / 4),
        "q3": lambda count: ceil(3 * count / 4),
    }
    quartiles = order_statistics(
        nullify_nonpositive_durations(route_trips), ROUTE_KEY, "tripduration", rank_fns
    )
    thresholds = quartiles.where(col("value_count") >= min_trips).select(
        *ROUTE_KEY,
        col("value_count").alias("route_trips"),
        (col("q3") + iqr_multiplier * (col("q3") - col("q1"))).alias("upper_limit"),
    )
    is_outlier = (duration > col("upper_limit")).eqNullSafe(True)
    return lookup(route_trips, thresholds, ROUTE_KEY).where(is_outlier)
