"""Approximate aggregations using mergeable sketches, whose size doesn't grow with trip volume."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    left,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    spark_partition_id,
    split,
    substr,
    trunc,
    when,
    xxhash64,
)

from spokeline.functions.dates import utc_date
from spokeline.functions.parsing import parse_time
from spokeline.operators.prepare import filter_known_routes
from spokeline.operators.tally import aggregate_non_null_groups

DAILY_SKETCH_SCHEMA = "start_date date, trip_count bigint, bikes binary, routes binary"

# 2^14 registers give a standard error below one percent.
_REGISTER_BITS = 14
# Merge route sketches in two stages so that no single task has to merge every partition's sketch.
_MERGE_GROUPS = 256


def duration_quantiles(
    trips: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate duration percentiles per start station, within a relative ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        "tripduration", probabilities, math.ceil(1 / rank_error)
    )
    station_stats = (
        trips.where(col("start_station_id").isNotNull())
        .groupBy("start_station_id")
        .agg(
            count("tripduration").alias("duration_count"), estimates.alias("estimates")
        )
    )
    exploded = station_stats.select(
        "*", posexplode("estimates").alias("index", "duration")
    )
    percentile = get(lit(list(percentiles)), "index").alias("percent")
    return exploded.select("start_station_id", percentile, "duration_count", "duration")


def build_daily_sketches(raw_trips: DataFrame) -> DataFrame:
    """Count raw older-layout trips and build HLL sketches of bikes and routes per start date."""
    start_id = col("from_station_id")
    end_id = col("to_station_id")
    route_hash = when(
        start_id.isNotNull() & end_id.isNotNull(), xxhash64(start_id, end_id)
    )
    return aggregate_non_null_groups(
        raw_trips.withColumn("start_date", utc_date(parse_time(col("start_time")))),
        ["start_date"],
        count("*").alias("trip_count"),
        hll_sketch_agg("bikeid", _REGISTER_BITS).alias("bikes"),
        hll_sketch_agg(route_hash, _REGISTER_BITS).alias("routes"),
    )


def estimate_distinct_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct bikes and routes per day, week and month by merging the daily sketches."""
    date = col("start_date")
    period_starts = {
        "day": date,
        "week": trunc(date, "week"),
        "month": trunc(date, "month"),
    }
    period_map = map_from_arrays(
        lit(list(period_starts)), array(*period_starts.values())
    )
    exploded = daily_sketches.select(
        "*", explode(period_map).alias("grain", "period_start")
    )
    return exploded.groupBy("grain", "period_start").agg(
        F.sum("trip_count").alias("trip_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("bikes", "routes")
        ),
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy-hitter routes and estimate their trip counts.

    Returns every route with at least ``min_share`` of all trips and none with under half that.
    Only frequent-item sketches are shuffled, not the routes. A sketch that tracks m items has an
    error below 3.5/m of all trips, which here is under a quarter of ``min_share``.
    """
    max_items_tracked = math.ceil(16 / min_share)
    # Prefix the key with the start id's length, since any delimiter could also appear in an id.
    route_key = concat_ws(
        ":", length("start_station_id"), "start_station_id", "end_station_id"
    )
    routes = filter_known_routes(trips).select(
        route_key.alias("route"),
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    partial_sketches = routes.groupBy("merge_group").agg(
        count("*").alias("trips"),
        expr(f"approx_top_k_accumulate(route, {max_items_tracked})").alias("sketch"),
    )
    # Group by a constant because a global aggregate fails when there are no sketches to combine.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("trips").alias("total_trips"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_routes = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    frequent_routes = merged_sketch.select("total_trips", inline(top_routes)).where(
        col("count") >= 0.75 * min_share * col("total_trips")
    )
    key_parts = split("item", ":", 2)
    start_id_length = key_parts[0].cast("int")
    station_ids = key_parts[1]
    return frequent_routes.select(
        left(station_ids, start_id_length).alias("start_station_id"),
        substr(station_ids, start_id_length + 2).alias("end_station_id"),
        col("count").alias("estimated_count"),
        "total_trips",
    )
