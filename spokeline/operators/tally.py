"""Additive trip statistics (counts and duration sums) that let multiple reports share one scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, try_divide

TRIP_STATS_COLUMNS = ("trip_count", "duration_count", "duration_sum")


def trip_stats_exprs(df: DataFrame) -> list[Column]:
    """Return expressions that compute trip stats, or roll them up if ``df`` is pre-aggregated."""
    if set(TRIP_STATS_COLUMNS) <= set(df.columns):
        return [F.sum(name).alias(name) for name in TRIP_STATS_COLUMNS]
    return [
        count("*").alias("trip_count"),
        count("tripduration").alias("duration_count"),
        F.sum("tripduration").alias("duration_sum"),
    ]


def aggregate_trip_stats(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate trips or finer-grained stats by ``keys``. Spark prunes unused aggregates."""
    return df.groupBy(*keys).agg(*trip_stats_exprs(df))


def aggregate_non_null_groups(
    df: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate ``measures`` (trip stats by default) by ``keys``, dropping groups with a null key.

    Groups are dropped after aggregation. A filter on a parsed timestamp would be pushed down to
    the scan along with the parsing expressions, running the most expensive part of the scan twice.
    """
    non_null_count = call_function("count", *keys)
    groups = df.groupBy(*keys).agg(
        *(measures or trip_stats_exprs(df)), non_null_count.alias("_known")
    )
    return groups.where(col("_known") > 0).drop("_known")


def mean_duration() -> Column:
    """Compute ``avg_trip_duration`` from trip stats, or null if no trip has a duration."""
    return try_divide("duration_sum", "duration_count").alias("avg_trip_duration")
