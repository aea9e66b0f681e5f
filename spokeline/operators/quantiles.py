"""Exact medians and other order statistics without sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    rint,
    struct,
    when,
    width_bucket,
    xxhash64,
)

from spokeline.operators.harmonize import union_by_name
from spokeline.operators.lookup import lookup, get_rows_per_task
from spokeline.storage import checkpoint_with_totals

# Maps a group's value count to the target rank (one-based, in ascending order).
RankFunction = Callable[[Column], Column]

# Number of sub-buckets used to split a bucket that is too large for one task.
_NUM_SUB_BUCKETS = 4096


def lower_median(count: Column) -> Column:
    """Return the rank of the median, using the lower middle value when ``count`` is even."""
    return ceil(count / 2)


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, RankFunction],
    resolution: float = 1.0,
) -> DataFrame:
    """Return each group's ``value_count`` and the value at each named rank, ignoring nulls.

    Values are counted in buckets of width ``resolution``, so a task processes a group's histogram
    rather than its rows. If a target rank falls among distinct values within a bucket, later
    passes refine only that bucket. The resolution affects performance only: one pass is enough
    when it matches the precision at which the values are usually recorded.
    """
    values = df.select(
        *keys,
        col(value_col).alias("value"),
        rint(col(value_col) / resolution).alias("bucket"),
    )
    targets = (
        struct(lit(name).alias("statistic"), rank_fn(col("value_count")).alias("place"))
        for name, rank_fn in rank_fns.items()
    )
    buckets = _build_histogram(values, keys, "bucket").withColumnRenamed(
        "total", "value_count"
    )
    buckets = buckets.select("*", inline(array(*targets)))

    results = []
    is_unresolved = col("found").isNull()
    while True:
        located, totals = checkpoint_with_totals(
            _locate_ranks(buckets), open=count_if(is_unresolved)
        )
        results.append(located.select(*keys, "value_count", "statistic", "found"))
        if not totals.open:
            break
        buckets = _refine_buckets(
            values, keys, located.where(is_unresolved).drop("found")
        )

    def pivot_statistic(name: str) -> Column:
        return F.max(when(col("statistic") == name, col("found"))).alias(name)

    return (
        union_by_name(results)
        .groupBy(*keys, "value_count")
        .agg(*map(pivot_statistic, rank_fns))
    )


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bucket_col: str
) -> DataFrame:
    """Compute each bucket's count (``size``), minimum (``low``) and maximum (``high``).

    ``before`` counts the values in preceding buckets, and ``total`` those in the whole group.
    """
    bucket_stats = values.groupBy(*keys, bucket_col).agg(
        F.count("value").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    # Lead with a hash: Spark sorts numbers much faster than strings with a common prefix.
    window = Window.partitionBy("_group_hash", *keys).orderBy(bucket_col)
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    size = col("size")
    return (
        bucket_stats.withColumn("_group_hash", xxhash64(lit(0), *keys))
        .withColumns(
            {
                "before": F.sum(size).over(running) - size,
                "total": F.sum(size).over(full),
            }
        )
        .drop("_group_hash")
    )


def _locate_ranks(buckets: DataFrame) -> DataFrame:
    """Find the bucket containing each target rank and make ``place`` relative to that bucket.

    ``found`` is the value at that rank, or null if the bucket's bounds don't determine it.
    """
    size, low, high, rank = map(col, ("size", "low", "high", "place"))
    matched = buckets.withColumn("place", rank - col("before")).where(
        rank.between(1, size)
    )
    resolved_value = when((low == high) | (rank == 1), low).when(rank == size, high)
    return matched.withColumn("found", resolved_value).drop("before")


def _refine_buckets(
    values: DataFrame, keys: Sequence[str], unresolved: DataFrame
) -> DataFrame:
    """Build a histogram of each unresolved bucket by distinct value, or by sub-bucket if large."""
    value, low, high = map(col, ("value", "low", "high"))
    candidates = lookup(values, unresolved, [*keys, "bucket"]).where(
        value.between(low, high)
    )
    is_oversized = col("size") > get_rows_per_task(values.sparkSession)
    sub_bucket = coalesce(
        when(is_oversized, width_bucket(value, low, high, _NUM_SUB_BUCKETS)), value
    )
    group_cols = [*keys, "bucket", "value_count", "statistic", "place"]
    return _build_histogram(
        candidates.withColumn("part", sub_bucket), group_cols, "part"
    ).drop("part", "total")
