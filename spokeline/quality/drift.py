"""Measure distribution drift to check that months, and their source layouts, are comparable."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    spark_partition_id,
    stack,
    trunc,
    try_divide,
    when,
)

from spokeline.operators.lookup import lookup
from spokeline.storage import checkpoint

NUMERIC_COLUMNS = ("tripduration", "age")
CATEGORICAL_COLUMNS = (
    "start_station_id",
    "end_station_id",
    "rideable_type",
    "member_casual",
    "gender",
)
_DISTRIBUTION_KEY = ("month_start", "column_name")


def monthly_drift(trips: DataFrame) -> DataFrame:
    """Compute each column's distribution drift from the previous month with trips.

    ``distance``, from 0 to 1, is the Kolmogorov-Smirnov statistic for numeric columns and the total
    variation distance for categorical ones. It is null if either month has only nulls. The prepared
    trips are scanned once and aggregated to counts per month and value.
    """
    counts = checkpoint(_value_counts(trips))
    monthly_totals = counts.groupBy(*_DISTRIBUTION_KEY).agg(
        F.sum("count").alias("value_count")
    )
    # Each window partition holds only one row per month.
    month_window = Window.partitionBy("column_name").orderBy("month_start")
    lag_columns = {
        "previous_month_start": lag("month_start").over(month_window),
        "previous_count": lag("value_count").over(month_window),
    }
    month_pairs = checkpoint(monthly_totals.withColumns(lag_columns).dropna())

    # Negate the previous month's total, so that summing a pair's shares gives their difference.
    stack_expr = stack(
        lit(2),
        "month_start",
        "value_count",
        "previous_month_start",
        -col("previous_count"),
    )
    signed_totals = month_pairs.select(
        *_DISTRIBUTION_KEY, stack_expr.alias("seen_in", "signed_total")
    )
    counts_with_totals = lookup(
        counts.withColumnRenamed("month_start", "seen_in"),
        signed_totals,
        ["seen_in", "column_name"],
    )
    share_delta = F.sum(try_divide("count", "signed_total")).alias("change")
    deltas = counts_with_totals.groupBy(*_DISTRIBUTION_KEY, "number", "text").agg(
        share_delta
    )

    is_comparable = (col("value_count") > 0) & (col("previous_count") > 0)
    return month_pairs.join(
        _compute_drift_distances(deltas), list(_DISTRIBUTION_KEY)
    ).select(
        *_DISTRIBUTION_KEY,
        "previous_month_start",
        "value_count",
        "previous_count",
        when(is_comparable, least("distance", lit(1.0))).alias("distance"),
    )


def _value_counts(trips: DataFrame) -> DataFrame:
    """Count values per month and column. Nulls get a zero count, so every month has every column."""
    stack_args = [
        expr
        for name in NUMERIC_COLUMNS
        for expr in (lit(name), col(name).cast("double"), lit(None))
    ]
    stack_args += [
        expr
        for name in CATEGORICAL_COLUMNS
        for expr in (lit(name), lit(None), col(name))
    ]
    stack_expr = stack(
        lit(len(NUMERIC_COLUMNS + CATEGORICAL_COLUMNS)), *stack_args
    ).alias("column_name", "number", "text")
    unpivoted_df = trips.select(
        trunc("start_date", "month").alias("month_start"), stack_expr
    )
    non_null_count = count_if(isnotnull("number") | isnotnull("text")).alias("count")
    return unpivoted_df.groupBy(*_DISTRIBUTION_KEY, "number", "text").agg(
        non_null_count
    )


def _compute_drift_distances(deltas: DataFrame) -> DataFrame:
    """Compute distances from running sums per range partition, so no task sorts a whole month."""
    partitioned_df = deltas.repartitionByRange(*_DISTRIBUTION_KEY, "number", "text")
    ranges = checkpoint(partitioned_df.withColumn("range", spark_partition_id()))
    running_sum = F.sum("change").over(
        Window.partitionBy(*_DISTRIBUTION_KEY, "range").orderBy("number")
    )
    range_stats = (
        ranges.withColumn("running", running_sum)
        .groupBy(*_DISTRIBUTION_KEY, "range")
        .agg(
            F.sum("change").alias("change"),
            F.sum(F.abs("change")).alias("variation"),
            F.min("running").alias("lowest"),
            F.max("running").alias("highest"),
        )
    )
    prefix_sum = F.sum("change").over(
        Window.partitionBy(*_DISTRIBUTION_KEY).orderBy("range")
    ) - col("change")
    cdf_gap = greatest(
        F.abs(prefix_sum + col("lowest")), F.abs(prefix_sum + col("highest"))
    )
    is_numeric = col("column_name").isin(*NUMERIC_COLUMNS)
    distance = when(is_numeric, F.max("gap")).otherwise(F.sum("variation") / 2)
    return (
        range_stats.withColumn("gap", cdf_gap)
        .groupBy(*_DISTRIBUTION_KEY)
        .agg(distance.alias("distance"))
    )
