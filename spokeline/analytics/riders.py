"""Comparisons between groups of riders. All functions take prepared trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from spokeline.operators.prepare import MAX_AGE, MIN_AGE
from spokeline.operators.tally import mean_duration, aggregate_trip_stats

# Raw labels for each rider type, as (older layout, newer layout).
RIDER_TYPE_ALIASES = {
    "member": ("subscriber", "member"),
    "casual": ("customer", "casual"),
}


def rider_type(raw_label: Column) -> Column:
    """Map to ``member``, ``casual`` or ``unknown``, ignoring ASCII case and surrounding spaces."""
    matches = (
        when(raw_label.rlike(rf"^ *+(?i:{'|'.join(aliases)}) *+\z"), normalized_type)
        for normalized_type, aliases in RIDER_TYPE_ALIASES.items()
    )
    return coalesce(*matches, lit("unknown"))


def rider_types_by_month(trips: DataFrame) -> DataFrame:
    """Compute the monthly trip count, share of trips and mean duration for each rider type."""
    # Pre-aggregate by raw label so that it is normalized once per month rather than once per trip.
    label_stats = aggregate_trip_stats(trips, "year", "month", "member_casual")
    normalized_type = rider_type(col("member_casual")).alias("rider_type")
    type_stats = aggregate_trip_stats(label_stats, "year", "month", normalized_type)
    share = col("trip_count") / F.sum("trip_count").over(
        Window.partitionBy("year", "month")
    )
    return type_stats.select(
        "year",
        "month",
        "rider_type",
        "trip_count",
        share.alias("share"),
        mean_duration(),
    )


def gender_gap_by_age_band(trips: DataFrame, band_years: int = 10) -> DataFrame:
    """Compute female minus male mean duration per age band, with its standard error."""
    age = col("age")
    valid_trips = trips.where(
        age.between(MIN_AGE, MAX_AGE) & col("gender").isin("Male", "Female")
    )

    def build_duration_aggs(gender: str) -> list[Column]:
        duration = when(col("gender") == gender, col("tripduration"))
        agg_fns = {"count": count, "avg": avg, "variance": var_samp}
        return [
            agg_fn(duration).alias(f"{gender.lower()}_{name}")
            for name, agg_fn in agg_fns.items()
        ]

    age_band = (age - age % band_years).alias("age_band")
    band_stats = valid_trips.groupBy(age_band).agg(
        *build_duration_aggs("Male"), *build_duration_aggs("Female")
    )
    male_se_squared, female_se_squared = (
        try_divide(f"{g}_variance", f"{g}_count") for g in ("male", "female")
    )
    return band_stats.where(col("male_count") + col("female_count") > 0).select(
        "age_band",
        "male_count",
        "female_count",
        "male_avg",
        "female_avg",
        (col("female_avg") - col("male_avg")).alias("gap"),
        sqrt(male_se_squared + female_se_squared).alias("gap_std_error"),
    )
