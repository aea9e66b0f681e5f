"""Measure how many trips each standard report includes and excludes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, isnull, lit, when

from spokeline.operators.prepare import MAX_AGE, MIN_AGE
from spokeline.operators.ranking import RECENT_DAYS, last_start_date
from spokeline.reports.standard import GENDERS, MIN_TRIPS_PER_AGE
from spokeline.storage import checkpoint_with_totals


def report_coverage(trips: DataFrame) -> DataFrame:
    """Count prepared trips per ``report`` and ``outcome``, which is ``used`` or an exclusion reason.

    A trip is counted under the first matching reason, so each report's shares sum to 1.
    """
    gender = col("gender")
    age = col("age")
    count = col("count")
    is_reported_gender = gender.isin(*GENDERS)
    is_valid_age = age.between(MIN_AGE, MAX_AGE)
    # These dimensions produce at most about a thousand groups per date.
    dimensions = {
        "no_duration": when(isnull("tripduration"), "no_duration"),
        "no_station": when(isnull("start_station_id"), "no_start_station"),
        "no_gender": when(gender.isNull(), "no_gender").when(
            ~is_reported_gender, "other_gender"
        ),
        "no_age": when(age.isNull(), "no_age").when(~is_valid_age, "implausible_age"),
        "age": when(is_valid_age, age),
    }
    group_counts, totals = checkpoint_with_totals(
        trips.withColumns(dimensions).groupBy("start_date", *dimensions).count(),
        trips=F.sum(count),
    )

    is_before_cutoff = col("start_date") < date_sub(
        last_start_date(group_counts), RECENT_DAYS
    )
    date_reason = when(isnull("start_date"), "no_start_date").when(
        is_before_cutoff, "too_early"
    )
    is_rare_age = F.sum(count).over(Window.partitionBy("age")) < MIN_TRIPS_PER_AGE
    exclusions = {
        "average_trip_duration_per_day": ["no_duration"],
        "trips_per_day": [],
        "most_popular_starting_station_per_month": ["no_station"],
        "top_3_stations_last_two_weeks": [date_reason, "no_station"],
        "gender_trip_duration_analysis": ["no_gender"],
        "top_ages_longest_shortest_trips": ["no_age", when(is_rare_age, "rare_age")],
    }
    outcomes = {
        report: coalesce(*reasons, lit("used"))
        for report, reasons in exclusions.items()
    }
    return (
        group_counts.withColumns(outcomes)
        .unpivot("count", list(outcomes), "report", "outcome")
        .groupBy("report", "outcome")
        .agg(
            F.sum(count).alias("trip_count"),
            (F.sum(count) / lit(totals.trips)).alias("share"),
        )
    )
