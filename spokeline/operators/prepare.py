"""Columns and views derived from canonical trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, lit, month, when, year

from spokeline.functions.dates import utc_date

# Ages are computed as of this year regardless of trip date; only its files include birth years.
AGE_REFERENCE_YEAR = 2019
# Ages outside these bounds come from mistyped birth years.
MIN_AGE, MAX_AGE = 16, 100

ROUTE_KEY = ("start_station_id", "end_station_id")


def prepare(trips: DataFrame, as_of_year: int = AGE_REFERENCE_YEAR) -> DataFrame:
    """Add start_date, end_date, the month, year and day of start_date, and the rider's age."""
    with_dates = trips.withColumns(
        {"start_date": utc_date("started_at"), "end_date": utc_date("ended_at")}
    )
    return with_dates.withColumns(
        {
            "month": month("start_date"),
            "year": year("start_date"),
            "day": dayofmonth("start_date"),
            "age": (as_of_year - col("birthyear").cast("bigint")).try_cast("int"),
        }
    )


def sightings(trips: DataFrame) -> DataFrame:
    """Unpivot each trip into departure and arrival rows with station, timestamp and coordinates.

    Uses a union rather than an explode: the branches read different columns, and Spark prunes each
    to the columns used downstream.
    """

    def select_endpoint(prefix: str, timestamp_col: str) -> DataFrame:
        return trips.select(
            lit(prefix == "start").alias("is_departure"),
            col(timestamp_col).alias("seen_at"),
            *(
                col(f"{prefix}_{name}").alias(name)
                for name in ("station_id", "station_name", "lat", "lng")
            ),
        )

    return select_endpoint("start", "started_at").unionByName(
        select_endpoint("end", "ended_at")
    )


def filter_known_routes(trips: DataFrame) -> DataFrame:
    """Keep trips that have both a start and an end station, including round trips."""
    return trips.dropna(subset=list(ROUTE_KEY))


def nullify_nonpositive_durations(trips: DataFrame) -> DataFrame:
    """Set zero and negative durations to null so that aggregates ignore them.

    A filter would be pushed down to the scan along with the parsing expressions, parsing twice.
    """
    duration = col("tripduration")
    return trips.withColumn("tripduration", when(duration > 0, duration))
