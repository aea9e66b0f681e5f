"""Estimate station positions from the coordinates recorded on trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from spokeline.functions.geometry import is_valid, point
from spokeline.operators.lookup import lookup, materialize
from spokeline.operators.prepare import sightings
from spokeline.operators.quantiles import lower_median, order_statistics

_AXES = ("lat", "lng")
# About ten centimetres, finer than GPS receivers report.
_RESOLUTION_DEGREES = 1e-6


def station_positions(trips: DataFrame) -> DataFrame:
    """Return the median ``lat`` and ``lng`` and the count of each station's valid trip endpoints."""
    endpoints = sightings(trips).where(
        col("station_id").isNotNull() & is_valid(point())
    )
    medians = order_statistics(
        endpoints.unpivot("station_id", list(_AXES), "axis", "degrees"),
        ["station_id", "axis"],
        "degrees",
        {"median": lower_median},
        _RESOLUTION_DEGREES,
    )
    return medians.groupBy("station_id", col("value_count").alias("points")).agg(
        *(F.max(when(col("axis") == axis, col("median"))).alias(axis) for axis in _AXES)
    )


def backfill_coordinates(trips: DataFrame, positions: DataFrame) -> DataFrame:
    """Fill missing start and end coordinates from the corresponding station's position."""
    position_lookup = materialize(positions.select("station_id", *_AXES))
    for side in ("start", "end"):
        join_key = f"{side}_station_id"
        joined = lookup(
            trips,
            position_lookup.select(*_AXES, **{join_key: "station_id"}),
            [join_key],
            "left",
        )
        filled_cols = {
            f"{side}_{axis}": coalesce(f"{side}_{axis}", axis) for axis in _AXES
        }
        trips = joined.withColumns(filled_cols).drop(*_AXES)
    return trips
