"""Predict a trip's duration from the features available when it is planned."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    rint,
    sqrt,
    when,
)

from spokeline.analytics.riders import rider_type
from spokeline.functions.dates import is_weekend, utc_hour
from spokeline.functions.geometry import is_valid, point, trip_distance_m
from spokeline.storage import checkpoint_with_totals

# A trip that ends this close to its start is a round trip, so its distance is uninformative.
LOOP_M = 30
# Knots of the piecewise linear spline that relates distance to duration.
_KNOTS_M = (LOOP_M, 100, 300, 1000, 3000)
_RUSH_HOURS = (7, 8, 16, 17)


@dataclass(frozen=True)
class DurationModel:
    """A linear regression of log duration, so that multi-day outliers don't dominate the fit."""

    intercept: float
    coefficients: list[float]
    log_range: list[float]

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel | None:
        """Fit on prepared trips with valid durations and coordinates, or return None if none exist.

        Trips with identical features are first aggregated into one example, so the solver gets a
        few thousand rows regardless of input size. Each example is weighted by the square root of
        its trip count, so a heavily duplicated trip can't dominate the fit.
        """
        examples, label_range = checkpoint_with_totals(
            filter_measurable_trips(trips)
            .groupBy(*_base_features())
            .agg(
                avg(log("tripduration")).alias("label"),
                sqrt(count("*")).alias("weight"),
            ),
            shortest=F.min("label"),
            longest=F.max("label"),
        )
        if label_range.shortest is None:
            return None
        estimator = LinearRegression(weightCol="weight", regParam=1e-3, solver="normal")
        model = estimator.fit(
            examples.withColumn("features", array_to_vector(array(*_features())))
        )
        coefficients = model.coefficients.toArray().tolist()
        return cls(
            model.intercept, coefficients, [label_range.shortest, label_range.longest]
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_duration`` in seconds to prepared trips (null for invalid coordinates)."""
        log_min, log_max = map(lit, self.log_range)
        terms = (
            feature * weight for feature, weight in zip(_features(), self.coefficients)
        )
        seconds = exp(least(greatest(sum(terms, self.intercept), log_min), log_max))
        predicted = when(col("log_distance").isNotNull(), seconds).alias(
            "predicted_duration"
        )
        return trips.select("*", *_base_features()).select(*trips.columns, predicted)


def filter_measurable_trips(trips: DataFrame) -> DataFrame:
    """Return the trips with a positive duration and valid start and end coordinates."""
    has_valid_coordinates = is_valid(point("start_")) & is_valid(point("end_"))
    return trips.where(has_valid_coordinates & (col("tripduration") > 0))


def _base_features() -> list[Column]:
    return [
        (rint(20 * log1p(trip_distance_m())) / 20).alias("log_distance"),
        col("rideable_type").eqNullSafe("electric_bike").alias("is_electric"),
        (rider_type(col("member_casual")) == "casual").alias("by_casual_rider"),
        is_weekend("start_date").alias("on_weekend"),
        utc_hour("started_at").isin(*_RUSH_HOURS).alias("in_rush_hour"),
    ]


def _features() -> list[Column]:
    log_distance = col("log_distance")
    on_weekend = col("on_weekend")
    is_round_trip = log_distance < math.log(LOOP_M)
    hinge_features = [
        greatest(log_distance - math.log(knot), lit(0)) for knot in _KNOTS_M
    ]
    flags = [is_round_trip, on_weekend, col("in_rush_hour") & ~on_weekend]
    for name in ("is_electric", "by_casual_rider"):
        flags += [col(name) & is_round_trip, col(name) & ~is_round_trip]
    return [*hinge_features, *(when(flag, 1.0).otherwise(0.0) for flag in flags)]
