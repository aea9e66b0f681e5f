"""Classify riders as casual or member from trip time, start station, bike type and pace."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    exp,
    lit,
    log,
    map_from_arrays,
    try_element_at,
    when,
    width_bucket,
    zeroifnull,
)

from spokeline.functions.dates import is_weekend, utc_hour
from spokeline.functions.geometry import trip_distance_m
from spokeline.models.duration import LOOP_M
from spokeline.operators.lookup import Measured, lookup, materialize
from spokeline.storage import checkpoint, checkpoint_with_totals

_FEATURE_COLUMNS = ("time_trait", "bike_trait", "pace_trait", "station_trait")
_UNKNOWN = "unknown"
# Prior weight, in trips, for smoothing a station's casual rate toward the network-wide rate.
_PRIOR_TRIPS = 100
# Approximate unlocking and docking overhead, expressed as an equivalent riding distance.
_HANDLING_M = 170


def is_casual() -> Column:
    """Return the label, or null unless ``member_casual`` is exactly ``casual`` or ``member``."""
    rider_type = col("member_casual")
    return when(rider_type.isin("casual", "member"), rider_type == "casual")


@dataclass(frozen=True)
class RiderTypeModel:
    """A logistic regression over bucketized trip features, any of which may be missing.

    ``weights`` maps each feature and value to its contribution to the log odds of a casual rider.
    """

    intercept: float
    weights: dict[str, dict[str, float]]
    stations: Measured

    @classmethod
    def fit(cls, trips: DataFrame) -> RiderTypeModel | None:
        """Fit the model on the prepared trips that have a label, or return None if none do.

        Trips with the same features and label are aggregated into one weighted example, so the
        size of the solver's input depends on the number of buckets, not the number of trips.
        """
        labelled = trips.withColumn("label", is_casual().cast("double")).dropna(
            subset=["label"]
        )
        counts, totals = checkpoint_with_totals(
            labelled.groupBy("start_station_id").agg(
                F.sum("label").alias("casual"), count("*").alias("trips")
            ),
            share=F.sum("casual") / F.sum("trips"),
        )
        if totals.share is None:
            return None
        smoothed_rate = (col("casual") + _PRIOR_TRIPS * totals.share) / (
            col("trips") + _PRIOR_TRIPS
        )
        station_feature = _bucketize(smoothed_rate, 0.05).alias("station_trait")
        stations = materialize(counts.select("start_station_id", station_feature))
        examples = (
            _with_features(labelled, stations)
            .groupBy(*_FEATURE_COLUMNS, "label")
            .count()
        )
        return cls(*_fit_logistic_regression(examples), stations)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``casual_probability`` to prepared trips. Unseen feature values get zero weight."""
        log_odds = lit(self.intercept)
        for feature, weights in self.weights.items():
            weight_map = map_from_arrays(
                lit(list(weights)), lit(list(weights.values()))
            )
            log_odds += zeroifnull(try_element_at(weight_map, feature))
        probability = (1 / (1 + exp(-log_odds))).alias("casual_probability")
        return _with_features(trips, self.stations).select(*trips.columns, probability)


def _fit_logistic_regression(
    examples: DataFrame,
) -> tuple[float, dict[str, dict[str, float]]]:
    tokens = array(
        *(concat_ws("=", lit(feature), feature) for feature in _FEATURE_COLUMNS)
    )
    examples = checkpoint(examples.select(tokens.alias("words"), "label", "count"))
    vectorizer = CountVectorizer(inputCol="words", outputCol="features").fit(examples)
    # This solver uses a line search. Plain Newton steps diverge on such skewed sample weights.
    estimator = LogisticRegression(family="binomial", weightCol="count", regParam=3e-3)
    model = estimator.fit(vectorizer.transform(examples))
    weights = {feature: {} for feature in _FEATURE_COLUMNS}
    for token, weight in zip(
        vectorizer.vocabulary, model.coefficients.toArray().tolist()
    ):
        feature, value = token.split("=")
        weights[feature][value] = weight
    return model.intercept, weights


def _with_features(trips: DataFrame, stations: Measured) -> DataFrame:
    distance = col("_distance")
    duration = col("tripduration")
    bike_type = when(col("rideable_type") == "electric_bike", "electric").otherwise(
        "pedal"
    )
    hour = utc_hour("started_at").cast("string")
    loop_duration = concat(lit("loop"), _bucketize(log(duration), 1.0))
    pace = concat(
        bike_type, _bucketize(log(duration / (distance + _HANDLING_M)), 0.125)
    )
    features = {
        "time_trait": when(is_weekend("start_date"), "weekend").otherwise(hour),
        "bike_trait": bike_type,
        "pace_trait": when(distance < LOOP_M, loop_duration).otherwise(pace),
    }
    return (
        lookup(trips, stations, ["start_station_id"], "left")
        .withColumn("_distance", trip_distance_m())
        .withColumns(features)
        .fillna(_UNKNOWN, _FEATURE_COLUMNS)
    )


def _bucketize(value: Column, width: float, buckets_per_side: int = 20) -> Column:
    """Return the bucket id as a string, using buckets centred on zero plus two overflow buckets."""
    bound = lit(width * buckets_per_side)
    return width_bucket(value, -bound, bound, 2 * buckets_per_side).cast("string")
