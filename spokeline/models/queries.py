"""Queries that run the models on the trip tables in a data directory.

Predictive models are trained on all but the last two weeks and return their predictions for that
holdout period alongside the actual values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokeline.models.anomalies import score_trips
from spokeline.models.demand import backtest, count_daily_departures
from spokeline.models.destination import DestinationModel
from spokeline.models.duration import DurationModel, filter_measurable_trips
from spokeline.models.holdout import split_trips_with_coordinates, split_by_date
from spokeline.models.rider_type import RiderTypeModel, is_casual
from spokeline.models.scorecard import scorecard
from spokeline.models.station_clusters import cluster_stations
from spokeline.operators.prepare import ROUTE_KEY, filter_known_routes, prepare
from spokeline.sources.tables import read_prepared_trips, read_trips
from spokeline.storage import checkpoint


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out trip durations from coordinates, start time, bike type and rider type."""
    split = split_trips_with_coordinates(prepare(read_trips(spark, data_dir)))
    model = DurationModel.fit(split.earlier)
    predictions = _predict(
        model, filter_measurable_trips(split.held_out), "predicted_duration"
    )
    return predictions.select(
        "ride_id", "started_at", "tripduration", "predicted_duration"
    )


def rider_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out trip was taken by a casual rider."""
    split = split_trips_with_coordinates(prepare(read_trips(spark, data_dir)))
    predictions = _predict(
        RiderTypeModel.fit(split.earlier), split.held_out, "casual_probability"
    )
    label = is_casual().alias("is_casual")
    return predictions.select("ride_id", "started_at", label, "casual_probability")


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily departures per station for the holdout period."""
    daily_departures = checkpoint(
        count_daily_departures(read_prepared_trips(spark, data_dir))
    )
    return backtest(split_by_date(daily_departures))


def destination_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three most likely end stations for each held-out trip."""
    split = split_by_date(read_prepared_trips(spark, data_dir))
    predictions = DestinationModel.fit(split.earlier).predict(
        filter_known_routes(split.held_out)
    )
    return predictions.select("ride_id", "started_at", *ROUTE_KEY, "predicted_stations")


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each predictive model's error on the last two weeks with a naive baseline."""
    return scorecard(read_trips(spark, data_dir))


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their hourly departure profile."""
    return cluster_stations(read_prepared_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's anomaly score and label outliers with a finding, such as a lost bike."""
    return score_trips(read_trips(spark, data_dir)).select(
        "layout",
        "ride_id",
        "started_at",
        *ROUTE_KEY,
        "tripduration",
        "typical_duration",
        "anomaly_score",
        "finding",
    )


def _predict(
    model: DurationModel | RiderTypeModel | None, trips: DataFrame, prediction_col: str
) -> DataFrame:
    """Return the model's predictions, or an empty DataFrame if there was no training data."""
    if model is None:
        return trips.limit(0).withColumn(prediction_col, lit(None).cast("double"))
    return model.predict(trips)
