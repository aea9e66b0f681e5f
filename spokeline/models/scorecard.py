"""Evaluate the predictive models against naive baselines on held-out days."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    log,
    percentile_approx,
    try_divide,
)

from spokeline.models.demand import backtest, count_daily_departures
from spokeline.models.destination import DestinationModel
from spokeline.models.duration import DurationModel, filter_measurable_trips
from spokeline.models.holdout import (
    HoldoutSplit,
    split_trips_with_coordinates,
    split_by_date,
)
from spokeline.models.rider_type import RiderTypeModel, is_casual
from spokeline.operators.harmonize import union_by_name
from spokeline.operators.prepare import ROUTE_KEY, filter_known_routes, prepare
from spokeline.storage import checkpoint, spill

_USED_COLUMNS = (
    *("layout", "rideable_type", "member_casual", "birthyear", *ROUTE_KEY),
    *(
        "started_at",
        "ended_at",
        "tripduration",
        "start_lat",
        "start_lng",
        "end_lat",
        "end_lng",
    ),
)


def scorecard(trips: DataFrame) -> DataFrame:
    """Return the mean ``error`` and ``baseline_error`` per ``model`` over its held-out ``cases``.

    Lower is better for every ``metric``. Each model uses the same split and training as when run
    standalone. Models without training or test data are omitted. ``trips`` must be canonical trips
    with a ``layout`` column, and is scanned only once.
    """
    trips = prepare(spill(trips.select(*_USED_COLUMNS)))
    geo_split = split_trips_with_coordinates(trips)
    daily_split = split_by_date(checkpoint(count_daily_departures(trips)))
    full_split = split_by_date(trips)
    results = (
        _evaluate_duration(geo_split),
        _evaluate_rider_type(geo_split),
        _evaluate_destination(full_split),
        _evaluate_demand(daily_split),
    )
    return union_by_name(df for df in results if df is not None).where(col("cases") > 0)


def _evaluate_duration(split: HoldoutSplit) -> DataFrame | None:
    """Evaluate the duration model, using the median duration as the baseline."""
    if (model := DurationModel.fit(split.earlier)) is None:
        return None
    median = (
        filter_measurable_trips(split.earlier)
        .agg(percentile_approx("tripduration", 0.5))
        .scalar()
    )
    predictions = model.predict(filter_measurable_trips(split.held_out)).withColumn(
        "baseline", median
    )

    def absolute_log_error(prediction: Column) -> Column:
        return F.abs(log(prediction / col("tripduration")))

    return _build_scorecard_row(
        "duration",
        "absolute log error",
        predictions,
        "predicted_duration",
        absolute_log_error,
    )


def _evaluate_rider_type(split: HoldoutSplit) -> DataFrame | None:
    """Evaluate the rider type model, using the overall casual rate as the baseline."""
    if (model := RiderTypeModel.fit(split.earlier)) is None:
        return None
    label = is_casual().cast("double")
    casual_rate = split.earlier.agg(avg(label)).scalar()
    predictions = model.predict(split.held_out.where(label.isNotNull())).withColumn(
        "baseline", casual_rate
    )

    def squared_error(prediction: Column) -> Column:
        return (prediction - label) ** 2

    return _build_scorecard_row(
        "rider_type", "Brier score", predictions, "casual_probability", squared_error
    )


def _evaluate_destination(split: HoldoutSplit) -> DataFrame | None:
    """Evaluate the destination model, using the most frequent end stations as the baseline."""
    model = DestinationModel.fit(split.earlier)
    if not model.favourites:
        return None
    predictions = model.predict(filter_known_routes(split.held_out)).withColumn(
        "baseline", lit(model.favourites)
    )

    def top_k_error(prediction: Column) -> Column:
        return (~array_contains(prediction, col("end_station_id"))).cast("double")

    return _build_scorecard_row(
        "destination", "share missed", predictions, "predicted_stations", top_k_error
    )


def _evaluate_demand(split: HoldoutSplit) -> DataFrame:
    """Evaluate the demand model, using mean departures per station and calendar day as baseline."""
    num_days = datediff(split.first_date, F.min("start_date"))
    station_days = count_distinct("start_station_id") * num_days
    mean = (
        split.earlier.dropna()
        .agg(try_divide(F.sum("departures"), station_days))
        .scalar()
    )
    predictions = backtest(split).withColumn("baseline", mean)

    def absolute_error(prediction: Column) -> Column:
        return F.abs(prediction - col("actual_trips"))

    return _build_scorecard_row(
        "demand", "absolute error", predictions, "predicted_trips", absolute_error
    )


def _build_scorecard_row(
    model_name: str,
    metric_name: str,
    predictions: DataFrame,
    prediction_col: str,
    error_fn: Callable[[Column], Column],
) -> DataFrame:
    return predictions.agg(
        lit(model_name).alias("model"),
        lit(metric_name).alias("metric"),
        count("*").alias("cases"),
        avg(error_fn(col(prediction_col))).alias("error"),
        avg(error_fn(col("baseline"))).alias("baseline_error"),
    )
