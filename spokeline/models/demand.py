"""Top-down forecasting of daily departures per station.

Daily counts for a single station are too noisy to extrapolate, but the network's weekly seasonality
and each station's share are stable. The network total is forecast first, then split by station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    get,
    least,
    lit,
    median,
    sequence,
    when,
)

from spokeline.functions.dates import is_weekend
from spokeline.models.holdout import HoldoutSplit
from spokeline.operators.lookup import lookup, materialize
from spokeline.operators.ranking import top_k_per_group
from spokeline.storage import checkpoint_with_totals

# The network level for each day of the week is the median over this many recent weeks, which is
# robust to outliers such as storms.
_LEVEL_WEEKS = 3
# Time decay for station shares: data this many days before the forecast gets 1/4 of the weight.
_MEMORY_DAYS = 60
# Prior weight, in trips, that shrinks a station's weekend or weekday factor towards 1.
_PRIOR_TRIPS = 20


def count_daily_departures(trips: DataFrame) -> DataFrame:
    """Count prepared trips as ``departures`` per start station and date, including null keys."""
    return trips.groupBy("start_station_id", "start_date").agg(
        count("*").alias("departures")
    )


def forecast_departures(
    history: DataFrame, first_date: Column, last_date: Column
) -> DataFrame:
    """Forecast ``predicted_trips`` per station and date from materialized daily departures."""
    history = history.dropna(subset=["start_station_id", "start_date"])
    daily_totals = materialize(
        history.groupBy("start_date").agg(F.sum("departures").alias("day_total"))
    )
    levels = _estimate_weekday_levels(daily_totals.rows)
    # Cap each date at a typical busy day's volume to limit spikes from events or duplicate loads.
    damping = least(max(levels) / col("day_total"), lit(1.0))
    time_decay = (1 + datediff(first_date, "start_date") / _MEMORY_DAYS) ** -2
    weight = col("departures") * damping * time_decay
    on_weekend = is_weekend("start_date")
    stations, totals = checkpoint_with_totals(
        lookup(history, daily_totals, ["start_date"])
        .groupBy("start_station_id")
        .agg(
            F.sum(when(on_weekend, weight).otherwise(0)).alias("weekends"),
            F.sum(when(on_weekend, 0).otherwise(weight)).alias("weekdays"),
        ),
        weekends=F.sum("weekends"),
        weekdays=F.sum("weekdays"),
    )
    weekend_total = lit(totals.weekends)
    weekday_total = lit(totals.weekdays)

    share = (col("weekends") + col("weekdays")) / (weekend_total + weekday_total)
    observed = when(on_weekend, col("weekends")).otherwise(col("weekdays"))
    expected = share * when(on_weekend, weekend_total).otherwise(weekday_total)
    day_type_factor = (observed + _PRIOR_TRIPS) / (expected + _PRIOR_TRIPS)
    level = get(lit(levels), F.weekday("start_date"))
    station_dates = stations.withColumn(
        "start_date", explode(sequence(first_date, last_date))
    )
    return station_dates.select(
        "start_station_id",
        "start_date",
        (level * share * day_type_factor).alias("predicted_trips"),
    )


def backtest(split: HoldoutSplit) -> DataFrame:
    """Forecast daily departures for the holdout period and add ``actual_trips`` for comparison."""
    forecast = forecast_departures(split.earlier, split.first_date, split.last_date)
    join_keys = ["start_station_id", "start_date"]
    actual = coalesce("departures", lit(0)).alias("actual_trips")
    return forecast.join(split.held_out, join_keys, "left").select(
        *join_keys, actual, "predicted_trips"
    )


def _estimate_weekday_levels(daily_totals: DataFrame) -> list[float]:
    """Estimate departures for Monday to Sunday, imputing missing days with the mean of the rest."""
    by_weekday = daily_totals.withColumn("weekday", F.weekday("start_date"))
    recent = top_k_per_group(
        by_weekday, ["weekday"], [desc("start_date")], _LEVEL_WEEKS
    )
    levels = dict(recent.groupBy("weekday").agg(median("day_total")).collect())
    mean = sum(levels.values()) / max(len(levels), 1)
    return [levels.get(weekday, mean) for weekday in range(7)]
