"""Trip anomaly scoring to detect lost bikes, false starts and faulty docks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log2,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from spokeline.functions.geometry import trip_distance_m
from spokeline.operators.lookup import Measured, lookup, materialize
from spokeline.operators.prepare import ROUTE_KEY

# Scores are in standard deviations. Trips at or above this threshold get a finding.
ALERT_SCORE = 4.0
FALSE_START_SECONDS = 60
LOST_BIKE_SECONDS = 6 * 3600
TOP_SPEED_KMH = 60

# Per-route count, sum and sum of squares of the log durations of valid rides.
_MOMENTS = ("rides", "logs", "squares")
# Route variance is shrunk towards the network's with a prior weight of this many trips, and has a
# lower bound.
_PRIOR_TRIPS = 5
_MIN_LOG_STDDEV = 0.2


def score_trips(trips: DataFrame) -> DataFrame:
    """Add ``typical_duration``, ``anomaly_score`` and ``finding`` (null below ALERT_SCORE).

    Baselines are computed from the canonical trips themselves in one aggregation. Each trip is
    compared with the other rides on its route, with shrinkage towards the network baseline for
    sparse routes. The score is the maximum across these signals:

    * ``too_slow``, ``too_fast``: the log duration is far from the baseline;
    * ``lost_bike``: the trip lasted six hours or more;
    * ``false_start``: the bike was returned to its start station within a minute;
    * ``faulty_dock``: a false start at a station with significantly more of them than expected;
    * ``impossible_speed``: the start and end coordinates are too far apart for the duration;
    * ``bad_record``: the duration is null, zero or negative.
    """
    duration, deviation, speed = map(col, ("tripduration", "deviation", "speed"))
    metrics = {
        "deviation": log(duration / col("typical_duration")) / col("spread"),
        "speed": try_divide(3.6 * trip_distance_m(), duration),
    }
    is_invalid = duration.isNull() | (duration <= 0)
    is_lost = duration >= LOST_BIKE_SECONDS
    at_faulty_dock = _is_false_start() & (col("dock_score") >= ALERT_SCORE)
    score = greatest(
        zeroifnull(F.abs(deviation)),
        when(is_invalid | is_lost | _is_false_start(), ALERT_SCORE),
        when(at_faulty_dock, col("dock_score")),
        when(speed > TOP_SPEED_KMH, ALERT_SCORE + log2(speed / TOP_SPEED_KMH)),
    )
    finding = (
        when(is_invalid, "bad_record")
        .when(at_faulty_dock, "faulty_dock")
        .when(_is_false_start(), "false_start")
        .when(speed > TOP_SPEED_KMH, "impossible_speed")
        .when(is_lost, "lost_bike")
        .when(deviation >= ALERT_SCORE, "too_slow")
        .when(deviation <= -ALERT_SCORE, "too_fast")
    )
    return (
        _with_baselines(trips)
        .withColumns(metrics)
        .select(
            *trips.columns,
            "typical_duration",
            score.alias("anomaly_score"),
            finding.alias("finding"),
        )
    )


def _with_baselines(trips: DataFrame) -> DataFrame:
    """Add ``typical_duration``, log-scale ``spread`` and the start station's ``dock_score``."""
    duration = col("tripduration")
    log_duration = col("own_log")
    is_valid_ride = (duration > FALSE_START_SECONDS) & (duration < LOST_BIKE_SECONDS)
    trips = trips.withColumn("own_log", when(is_valid_ride, log(duration)))
    # A null station ID is treated as a separate station.
    routes = materialize(
        trips.groupBy(*ROUTE_KEY).agg(
            count(log_duration).alias("rides"),
            F.sum(log_duration).alias("logs"),
            F.sum(log_duration * log_duration).alias("squares"),
            count_if(_is_false_start()).alias("false_starts"),
            count("*").alias("trips"),
        ),
        false_start_rate=F.sum("false_starts") / F.sum("trips"),
    )
    enriched = lookup(trips, routes.select(*ROUTE_KEY, *_MOMENTS), ROUTE_KEY, "left")
    enriched = lookup(
        enriched, _compute_dock_scores(routes), ["start_station_id"], "left"
    )
    # Use leave-one-out moments so a trip can't bias its own route baseline.
    trip_moments = (
        log_duration.isNotNull().cast("int"),
        zeroifnull(log_duration),
        zeroifnull(log_duration * log_duration),
    )
    leave_one_out = enriched.withColumns(
        {m: col(m) - term for m, term in zip(_MOMENTS, trip_moments)}
    )

    rides = col("rides")
    mean, within_var, between_var = _network_baselines(routes.rows)
    route_weight = rides * between_var / (rides * between_var + within_var)
    shrunk_mean = mean + route_weight * zeroifnull(try_divide("logs", rides) - mean)
    variance = (_sum_squared_deviations() + _PRIOR_TRIPS * within_var) / (
        _degrees_of_freedom() + _PRIOR_TRIPS
    )
    stddev = sqrt(
        greatest(variance, lit(_MIN_LOG_STDDEV**2)) + (1 - route_weight) * between_var
    )
    return leave_one_out.withColumns(
        {"typical_duration": exp(shrunk_mean), "spread": stddev}
    )


def _network_baselines(routes: DataFrame) -> list[Column]:
    """Return the mean and within- and between-route variances of log duration by trip category.

    Trips between two different stations form one category. Round trips and dockless trips vary far
    more and form the other. A category with no valid rides falls back to the other's baselines.
    """
    is_direct = (col("start_station_id") != col("end_station_id")).eqNullSafe(True)
    mean = F.sum("logs") / F.sum("rides")
    total_var = F.sum("squares") / F.sum("rides") - mean * mean
    pooled_var = coalesce(
        try_divide(F.sum(_sum_squared_deviations()), F.sum(_degrees_of_freedom())),
        total_var,
    )
    within_var = greatest(pooled_var, lit(_MIN_LOG_STDDEV**2))
    stats = array(mean, within_var, greatest(total_var - within_var, lit(0.0)))
    baselines = dict(
        routes.where(col("rides") > 0).groupBy(is_direct).agg(stats).collect()
    )
    direct, other = (
        baselines.get(key, baselines.get(not key, [None] * 3)) for key in (True, False)
    )
    return [
        when(is_direct, a).otherwise(b).cast("double") for a, b in zip(direct, other)
    ]


def _compute_dock_scores(routes: Measured) -> DataFrame:
    """Compute the z-score of each station's false start count relative to the network rate."""
    expected = F.sum("trips") * lit(routes.totals.false_start_rate)
    # The square root transform stabilizes the variance of Poisson counts at 1/4.
    z_score = 2 * (sqrt(F.sum("false_starts")) - sqrt(expected))
    return routes.rows.groupBy("start_station_id").agg(z_score.alias("dock_score"))


def _sum_squared_deviations() -> Column:
    """Return the sum of squared deviations of a route's log durations from their mean."""
    return zeroifnull(col("squares") - try_divide(col("logs") * col("logs"), "rides"))


def _degrees_of_freedom() -> Column:
    return greatest(col("rides") - 1, lit(0))


def _is_false_start() -> Column:
    duration = col("tripduration")
    is_round_trip = col("start_station_id") == col("end_station_id")
    return is_round_trip & (duration > 0) & (duration <= FALSE_START_SECONDS)
