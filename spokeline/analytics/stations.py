"""Station-level analytics. All functions take prepared trips.

A station's trips are aggregated per date, or per second of a date, before any window function runs.
Window partition size is therefore bounded by the date range, regardless of station traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from spokeline.functions.dates import second_of_day, utc_date
from spokeline.geo.positions import station_positions
from spokeline.operators.lookup import lookup
from spokeline.operators.prepare import sightings
from spokeline.operators.ranking import RECENT_DAYS, last_start_date, top_k_per_group
from spokeline.operators.tally import aggregate_non_null_groups
from spokeline.reports.standard import station_counts
from spokeline.storage import checkpoint


def build_station_directory(trips: DataFrame) -> DataFrame:
    """Return each station's most frequent name, position, first and last activity, and traffic."""
    name_stats = (
        _station_events(trips)
        .groupBy("station_id", "station_name")
        .agg(
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            *_traffic_aggregates(),
        )
    )
    station_stats = name_stats.groupBy("station_id").agg(
        _most_frequent_name(col("departures") + col("arrivals")),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
    )
    with_positions = station_stats.join(station_positions(trips), "station_id", "left")
    return with_positions.select(
        "station_id", "station_name", "lat", "lng", *station_stats.columns[2:]
    )


def name_history(trips: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of start station names, with periods numbered by ``version``.

    Each date uses its most frequent name, so an occasional misspelling doesn't create a version.
    ``valid_to`` is the next version's first date, or null for the current version.
    """
    station_names = trips.select(
        col("start_station_id").alias("station_id"),
        col("start_station_name").alias("station_name"),
        "start_date",
    )
    name_counts = aggregate_non_null_groups(
        station_names, station_names.columns, F.count("*").alias("count")
    )
    daily_names = name_counts.groupBy("station_id", "start_date").agg(
        _most_frequent_name(col("count"))
    )

    station_window = Window.partitionBy("station_id").orderBy("start_date")
    is_renamed = ~col("station_name").eqNullSafe(
        lag("station_name").over(station_window)
    )
    versioned = daily_names.withColumn("is_renamed", is_renamed).withColumn(
        "version", count_if("is_renamed").over(station_window).cast("int")
    )
    periods = versioned.groupBy("station_id", "version", "station_name").agg(
        F.min("start_date").alias("valid_from"), F.count("*").alias("active_days")
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("station_id").orderBy("version")
    )
    return periods.select(
        *periods.columns[:-1], valid_to.alias("valid_to"), "active_days"
    )


def monthly_ranks(trips: DataFrame) -> DataFrame:
    """Compute each start station's monthly ``rank``, ``dense_rank`` and ``share`` of trips.

    Rank depends only on the count, so the window runs over distinct counts rather than stations.
    A month with n trips has fewer than sqrt(2n) distinct counts.
    """
    month_keys = ["year", "month"]
    count = col("station_count")
    monthly_counts = checkpoint(
        station_counts(trips.where(col("start_station_id").isNotNull()), month_keys)
    )
    count_histogram = monthly_counts.groupBy(*month_keys, count).agg(
        F.count("*").alias("stations")
    )
    month_window = Window.partitionBy(*month_keys)
    rank_window = month_window.orderBy(count.desc())
    ranks = count_histogram.select(
        *month_keys,
        count,
        (F.sum("stations").over(rank_window) - col("stations") + 1)
        .cast("int")
        .alias("rank"),
        row_number().over(rank_window).alias("dense_rank"),
        (count / F.sum(count * col("stations")).over(month_window)).alias("share"),
    )
    return lookup(monthly_counts, ranks, [*month_keys, "station_count"])


def trending(trips: DataFrame, k: int = 10, days: int = RECENT_DAYS) -> DataFrame:
    """Return the top ``k`` rising and top ``k`` falling start stations by change in trip count.

    Compares the latest date and the ``days`` before it with the preceding period of equal length.
    """
    days_ago = col("days_ago")
    change = col("change")
    daily_counts = checkpoint(trips.groupBy("start_date", "start_station_id").count())
    with_days_ago = daily_counts.withColumn(
        "days_ago", datediff(last_start_date(daily_counts), "start_date")
    )
    counts_in_range = with_days_ago.where(
        col("start_station_id").isNotNull() & (days_ago <= 2 * days + 1)
    )
    period_counts = counts_in_range.groupBy("start_station_id").agg(
        F.sum(when(days_ago <= days, col("count")).otherwise(0)).alias("recent_count"),
        F.sum(when(days_ago > days, col("count")).otherwise(0)).alias("earlier_count"),
    )
    station_changes = (
        period_counts.withColumn("change", col("recent_count") - col("earlier_count"))
        .where(change != 0)
        .withColumn("category", when(change > 0, "rising").otherwise("falling"))
    )
    top_stations = top_k_per_group(
        station_changes, ["category"], [F.abs(change).desc(), "start_station_id"], k
    )
    return top_stations.select("category", "rank", *period_counts.columns, change)


def daily_balance(trips: DataFrame) -> DataFrame:
    """Compute each station's daily departures, arrivals, net flow and cumulative net flow."""
    flows = _daily_traffic(trips).withColumn(
        "net_flow", col("arrivals") - col("departures")
    )
    station_window = Window.partitionBy("station_id").orderBy("activity_date")
    return flows.withColumn("running_net", F.sum("net_flow").over(station_window))


def daily_capacity(trips: DataFrame) -> DataFrame:
    """Compute the bikes and free docks each station needed at midnight to meet the day's demand.

    A station with zero daily net flow can still run empty during the day, so this uses the minimum
    and maximum of the per-second running balance.
    """
    station_day_keys = ["station_id", "activity_date"]
    events = _station_events(trips).withColumns(
        {"activity_date": utc_date("seen_at"), "second": second_of_day("seen_at")}
    )
    delta = F.sum(when(col("is_departure"), -1).otherwise(1)).alias("step")
    running_balance = F.sum("step").over(
        Window.partitionBy(*station_day_keys).orderBy("second")
    )
    balances = aggregate_non_null_groups(
        events, [*station_day_keys, "second"], delta
    ).withColumn("balance", running_balance)
    return balances.groupBy(*station_day_keys).agg(
        greatest(-F.min("balance"), lit(0)).alias("bikes_needed"),
        greatest(F.max("balance"), lit(0)).alias("docks_needed"),
    )


def find_idle_periods(trips: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least ``min_days`` idle days between a station's active dates."""
    station_window = Window.partitionBy("station_id").orderBy("activity_date")
    gaps = _daily_traffic(trips).select(
        "station_id",
        date_add("activity_date", 1).alias("idle_from"),
        date_sub(lead("activity_date").over(station_window), 1).alias("idle_to"),
    )
    idle_periods = gaps.withColumn("idle_days", datediff("idle_to", "idle_from") + 1)
    return idle_periods.where(col("idle_days") >= min_days)


def _station_events(trips: DataFrame) -> DataFrame:
    return sightings(trips).where(col("station_id").isNotNull())


def _traffic_aggregates() -> list[Column]:
    is_departure = col("is_departure")
    return [
        count_if(is_departure).alias("departures"),
        count_if(~is_departure).alias("arrivals"),
    ]


def _daily_traffic(trips: DataFrame) -> DataFrame:
    events = _station_events(trips).withColumn("activity_date", utc_date("seen_at"))
    return aggregate_non_null_groups(
        events, ["station_id", "activity_date"], *_traffic_aggregates()
    )


def _most_frequent_name(frequency: Column) -> Column:
    """Return the most frequent non-null ``station_name``, breaking ties by the smallest name."""
    name = col("station_name")
    most_frequent = F.min(when(name.isNotNull(), struct(-frequency, name)))
    return most_frequent["station_name"].alias("station_name")
