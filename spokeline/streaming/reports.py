"""Streaming reports on prepared trips. There is no watermark, so late trips are still counted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    when,
)

from spokeline.functions.dates import (
    DAY,
    MINUTE,
    second_of_day,
    seconds_between,
    time_slot,
)
from spokeline.operators.lookup import lookup, materialize
from spokeline.operators.prepare import MAX_AGE, MIN_AGE
from spokeline.operators.ranking import filter_recent_days, top_k_per_group
from spokeline.operators.tally import mean_duration, aggregate_trip_stats
from spokeline.reports.standard import (
    GENDERS,
    MIN_TRIPS_PER_AGE,
    STATION_COLUMNS,
    busiest_stations,
    station_counts,
)
from spokeline.schema import L1, L2
from spokeline.sources.tables import stream_prepared_trips
from spokeline.storage import checkpoint
from spokeline.streaming.job import StreamJob

_STATION_SCHEMA = "start_station_id string, start_station_name string"


class MonthlyTopStation(StreamJob):
    """Maintains each month's most popular start station.

    Counts only increase, so the top station is either the stored one or one updated in this batch.
    """

    output_mode = "update"
    _MONTH = ("year", "month")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"year int, month int, {_STATION_SCHEMA}, station_count bigint"
        self._report = self.table("report", schema, key=self._MONTH)

    def source(self, data_dir: str) -> DataFrame:
        return stream_prepared_trips(self.spark, data_dir)

    def transform(self, stream: DataFrame) -> DataFrame:
        return station_counts(
            stream.where(col("start_station_id").isNotNull()), self._MONTH
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        candidates = self._report.read().unionByName(batch)
        top_stations = top_k_per_group(
            candidates, self._MONTH, [desc("station_count"), *STATION_COLUMNS], k=1
        )
        self._report.replace(top_stations.drop("rank"), batch_id)

    def result(self) -> DataFrame:
        return self._report.read()


class RecentTopStations(StreamJob):
    """Maintains a leaderboard of the three busiest start stations per day for the last two weeks.

    The latest date never decreases, so aggregates for older dates are permanently evicted and
    storage stays bounded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        station_day_schema = f"start_date date, {_STATION_SCHEMA}"
        stats_schema = f"{station_day_schema}, trip_count bigint, duration_count bigint, duration_sum double"
        leaderboard_schema = f"{station_day_schema}, station_count bigint, rank int"
        self._tallies = self.table(
            "tallies", stats_schema, key=["start_date", *STATION_COLUMNS]
        )
        self._board = self.table(
            "board", leaderboard_schema, key=["start_date", "rank"]
        )

    def source(self, data_dir: str) -> DataFrame:
        return stream_prepared_trips(self.spark, data_dir, L2)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("start_date", *STATION_COLUMNS, "tripduration")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        key = self._tallies.key
        combined_stats = self._tallies.read().unionByName(
            checkpoint(aggregate_trip_stats(batch, *key))
        )
        self._tallies.replace(
            aggregate_trip_stats(filter_recent_days(combined_stats), *key), batch_id
        )
        self._board.replace(
            busiest_stations(self._tallies.read(), ["start_date"], k=3), batch_id
        )

    def result(self) -> DataFrame:
        return self._board.read()


class RiderDurations(StreamJob):
    """Maintains trip counts and mean durations per gender, and per age with enough trips."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "dimension string, segment string, trip_count bigint, avg_trip_duration double"
        self._figures = self.table("figures", schema, key=["dimension", "segment"])

    def source(self, data_dir: str) -> DataFrame:
        return stream_prepared_trips(self.spark, data_dir, L1)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Aggregate by gender and age, nulling unreported values to leave a few hundred groups."""
        gender, age = col("gender"), col("age")
        return aggregate_trip_stats(
            stream,
            when(gender.isin(*GENDERS), gender).alias("gender"),
            when(age.between(MIN_AGE, MAX_AGE), age).alias("age"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        age = col("age").cast("string")
        segments = create_map(lit("gender"), "gender", lit("age"), age)
        unpivoted = batch.select("*", explode(segments).alias("dimension", "segment"))
        stats = aggregate_trip_stats(
            unpivoted.where(col("segment").isNotNull()), "dimension", "segment"
        )
        is_reportable = (col("dimension") == "gender") | (
            col("trip_count") >= MIN_TRIPS_PER_AGE
        )
        metrics = stats.select("dimension", "segment", "trip_count", mean_duration())
        self._figures.replace(metrics.where(is_reportable), batch_id)

    def result(self) -> DataFrame:
        return self._figures.read()


class DepartureSessions(StreamJob):
    """Sessionizes each station's departures with a maximum gap of ten minutes.

    Stored sessions are split at midnight. A micro-batch merges its departures with the stored
    sessions of only the affected station-days, and rewrites those. Sessions are merged across day
    boundaries on read. Unlike a session window, this needs no watermark and avoids skew by
    distributing a busy station across all tasks.
    """

    _GAP_SECONDS = 10 * MINUTE
    _DAY = ("start_station_id", "day")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "start_station_id string, day bigint, "
            "first_departure timestamp, last_departure timestamp, departures bigint"
        )
        self._spells = self.table("spells", schema, key=self._DAY)

    def source(self, data_dir: str) -> DataFrame:
        return stream_prepared_trips(self.spark, data_dir, L2)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("start_station_id", "started_at").dropna()

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Departures in a ten-minute slot share a session: pre-aggregate to at most 144 rows a day.
        day, slot = (
            time_slot("started_at", seconds) for seconds in (DAY, self._GAP_SECONDS)
        )
        slots = batch.groupBy(
            "start_station_id", day.alias("day"), slot.alias("slot")
        ).agg(
            F.min("started_at").alias("first_departure"),
            F.max("started_at").alias("last_departure"),
            count("*").alias("departures"),
        )
        incoming = materialize(slots.drop("slot"), days=collect_set("day"))
        # Stored rows are sorted by day, so data skipping prunes most of a long history.
        stored = self._spells.read().where(col("day").isin(list(incoming.totals.days)))
        partial_sessions = lookup(
            stored, incoming.select(*self._DAY), self._DAY, "semi"
        ).unionByName(incoming.rows)
        self._spells.upsert(
            self._chained(partial_sessions, self._DAY).sortWithinPartitions("day"),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return sessions with at least two departures, including those that are still open."""
        partial_sessions = self._spells.read().drop("day")
        near_midnight = (second_of_day("first_departure") < self._GAP_SECONDS) | (
            second_of_day("last_departure") >= DAY - self._GAP_SECONDS
        )
        # Each station's window partition holds at most two partial sessions per date.
        merged = self._chained(
            partial_sessions.where(near_midnight), ["start_station_id"]
        )
        return (
            partial_sessions.where(~near_midnight)
            .unionByName(merged)
            .where(col("departures") >= 2)
        )

    def _chained(
        self, partial_sessions: DataFrame, group_columns: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*group_columns).orderBy("first_departure")
        previous_end = F.max("last_departure").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_start_flags = partial_sessions.withColumn(
            "opens",
            seconds_between(previous_end, "first_departure") > self._GAP_SECONDS,
        )
        with_session_ids = with_start_flags.withColumn(
            "spell", count_if("opens").over(window)
        )
        sessions = with_session_ids.groupBy(*group_columns, "spell").agg(
            F.min("first_departure").alias("first_departure"),
            F.max("last_departure").alias("last_departure"),
            F.sum("departures").alias("departures"),
        )
        return sessions.drop("spell")
