"""Jobs for the trip feed, which may contain duplicates, corrections and arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_micros

from spokeline.functions.dates import HOUR
from spokeline.operators.chunks import drop_nearby_duplicates
from spokeline.plans.daily_report import DAILY_STATS_SCHEMA, DailyStatsTable
from spokeline.plans.trip_store import MESSAGE_ORDER
from spokeline.schema import TRIP_COLUMNS, TRIP_SCHEMA
from spokeline.sources.tables import stream_table
from spokeline.streaming.changes import build_changelog
from spokeline.streaming.job import StreamJob


class _FeedJob(StreamJob):
    def source(self, data_dir: str) -> DataFrame:
        return stream_table(self.spark, data_dir, "trip_feed")


class CurrentTrips(_FeedJob):
    """Maintains the latest version and distinct message count of each ride.

    The state holds each ride's latest message, so a micro-batch upserts the affected rides without
    reading the table. Messages with a null ``ride_id`` go to the ``quarantine`` subfolder.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{TRIP_SCHEMA}, message_id bigint, sent_at timestamp, versions bigint"
        self._trips = self.table("trips", schema, key=["ride_id"])

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_messages = stream.where(col("ride_id").isNotNull())
        deduplicated = drop_nearby_duplicates(
            valid_messages, ["message_id"]
        ).dropDuplicates(["message_id"])
        value_columns = [name for name in TRIP_COLUMNS if name != "ride_id"]
        latest = F.max(struct(*MESSAGE_ORDER, *value_columns)).alias("latest")
        rides = deduplicated.groupBy("ride_id").agg(
            latest, count("*").alias("versions")
        )
        return rides.select("ride_id", "latest.*", "versions")

    def set_aside(self, stream: DataFrame) -> dict[str, DataFrame]:
        return {"quarantine": stream.where(col("ride_id").isNull())}

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._trips.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self._trips.read()


class LiveDailyReport(_FeedJob):
    """Maintains daily trip counts and mean durations using the latest version of each ride.

    Each ride's versions are kept in keyed state, so a micro-batch looks up only its own rides and
    rewrites only the affected dates, regardless of how long the stream has run.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._tallies = DailyStatsTable(
            self.table("days", DAILY_STATS_SCHEMA, key=["start_date"])
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return build_changelog(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._tallies.shift(batch, batch_id)

    def result(self) -> DataFrame:
        return self._tallies.read()


class StationWindows(_FeedJob):
    """Counts departures per station in one-hour windows that slide every 15 minutes.

    A message sent more than two hours after its trip started is late and goes to the ``late``
    subfolder. Lateness depends only on the message, so by default there is no watermark and counts
    are independent of arrival order. If the source has bounded out-of-orderness, pass the bound as
    ``max_disorder`` (e.g. ``"1 day"``) to set a watermark and evict older state.
    """

    output_mode = "update"
    _DEPARTURE = ("ride_id", "start_station_id", "started_at")
    _LATE_AFTER_SECONDS = 2 * HOUR

    def __init__(
        self, spark: SparkSession, folder: str, max_disorder: str | None = None
    ):
        super().__init__(spark, folder)
        self._max_disorder = max_disorder
        window_schema = "window_start timestamp, window_end timestamp"
        schema = f"start_station_id string, {window_schema}, departures bigint"
        self._windows = self.table(
            "windows", schema, key=["start_station_id", "window_start"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        on_time = (
            self._complete(stream).where(~self._is_late()).select(*self._DEPARTURE)
        )
        on_time = drop_nearby_duplicates(on_time, self._DEPARTURE)
        if self._max_disorder:
            watermark_delay = f"{self._max_disorder} {self._LATE_AFTER_SECONDS} seconds"
            on_time = on_time.withWatermark("started_at", watermark_delay)
        window = F.window("started_at", "60 minutes", "15 minutes")
        return (
            on_time.dropDuplicates()
            .groupBy("start_station_id", window)
            .count()
            .select(
                "start_station_id",
                col("window.start").alias("window_start"),
                col("window.end").alias("window_end"),
                col("count").alias("departures"),
            )
        )

    def set_aside(self, stream: DataFrame) -> dict[str, DataFrame]:
        return {"late": self._complete(stream).where(self._is_late())}

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._windows.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self._windows.read()

    def _complete(self, stream: DataFrame) -> DataFrame:
        return stream.dropna(subset=list(self._DEPARTURE))

    def _is_late(self) -> Column:
        delay_micros = unix_micros("sent_at") - unix_micros("started_at")
        return delay_micros > self._LATE_AFTER_SECONDS * 1_000_000
