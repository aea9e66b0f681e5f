"""Incrementally maintained reports of daily trip count and mean duration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    log10,
    max_by,
    rint,
    struct,
    when,
)

from spokeline.functions.dates import utc_date
from spokeline.functions.parsing import is_finite
from spokeline.operators.lookup import lookup, materialize
from spokeline.operators.tally import (
    TRIP_STATS_COLUMNS,
    mean_duration,
    aggregate_trip_stats,
    trip_stats_exprs,
)
from spokeline.plans.trip_store import TripStore
from spokeline.sources.upsert_table import UpsertTable

DAILY_STATS_SCHEMA = (
    "start_date date, trip_count bigint, avg_trip_duration double, tallies array<struct<"
    "magnitude: double, trip_count: bigint, duration_count: bigint, duration_sum: double>>"
)


class DailyStatsTable:
    """Persisted trip stats with one row per start date, supporting additions and retractions."""

    def __init__(self, table: UpsertTable):
        self.table = table

    def shift(self, trips: DataFrame, version: int) -> None:
        """Add trips with ``sign`` 1 and retract those with -1, upserting only affected dates."""
        stats = _aggregate_signed_stats(trips)
        if self.table.version() >= 0:
            deltas = materialize(stats)
            affected = lookup(self.table.read(), deltas, ["start_date"], "semi")
            stats = affected.select("start_date", inline("tallies")).unionByName(
                deltas.rows
            )
        self.table.upsert(_roll_up_by_day(stats), version)

    def read(self) -> DataFrame:
        """Return ``start_date``, ``trip_count`` and ``avg_trip_duration`` for dates with trips."""
        return self.table.read().where(col("trip_count") > 0).drop("tallies")


class DailyReport:
    """Daily trip stats, stored alongside the trip columns they are derived from.

    A correction retracts the superseded trips from their dates' stats and adds the new version to
    its own date. The report tracks which version of the trip table it reflects, so after an
    interruption the next update applies any pending changes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._trips = TripStore(
            spark, f"{folder}/trips", ["ride_id", "started_at", "tripduration"]
        )
        self._days = UpsertTable(
            spark, f"{folder}/days", DAILY_STATS_SCHEMA, key=["start_date"]
        )
        self._tallies = DailyStatsTable(self._days)

    def create(self, trips: DataFrame) -> None:
        """Initialize the report from canonical trips, unless it already exists."""
        self._trips.create(trips)
        self._catch_up()

    def apply(self, feed: DataFrame) -> None:
        """Merge new and corrected trips. Replaying a message has no effect."""
        self._trips.merge(feed)
        self._catch_up()

    def version(self) -> int:
        return self._days.version()

    def read(self) -> DataFrame:
        return self._tallies.read()

    def compare_with(self, version: int) -> DataFrame:
        """Return each date's stats, its count at ``version`` and whether it was rewritten since."""
        count = col("trip_count")
        previous = self._days.read(version).withColumn("refreshed", lit(False))
        updated = self._days.changes_after(version).withColumn("refreshed", lit(True))
        comparison = (
            previous.unionByName(updated)
            .groupBy("start_date")
            .agg(
                F.sum(when(col("refreshed"), 0).otherwise(count)).alias(
                    "previous_count"
                ),
                max_by(count, "refreshed").alias("trip_count"),
                max_by("avg_trip_duration", "refreshed").alias("avg_trip_duration"),
                F.max("refreshed").alias("refreshed"),
            )
        )
        return comparison.where(col("previous_count") + count > 0)

    def _catch_up(self) -> None:
        trips = self._trips.table
        applied_version = self._days.version()
        current_version = trips.version()
        if applied_version < 0:
            self._tallies.shift(
                trips.read().withColumn("sign", lit(1)), current_version
            )
        elif applied_version < current_version:
            added = trips.changes_after(applied_version)
            replaced = lookup(
                trips.read(applied_version),
                added.select("ride_id"),
                ["ride_id"],
                "semi",
            )
            changes = added.withColumn("sign", lit(1)).union(
                replaced.withColumn("sign", lit(-1))
            )
            self._tallies.shift(changes, current_version)


def _aggregate_signed_stats(trips: DataFrame) -> DataFrame:
    """Aggregate trip stats by date and duration magnitude, negating them for retractions.

    In a single floating-point sum, an extreme outlier would cause precision loss that retracting
    it couldn't undo. NaN and each infinity get their own magnitude bucket.
    """
    duration = col("tripduration")
    log1000 = rint(log10(F.abs(duration)) / 3)
    magnitude = when(is_finite(duration), log1000).otherwise(duration)
    start_date = utc_date("started_at").alias("start_date")
    stats = aggregate_trip_stats(
        trips, start_date, magnitude.alias("magnitude"), "sign"
    )
    signed_cols = {name: col("sign") * col(name) for name in TRIP_STATS_COLUMNS}
    return stats.withColumns(signed_cols).drop("sign")


def _roll_up_by_day(stats: DataFrame) -> DataFrame:
    magnitude = col("magnitude")
    corrected_sum = (
        when(col("duration_count") == 0, 0.0)
        .when(~is_finite(magnitude), magnitude)
        .otherwise(col("duration_sum"))
    )
    net_stats = aggregate_trip_stats(stats, "start_date", "magnitude").withColumn(
        "duration_sum", corrected_sum
    )
    # Doubles span about 200 magnitude buckets, which bounds the size of the collected list.
    non_empty_bucket = when(
        col("trip_count") > 0, struct("magnitude", *TRIP_STATS_COLUMNS)
    )
    daily_stats = net_stats.groupBy("start_date").agg(
        *trip_stats_exprs(net_stats), collect_list(non_empty_bucket).alias("tallies")
    )
    return daily_stats.select("start_date", "trip_count", mean_duration(), "tallies")
