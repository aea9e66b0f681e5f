"""Entry points that run each streaming job over all available data in a data folder.

Each uses a scratch folder. To run a job continuously or resume it later, construct it with a
persistent folder instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.storage import create_scratch_folder
from spokeline.streaming import feed, reports
from spokeline.streaming.archives import ArchiveIngest


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each archive's trips exactly once and return the load log."""
    job = ArchiveIngest(spark, create_scratch_folder(spark, "stream"))
    return job.run(job.source(data_dir))


def stream_current_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each trip in the feed."""
    job = feed.CurrentTrips(spark, create_scratch_folder(spark, "stream"))
    return job.run(job.source(data_dir))


def stream_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's daily trip counts and mean durations, retracting superseded versions."""
    job = feed.LiveDailyReport(spark, create_scratch_folder(spark, "stream"))
    return job.run(job.source(data_dir))


def stream_station_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station in sliding one-hour windows, excluding late feed messages."""
    job = feed.StationWindows(spark, create_scratch_folder(spark, "stream"))
    return job.run(job.source(data_dir))


def stream_monthly_top_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's most popular start station across streams of both source layouts."""
    job = reports.MonthlyTopStation(spark, create_scratch_folder(spark, "stream"))
    return job.run(job.source(data_dir))


def stream_recent_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a leaderboard of the three busiest stations per day for the last two weeks."""
    job = reports.RecentTopStations(spark, create_scratch_folder(spark, "stream"))
    return job.run(job.source(data_dir))


def stream_rider_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running trip counts and mean durations by gender and by age."""
    job = reports.RiderDurations(spark, create_scratch_folder(spark, "stream"))
    return job.run(job.source(data_dir))


def stream_station_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions of closely spaced departures at each station."""
    job = reports.DepartureSessions(spark, create_scratch_folder(spark, "stream"))
    return job.run(job.source(data_dir))
