"""Batch job entry points for the tables in a data directory.

Each query writes to a scratch directory and reads the result back as a DataFrame. To persist the
output, call the underlying job with your own output path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, percentile_approx, unix_micros

from spokeline.plans.consolidation import consolidate_tables
from spokeline.plans.csv_jobs import load_csv_trips
from spokeline.plans.daily_report import DailyReport
from spokeline.plans.deliveries import DeliveredTrips
from spokeline.plans.report_run import read_reports, run_reports
from spokeline.plans.trip_store import TripStore
from spokeline.reports.standard import STATION_COLUMNS, station_counts
from spokeline.schema import TRIP_SCHEMA
from spokeline.sources.csv_files import read_csv, write_csv, write_report
from spokeline.sources.tables import read_table, read_trips
from spokeline.storage import create_scratch_folder


def table_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all six standard reports as CSV files from a single scan of the trips."""
    output_path = create_scratch_folder(spark, "job") + "/reports"
    run_reports(read_trips(spark, data_dir), output_path)
    return read_reports(spark, output_path)


def report_csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip count per start station to a single sorted CSV file."""
    output_path = create_scratch_folder(spark, "job") + "/reports/station_counts.csv"
    report = station_counts(read_trips(spark, data_dir)).orderBy(
        desc("station_count"), *STATION_COLUMNS
    )
    write_report(report, output_path)
    return read_csv(spark, output_path, report.schema, keep_empty_text=True)


def trips_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all trips as CSV files in the canonical layout."""
    output_path = create_scratch_folder(spark, "job") + "/trips"
    write_csv(read_trips(spark, data_dir).drop("layout"), output_path)
    return read_csv(spark, output_path, TRIP_SCHEMA)


def csv_load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips from plain CSV files, quarantining rejected files and malformed lines."""
    quarantine_path = create_scratch_folder(spark, "job") + "/quarantine"
    return load_csv_trips(
        read_table(spark, data_dir, "trip_csv_lines"), quarantine_path
    )


def archive_replace_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived trips, keeping only the latest delivery of each file."""
    delivered_trips = DeliveredTrips(spark, create_scratch_folder(spark, "job"))
    archives = read_table(spark, data_dir, "trip_archives")
    arrival_time = unix_micros("modified_at")
    # Load two batches in arrival order, so that later files replace trips that are already stored.
    median_arrival = lit(archives.agg(percentile_approx(arrival_time, 0.5)).first()[0])
    delivered_trips.load(archives.where(arrival_time <= median_arrival))
    delivered_trips.load(archives.where(arrival_time > median_arrival))
    return delivered_trips.read()


def consolidate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid rides across archives, CSV files, exports and the feed, with lineage."""
    return consolidate_tables(spark, data_dir, create_scratch_folder(spark, "job"))


def upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected trips from the feed and return the resulting trip table."""
    store = TripStore(spark, create_scratch_folder(spark, "job"))
    store.create(read_trips(spark, data_dir))
    store.merge(read_table(spark, data_dir, "trip_feed"))
    return store.table.read().drop("sent_at")


def refresh_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily counts and means before and after applying the feed, flagging affected dates."""
    report = DailyReport(spark, create_scratch_folder(spark, "job"))
    report.create(read_trips(spark, data_dir))
    previous_version = report.version()
    report.apply(read_table(spark, data_dir, "trip_feed"))
    return report.compare_with(previous_version)
