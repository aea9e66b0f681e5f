"""Command-line entry points for the jobs. Keyword-only parameters become CLI options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.catalog import all_queries
from spokeline.models.destination import DestinationModel
from spokeline.models.duration import DurationModel
from spokeline.models.rider_type import RiderTypeModel
from spokeline.models.saving import load_model, save_model
from spokeline.operators.harmonize import harmonize
from spokeline.operators.prepare import prepare
from spokeline.plans.archive_jobs import ingest_archives, report_on_archives
from spokeline.plans.consolidation import consolidate_tables
from spokeline.plans.csv_jobs import load_csv_trips
from spokeline.plans.daily_report import DailyReport
from spokeline.plans.deliveries import DeliveredTrips
from spokeline.plans.report_run import run_reports
from spokeline.plans.trip_store import TripStore
from spokeline.quality import validation
from spokeline.schema import CANONICAL
from spokeline.sources.archive_folders import read_archive_folder
from spokeline.sources.archives import LOG_COLUMNS, archive_entries
from spokeline.sources.csv_files import write_csv
from spokeline.sources.csv_lines import read_csv_folder
from spokeline.sources.tables import SCHEMAS
from spokeline.storage import escape_glob, replace_table
from spokeline.streaming.archives import ArchiveIngest
from spokeline.streaming.feed import CurrentTrips, LiveDailyReport, StationWindows
from spokeline.streaming.reports import (
    DepartureSessions,
    MonthlyTopStation,
    RecentTopStations,
    RiderDurations,
)

STREAM_JOBS = {
    "archive_ingest": ArchiveIngest,
    "current_trips": CurrentTrips,
    "daily_reports": LiveDailyReport,
    "station_windows": StationWindows,
    "monthly_top_station": MonthlyTopStation,
    "recent_top_stations": RecentTopStations,
    "rider_durations": RiderDurations,
    "station_busy_spells": DepartureSessions,
}
MODELS = {
    "duration": DurationModel,
    "rider_type": RiderTypeModel,
    "destination": DestinationModel,
}


def report(
    spark: SparkSession, archives: str, reports: str, *, run_folder: str | None = None
) -> None:
    """Write the six standard reports for a folder of ZIP archives."""
    report_on_archives(spark, archives, reports, run_folder)


def report_table(
    spark: SparkSession, table: str, reports: str, *, run_folder: str | None = None
) -> None:
    """Write the six standard reports for a trip table."""
    run_reports(_trips(spark, table), reports, run_folder)


def check(spark: SparkSession, archives: str, *, output: str | None = None) -> None:
    """List the entries in a folder of ZIP archives and show which ones a load would skip."""
    entries = archive_entries(read_archive_folder(spark, archives), preview=5)
    _show_or_write(entries.select(*LOG_COLUMNS, "first_rows"), output)


def ingest(spark: SparkSession, archives: str, table: str) -> None:
    """Ingest a folder of ZIP archives into a trip table."""
    ingest_archives(spark, archives, table)


def load_csv(spark: SparkSession, files: str, table: str, quarantine: str) -> None:
    """Load a folder of plain CSV files into a trip table."""
    _show_or_write(load_csv_trips(read_csv_folder(spark, files), quarantine), table)


def export_csv(spark: SparkSession, table: str, files: str) -> None:
    """Write a trip table as CSV files in the canonical layout."""
    write_csv(_trips(spark, table), files)


def validate(spark: SparkSession, table: str, output: str) -> None:
    """Split a trip table into valid and quarantined trips."""
    validation.validate(_trips(spark, table), output)


def consolidate(spark: SparkSession, tables: str, output: str) -> None:
    """Consolidate all raw tables into one validated trip table and a quarantine table."""
    consolidate_tables(spark, tables, output)


def redeliver(
    spark: SparkSession, archives: str, store: str, *, output: str | None = None
) -> None:
    """Load archives into a store, replacing the existing trips of any redelivered file."""
    delivered_trips = DeliveredTrips(spark, store)
    delivered_trips.load(read_archive_folder(spark, archives))
    _show_or_write(delivered_trips.read(), output)


def merge(
    spark: SparkSession, table: str, feed: str, store: str, *, output: str | None = None
) -> None:
    """Upsert new and corrected trips into a store initialized from a trip table."""
    trip_store = TripStore(spark, store)
    trip_store.create(_trips(spark, table))
    trip_store.merge(_read_feed_messages(spark, feed))
    _show_or_write(trip_store.table.read(), output)


def refresh(
    spark: SparkSession, table: str, feed: str, store: str, *, output: str | None = None
) -> None:
    """Update a trip table's stored daily report with new and corrected trips."""
    daily_report = DailyReport(spark, store)
    daily_report.create(_trips(spark, table))
    daily_report.apply(_read_feed_messages(spark, feed))
    _show_or_write(daily_report.read(), output)


def watch(
    spark: SparkSession, archives: str, store: str, *, every: str | None = None
) -> None:
    """Ingest the archives added since the last run, once or at an interval."""
    ArchiveIngest(spark, store).watch(archives, every)


def stream(
    spark: SparkSession,
    job: str,
    tables: str,
    store: str,
    *,
    every: str | None = None,
    output: str | None = None,
) -> None:
    """Run a streaming job on the raw table files added since its last run."""
    stream_job = STREAM_JOBS[job](spark, store)
    _show_or_write(stream_job.run(stream_job.source(tables), every), output)


def train(spark: SparkSession, model: str, table: str, store: str) -> None:
    """Train a model on a trip table and save it to a new folder."""
    fitted = MODELS[model].fit(prepare(_trips(spark, table)))
    if fitted is None:
        raise ValueError(f"{table} has no trips that the {model} model can learn from")
    save_model(spark, fitted, store)


def predict(
    spark: SparkSession,
    model: str,
    table: str,
    store: str,
    *,
    output: str | None = None,
) -> None:
    """Add a saved model's predictions to the trips in a table."""
    fitted = load_model(spark, MODELS[model], store)
    _show_or_write(fitted.predict(prepare(_trips(spark, table))), output)


def query(
    spark: SparkSession, name: str, tables: str, *, output: str | None = None
) -> None:
    """Run a built-in query on a folder of raw Parquet tables."""
    _show_or_write(all_queries()[name](spark, tables), output)


COMMANDS = (
    report,
    report_table,
    check,
    ingest,
    load_csv,
    export_csv,
    validate,
    consolidate,
    redeliver,
    merge,
    refresh,
    watch,
    stream,
    train,
    predict,
    query,
)


def _trips(spark: SparkSession, table: str) -> DataFrame:
    """Read a table's canonical columns. An explicit schema would silently null missing ones."""
    return harmonize(spark.read.parquet(escape_glob(table)), CANONICAL)


def _read_feed_messages(spark: SparkSession, feed: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["trip_feed"]).parquet(escape_glob(feed))


def _show_or_write(rows: DataFrame, output_dir: str | None) -> None:
    if output_dir is None:
        rows.show(truncate=60)
    else:
        replace_table(rows, output_dir)
