"""Reporting and ingestion jobs that read a folder of ZIP archives."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from spokeline.operators.prepare import prepare
from spokeline.operators.ranking import top_k_per_group
from spokeline.plans.report_run import summarize, write_reports
from spokeline.sources.archive_folders import SUFFIX, read_archive_folder
from spokeline.sources.archives import (
    ENTRY_KEY,
    load_log,
    stored_trips_and_inventory,
    trips_and_inventory,
)
from spokeline.sources.csv_files import write_csv
from spokeline.sources.folders import folder_digest
from spokeline.storage import (
    check_replaceable,
    exists,
    unique_folder_path,
    read_with_schema_of,
    replace_table,
)

log = logging.getLogger(__name__)

# The leading underscore makes Spark ignore the log when reading its parent folder.
LOAD_LOG = "_load_log"
# Maximum entries printed per status (loaded or skipped). The load log has the full list.
_MAX_CONSOLE_ENTRIES = 10
_PARTITION_COLUMNS = ("year", "month")


def report_on_archives(
    spark: SparkSession,
    data_folder: str,
    reports_folder: str,
    run_folder: str | None = None,
) -> int | None:
    """Run the main job: write the standard reports and a load log for all archived trips.

    Each archive is read once. Corrupt archives and rejected entries are skipped and logged.
    Returns the trip count, or None without modifying the reports folder if no entry could be
    loaded. A restart with the same ``run_folder`` skips the read if the archives are unchanged.
    """
    if not exists(spark, data_folder):
        log.warning("Nothing to report on: %s doesn't exist", data_folder)
        return None
    source_digest = folder_digest(spark, data_folder, SUFFIX) if run_folder else ""
    contents = trips_and_inventory(read_archive_folder(spark, data_folder))
    summary = summarize(contents, run_folder, source_digest, apart_by=["log_line"])
    is_stats_row = col("log_line").isNull()
    entries = load_log(summary.where(~is_stats_row).select("log_line.*")).distinct()
    if not _log_load_summary(entries):
        log.warning(
            "Nothing to report on: no trip file in %s could be loaded", data_folder
        )
        _save_or_print_load_log(entries, run_folder)
        return None
    write_csv(entries, f"{reports_folder}/{LOAD_LOG}")
    return write_reports(summary.where(is_stats_row), reports_folder)


def ingest_archives(
    spark: SparkSession, data_folder: str, table_folder: str
) -> DataFrame:
    """Overwrite a Parquet table with all archived trips, prepared and partitioned by year/month.

    ZIP files aren't splittable and don't support pruning, so repeated queries should use this
    table. All archives are read once before the existing table is modified. If no trip file can be
    loaded, the existing table is kept and returned; if there is none, the result is empty.
    """
    check_replaceable(spark, table_folder)
    with stored_trips_and_inventory(read_archive_folder(spark, data_folder)) as (
        trips,
        inventory,
    ):
        trips, entries = prepare(trips), load_log(inventory).hint("rebalance")
        if not _log_load_summary(entries) and exists(spark, table_folder):
            log.warning(
                "Keeping %s: no trip file in %s could be loaded",
                table_folder,
                data_folder,
            )
            _save_or_print_load_log(entries)
            return read_with_schema_of(trips, table_folder)
        ingested = replace_table(
            trips.hint("rebalance", *_PARTITION_COLUMNS),
            table_folder,
            _PARTITION_COLUMNS,
        )
        write_csv(entries, f"{table_folder}/{LOAD_LOG}")
    return ingested


def _save_or_print_load_log(entries: DataFrame, run_folder: str | None = None) -> None:
    """Record all skipped entries for a load that leaves its output unchanged.

    Writes the log to a persistent folder. Local runs without one print the remaining entries.
    """
    if parent := run_folder or entries.sparkSession.conf.get(
        "spark.checkpoint.dir", None
    ):
        write_csv(entries, folder := unique_folder_path(parent, "load-log"))
        log.warning("All skips are listed in %s", folder)
    else:
        for entry in (
            entries.orderBy(*ENTRY_KEY).offset(_MAX_CONSOLE_ENTRIES).toLocalIterator()
        ):
            _log_entry(entry)


def _log_load_summary(entries: DataFrame) -> bool:
    """Log the first few loaded and skipped entries, and return whether any entry was loaded."""
    preview = top_k_per_group(
        entries, ["accepted"], ENTRY_KEY, _MAX_CONSOLE_ENTRIES
    ).collect()
    for entry in preview:
        _log_entry(entry)
    return any(entry.accepted for entry in preview)


def _log_entry(entry: Row) -> None:
    path = "/".join(filter(None, (entry.archive_path, entry.entry_name)))
    if entry.accepted:
        shape = f"{entry.row_count} rows, {entry.column_count} columns"
        log.info("Loading %s: %s (%s)", path, shape, entry.schema)
    else:
        log.warning("Skipping %s: %s (%s)", path, entry.reason, entry.detail)
