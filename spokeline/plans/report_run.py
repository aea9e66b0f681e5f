"""Write all standard reports from a single scan of the trips."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from hashlib import sha256

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    grouping_id,
    lit,
    monotonically_increasing_id,
    row_number,
)

from spokeline.operators.prepare import prepare
from spokeline.operators.tally import trip_stats_exprs
from spokeline.reports.standard import REPORTS, Report
from spokeline.sources.csv_files import read_csv, write_report
from spokeline.storage import (
    input_digest,
    is_committed,
    escape_glob,
    replace_table,
    create_scratch_folder,
)

log = logging.getLogger(__name__)

# Union schema of all reports. Columns that don't belong to a row's report are null.
REPORT_ROWS_SCHEMA = (
    "report string, position int, start_date date, year int, month int, start_station_id string, "
    "start_station_name string, gender string, age int, category string, rank int, "
    "station_count bigint, trip_count bigint, avg_trip_duration double"
)


class ReportsFailed(RuntimeError):
    """Raised when one or more reports in a run fail. All other reports are still written."""

    def __init__(self, errors: Mapping[str, BaseException]):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in errors.items())
        )
        self.errors = errors


def run_reports(
    trips: DataFrame,
    reports_folder: str,
    run_folder: str | None = None,
    reports: Sequence[Report] = REPORTS,
) -> int:
    """Build each report from canonical trips, write it as ``NAME.csv`` and return the trip count.

    The trips are scanned once into a small summary table, from which the reports are written
    concurrently. A failed report doesn't stop the others, and a rerun overwrites them all.

    A run restarted with the same ``run_folder`` reuses the committed summary instead of
    rescanning, provided the input file names and size are unchanged.
    """
    source_digest = input_digest(trips) if run_folder else ""
    return write_reports(
        summarize(trips, run_folder, source_digest, reports), reports_folder, reports
    )


def summarize(
    trips: DataFrame,
    run_folder: str | None,
    source_digest: str,
    reports: Sequence[Report] = REPORTS,
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate canonical trips to each report's ``grain`` in one scan and store the summary.

    The ``apart_by`` columns are added to every grouping set. An existing summary in
    ``run_folder`` is reused only if its grains and ``source_digest`` match.
    """
    spark = trips.sparkSession
    run_folder = run_folder or create_scratch_folder(spark, "run")
    grains = [
        (*apart_by, *grain)
        for grain in dict.fromkeys(report.grain for report in reports)
    ]
    summary = (
        prepare(trips)
        .groupingSets(grains, *apart_by, *_grouping_keys(reports))
        .agg(grouping_id().alias("grain"), *trip_stats_exprs(trips))
    )
    summary_path = f"{run_folder}/summary-{sha256(repr((grains, source_digest)).encode()).hexdigest()[:16]}"
    if not is_committed(spark, summary_path):
        return replace_table(summary, summary_path)
    log.info("Resuming from %s", summary_path)
    return spark.read.schema(summary.schema).parquet(escape_glob(summary_path))


def write_reports(
    summary: DataFrame, reports_folder: str, reports: Sequence[Report] = REPORTS
) -> int:
    """Write the reports concurrently from the summary and return its total trip count."""

    def get_aggregates(report: Report) -> DataFrame:
        return summary.where(
            col("grain") == _grouping_id(report.grain, _grouping_keys(reports))
        )

    def write(report: Report) -> None:
        write_report(
            report.build(get_aggregates(report)), _report_path(report, reports_folder)
        )
        log.info("Wrote %s", report.name)

    with ThreadPoolExecutor(len(reports)) as pool:
        futures = {
            report.name: pool.submit(
                inheritable_thread_target(summary.sparkSession)(write), report
            )
            for report in reports
        }
        trip_count = get_aggregates(reports[0]).agg(F.sum("trip_count")).first()[0] or 0
        log.info("Reporting on %d trips", trip_count)
    errors = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    for name, error in errors.items():
        log.error("Report %s failed", name, exc_info=error)
    if errors:
        raise ReportsFailed(errors)
    return trip_count


def read_reports(
    spark: SparkSession, reports_folder: str, reports: Sequence[Report] = REPORTS
) -> DataFrame:
    """Union all committed reports in a directory, adding each row's ``position`` in its file."""

    def read(report: Report) -> DataFrame:
        path = _report_path(report, reports_folder)
        return read_csv(spark, path, report.schema, keep_empty_text=True).withColumns(
            {"report": lit(report.name), "position": monotonically_increasing_id()}
        )

    committed = (
        report
        for report in reports
        if is_committed(spark, _report_path(report, reports_folder))
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(read, committed),
        spark.createDataFrame([], REPORT_ROWS_SCHEMA).limit(0),
    )
    position_window = Window.partitionBy("report").orderBy("position")
    return combined_df.withColumn("position", row_number().over(position_window))


def _report_path(report: Report, reports_folder: str) -> str:
    return f"{reports_folder}/{report.name}.csv"


def _grouping_keys(reports: Sequence[Report]) -> list[str]:
    return list(dict.fromkeys(key for report in reports for key in report.grain))


def _grouping_id(grain: Sequence[str], keys: Sequence[str]) -> int:
    """Compute Spark's grouping ID: a bitmask of omitted keys, with the last key as the lowest bit."""
    return sum(1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain)
