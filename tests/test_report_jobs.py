import logging
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, raise_error

from spokeline.operators.prepare import prepare
from spokeline.plans.archive_jobs import LOAD_LOG, ingest_archives, report_on_archives
from spokeline.plans.queries import table_report_run
from spokeline.plans.report_run import ReportsFailed, read_reports, run_reports
from spokeline.reports.standard import REPORTS
from spokeline.schema import TRIP_COLUMNS
from spokeline.sources.csv_files import read_csv
from spokeline.sources.tables import read_trips
from tests.support.builders import (
    archive,
    at,
    make_csv_text,
    write_archives,
    make_l1_trip,
    read_rows,
    trips,
    write_tables,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    collect_rows,
)
from tests.support.plain_loader import load_archived_trips


def inject_failure(df):
    return df.where(raise_error(lit("this report is broken")).isNull())


def test_error_names_failed_report_and_restart_completes_without_rescan(
    spark, small_tables, tmp_path
):
    output_folder = str(tmp_path / "new" / "reports")
    run_folder = str(tmp_path / "run")
    run_reports(
        trips(spark, [{"started_at": at("2001-01-01"), "gender": "Male"}]),
        output_folder,
    )
    trips_df = read_trips(spark, small_tables)
    failing_report = replace(
        REPORTS[1], build=lambda df: inject_failure(REPORTS[1].build(df))
    )

    run_reports(trips_df, output_folder, run_folder, REPORTS[:1])
    error_pattern = "(?s)trips_per_day: .*this report is broken"
    with pytest.raises(ReportsFailed, match=error_pattern) as exc_info:
        run_reports(
            trips_df,
            output_folder,
            run_folder,
            [failing_report, REPORTS[0], *REPORTS[2:]],
        )
    assert list(exc_info.value.errors) == ["trips_per_day"]
    assert read_reports(spark, output_folder, REPORTS[3:4]).count() > 15

    assert (
        run_reports(inject_failure(trips_df), output_folder, run_folder)
        == trips_df.count()
    )
    assert_matches_sql(
        read_reports(spark, output_folder), table_report_run, small_tables
    )
    file_counts = Counter(
        file.parent.name for file in tmp_path.glob("new/reports/*/*.csv")
    )
    assert file_counts == {f"{report.name}.csv": 1 for report in REPORTS}


def test_archive_reports_cover_exactly_the_accepted_records(
    spark, any_tables, tmp_path
):
    rows = read_rows(any_tables, "trip_archives")
    accepted = [dict(zip(TRIP_COLUMNS, trip[3:])) for trip in load_archived_trips(rows)]
    if accepted:
        run_reports(trips(spark, accepted), str(tmp_path / "expected"))

    data_dir = write_archives(tmp_path / "data", rows)
    trip_count = report_on_archives(spark, data_dir, str(tmp_path / "reports"))
    assert trip_count == (len(accepted) or None)
    assert_same_rows(
        read_reports(spark, str(tmp_path / "reports")),
        collect_rows(read_reports(spark, str(tmp_path / "expected"))),
    )


def test_run_logs_loaded_and_skipped_inputs(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "spokeline")
    entries = ("Trips_2019_Q4.csv", make_csv_text([make_l1_trip()] * 2)), (
        "docks.csv",
        "site\n",
    )
    data_dir = write_archives(tmp_path / "data", [archive("a.zip", *entries)])
    (tmp_path / "data" / "b.zip").touch()
    report_on_archives(spark, data_dir, str(tmp_path / "reports"))

    expected_summary = "2 rows, 12 columns (trip_id string, start_time timestamp"
    assert f"a.zip/Trips_2019_Q4.csv: {expected_summary}" in caplog.text
    assert "Skipping a.zip/docks.csv: missing_columns" in caplog.text
    assert "Skipping b.zip: broken_archive" in caplog.text
    assert "Reporting on 2 trips" in caplog.text
    load_log_df = read_csv(spark, str(tmp_path / "reports" / LOAD_LOG))
    assert_same_rows(
        load_log_df.select("entry_name", "reason", "row_count"),
        [
            ("Trips_2019_Q4.csv", None, 2),
            ("docks.csv", "missing_columns", 0),
            (None, "broken_archive", None),
        ],
    )


@pytest.mark.parametrize("folder", ["data", "missing"])
def test_writes_no_output_without_valid_input(spark, tmp_path, caplog, folder):
    write_archives(
        tmp_path / "data", [archive("a.zip", ("docks.csv", "site\nMill Quay\n"))]
    )
    assert (
        report_on_archives(spark, str(tmp_path / folder), str(tmp_path / "reports"))
        is None
    )
    assert "Nothing to report on" in caplog.text
    assert not (tmp_path / "reports").exists()


@pytest.mark.parametrize("has_run_folder", [True, False])
def test_logs_every_skipped_archive_without_valid_input(
    spark, tmp_path, caplog, has_run_folder
):
    names = {f"{number}.zip" for number in range(25)}
    data_dir = write_archives(
        tmp_path / "data", ({"archive_path": name, "content": b"?"} for name in names)
    )
    run_folder = str(tmp_path / "run") if has_run_folder else None
    assert (
        report_on_archives(spark, data_dir, str(tmp_path / "reports"), run_folder)
        is None
    )
    if has_run_folder or spark.conf.get("spark.checkpoint.dir", None):
        load_log_df = read_csv(spark, re.search("listed in (.*)", caplog.text)[1])
        assert {row["archive_path"] for row in collect_records(load_log_df)} == names
    else:
        assert set(re.findall(r"Skipping (\S+):", caplog.text)) == names


def test_run_resumes_only_when_input_is_unchanged(spark, tmp_path, caplog):
    def run():
        data_dir, output, run_folder = (
            str(tmp_path / name) for name in ("data", "reports", "run")
        )
        table_trip_count = run_reports(
            read_trips(spark, data_dir), output, run_folder, REPORTS[:1]
        )
        return report_on_archives(spark, data_dir, output, run_folder), table_trip_count

    def append_trips(count):
        entry = "Trips_2019_Q4.csv", make_csv_text([make_l1_trip()] * count)
        write_archives(tmp_path / "data", [archive(f"{count}.zip", entry)])
        write_tables(tmp_path / "data", trips_l1=[make_l1_trip()] * count)

    caplog.set_level(logging.INFO, "spokeline")
    append_trips(1)
    assert run() == run() == (1, 1)
    append_trips(1000)
    assert run() == (1001, 1001)
    assert caplog.text.count("Resuming") == 2


def test_ingest_preserves_table_without_valid_input(spark, tmp_path, caplog):
    table_path = str(tmp_path / "table")
    entry = ("Trips_2019_Q4.csv", make_csv_text([make_l1_trip()]))
    corrupt_dir = write_archives(
        tmp_path / "broken", [{"archive_path": "a.zip", "content": b"?"}]
    )
    valid_dir = write_archives(
        tmp_path / "sound", [archive(f"{n}.zip", entry) for n in range(20)]
    )
    assert collect_rows(ingest_archives(spark, corrupt_dir, table_path)) == []
    ingested_rows = collect_rows(ingest_archives(spark, valid_dir, table_path))
    assert len(ingested_rows) == 20
    assert len(list(tmp_path.glob("table/year=2019/month=10/*.parquet"))) == 1
    assert_same_rows(ingest_archives(spark, corrupt_dir, table_path), ingested_rows)
    assert "Keeping" in caplog.text


def test_ingest_partitions_by_month_and_overwrites_table(
    spark, settings, awkward_tables, tmp_path
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table_path = tmp_path / "table"
    year_one_csv = make_csv_text([make_l1_trip(start_time="0001-01-01 00:00:00")])
    old_archive = archive("old.zip", ("Trips_2019_Q4.csv", year_one_csv))
    old_dir = write_archives(tmp_path / "earlier", [old_archive])
    assert (
        collect_records(ingest_archives(spark, old_dir, str(table_path)))[0][
            "started_at"
        ].year
        == 1
    )

    rows = read_rows(awkward_tables, "trip_archives")
    ingested_df = ingest_archives(
        spark, write_archives(tmp_path / "data", rows), str(table_path)
    )
    canonical_df = ingested_df.select(
        "archive_path", "entry_name", "record_no", *TRIP_COLUMNS
    )
    expected = (
        (path.removeprefix("data/"), *rest) for path, *rest in load_archived_trips(rows)
    )
    assert_same_rows(canonical_df, expected)
    assert_same_rows(ingested_df, collect_rows(prepare(canonical_df)))
    assert (table_path / "year=2020" / "month=3").is_dir()
    assert not (table_path / "year=1").exists()
