from datetime import date
from pathlib import Path

import pytest

from spokeline import cli, commands
from spokeline.catalog import all_queries
from spokeline.plans.report_run import ReportsFailed, read_reports
from tests.support.builders import (
    archive,
    at,
    make_csv_text,
    write_archives,
    make_l1_trip,
    make_l2_trip,
    write_tables,
)
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def data(tmp_path):
    older = archive(
        "older.zip", ("Trips_2019_Q4.csv", make_csv_text([make_l1_trip()] * 2))
    )
    newer = archive("newer.zip", ("Trips_2020_Q1.csv", make_csv_text([make_l2_trip()])))
    return write_archives(tmp_path / "data", [older, newer])


@pytest.fixture
def table(run, data, tmp_path):
    assert run("ingest", data, tmp_path / "landed trips") == 0
    return tmp_path / "landed trips"


@pytest.fixture
def output_of(spark, run, tmp_path):
    def run_and_read_output(*args):
        assert run(*args, "--output", tmp_path / "output") == 0
        return spark.read.parquet(str(tmp_path / "output"))

    return run_and_read_output


def test_reports_from_archives_match_reports_from_ingested_table(
    spark, run, data, tmp_path
):
    assert (
        run("report", data, tmp_path / "direct", "--run-folder", tmp_path / "run") == 0
    )
    assert run("ingest", data, tmp_path / "table") == 0
    assert run("report-table", tmp_path / "table", tmp_path / "landed") == 0
    direct, landed = (
        collect_rows(read_reports(spark, str(tmp_path / n)))
        for n in ("direct", "landed")
    )
    assert len(direct) == 8
    assert_same_rows(direct, landed)


def test_check_prints_archive_entries(run, data, capsys):
    assert run("check", data) == 0
    assert "Trips_2020_Q1.csv" in capsys.readouterr().out


def test_watch_loads_each_archive_once(spark, run, data, tmp_path):
    for _ in range(2):
        assert run("watch", data, tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out" / "trips")).count() == 3


def test_load_csv(spark, run, tmp_path):
    (tmp_path / "Trips_2020_Q1.csv").write_text(
        make_csv_text([make_l2_trip()]) + '"never closed\n'
    )
    assert run("load-csv", tmp_path, tmp_path / "table", tmp_path / "bad") == 0
    loaded_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("table", "bad")
    )
    valid_df = loaded_df.select("line_no", "member_casual", "tripduration")
    assert collect_rows(valid_df) == [(2, "member", 300.0)]
    assert collect_rows(quarantined_df.select("line_no", "reason")) == [
        (3, "broken_quoting")
    ]


def test_exported_csv_reloads_and_passes_validation(spark, run, table, tmp_path):
    assert run("export-csv", table, tmp_path / "files") == 0
    assert (
        run("load-csv", tmp_path / "files", tmp_path / "again", tmp_path / "bad") == 0
    )
    assert run("validate", tmp_path / "again", tmp_path / "judged") == 0
    verdicts_df = spark.read.parquet(str(tmp_path / "judged")).select("verdict")
    assert collect_rows(verdicts_df) == [("clean",)] * 3


def test_redelivered_file_replaces_previous_trips(output_of, data, tmp_path):
    assert output_of("redeliver", data, tmp_path / "store").count() == 3
    write_archives(
        Path(data),
        [archive("redone.zip", ("Trips_2019_Q4.csv", make_csv_text([make_l1_trip()])))],
    )
    current_df = output_of("redeliver", data, tmp_path / "store")
    assert_same_rows(
        current_df.select("archive_path"), [("newer.zip",), ("redone.zip",)]
    )


def test_correction_updates_stored_trips_and_daily_report(output_of, table, tmp_path):
    correction = {"ride_id": "1", "started_at": at("2020-01-05"), "tripduration": 100.0}
    write_tables(
        tmp_path,
        trip_feed=[{"message_id": 7, "sent_at": at("2020-04-01"), **correction}],
    )
    feed_path = tmp_path / "trip_feed.parquet"
    merged_df = output_of("merge", table, feed_path, tmp_path / "trips")
    assert_same_rows(
        merged_df.select("ride_id", "message_id"), [("0A", None), ("1", 7)]
    )
    refreshed_df = output_of("refresh", table, feed_path, tmp_path / "daily")
    assert collect_rows(refreshed_df) == [(date(2020, 1, 5), 2, 200.0)]


def test_stream_resumes_from_previous_run(output_of, tmp_path):
    for count in (1, 2):
        data_dir = write_tables(tmp_path / "tables", trips_l1=[make_l1_trip()])
        stats_df = output_of("stream", "rider_durations", data_dir, tmp_path / "store")
        assert collect_rows(stats_df) == [("gender", "Female", count, 600.0)]


def test_predict_uses_model_saved_by_train(run, output_of, table, tmp_path):
    assert run("train", "duration", table, tmp_path / "model") == 0
    predictions_df = output_of("predict", "duration", table, tmp_path / "model")
    assert_same_rows(
        predictions_df.select("predicted_duration"), [(None,), (None,), (300.0,)]
    )


@pytest.mark.parametrize("target", ["", "older.zip"], ids=["folder", "file"])
def test_ingest_does_not_overwrite_archives(run, data, caplog, target):
    assert run("ingest", data, Path(data) / target) == 1
    assert "no part of a table" in caplog.text
    assert [file.is_file() for file in Path(data).iterdir()] == [True, True]


def test_report_table_rejects_non_canonical_schema(run, empty_tables, tmp_path, caplog):
    assert (
        run("report-table", f"{empty_tables}/trips_l1.parquet", tmp_path / "reports")
        == 1
    )
    assert "needs the columns" in caplog.text


def test_queries_are_listed_and_run_by_name(spark, run, empty_tables, tmp_path, capsys):
    assert run("queries") == 0
    listing = capsys.readouterr().out
    assert all(
        f"  {name}: " in listing and query.__doc__
        for name, query in all_queries().items()
    )
    assert (
        run("query", "combined_trip_count", empty_tables, "--output", tmp_path / "out")
        == 0
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "out"))) == [(0, 0, 0)]
    with pytest.raises(SystemExit):
        run("query", "no_such_query", empty_tables)


def test_report_failure_returns_nonzero_exit_code(run, monkeypatch):
    def raise_report_error(*_):
        raise ReportsFailed({"trips_per_day": OSError("disk full")})

    monkeypatch.setattr(commands, "report_on_archives", raise_report_error)
    assert run("report", "data", "reports") == 1
