"""Test streaming jobs with out-of-order input and restarts after mid-batch interruptions."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest

from spokeline.schema import L1, L2
from spokeline.sources.archive_folders import stream_archive_folder
from spokeline.sources.tables import SCHEMAS, stream_prepared_trips, stream_table
from spokeline.streaming import feed, queries, reports
from spokeline.streaming.archives import ArchiveIngest
from spokeline.streaming.job import RETAINED_VERSIONS_SETTING
from tests.support.builders import (
    archive,
    at,
    make_csv_text,
    write_archives,
    make_l1_trip,
    make_l2_trip,
    read_rows,
    write_tables,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_loader import (
    load_archived_trips,
    iter_csv_entries,
    is_corrupt_archive,
    filter_zip_archives,
)
from tests.support.stops import stopped_after_writing


def make_table_source(name):
    return partial(stream_table, name=name, files_per_batch=1)


def make_trip_source(*layouts):
    return lambda spark, folder: stream_prepared_trips(
        spark, folder, *layouts, files_per_batch=1
    )


def run_with_restart(spark, job_class, source, stop_after_table, data_dir, tmp_path):
    tables = {name: read_rows(data_dir, name) for name in SCHEMAS}
    for rows in tables.values():
        Random(7).shuffle(rows)

    def run_batch(index):
        inbox = write_tables(
            tmp_path / "inbox", **{n: rows[index::3] for n, rows in tables.items()}
        )
        job = job_class(spark, str(tmp_path / "job"))
        job.run(source(spark, inbox))
        return job

    run_batch(0)
    with stopped_after_writing(f"/job/{stop_after_table}/"):
        run_batch(1)
    return run_batch(2)


JOBS = {
    queries.stream_current_trips: (
        feed.CurrentTrips,
        make_table_source("trip_feed"),
        "trips",
    ),
    queries.stream_daily_reports: (
        feed.LiveDailyReport,
        make_table_source("trip_feed"),
        "days",
    ),
    queries.stream_station_windows: (
        feed.StationWindows,
        make_table_source("trip_feed"),
        "windows",
    ),
    queries.stream_monthly_top_station: (
        reports.MonthlyTopStation,
        make_trip_source(),
        "report",
    ),
    queries.stream_recent_top_stations: (
        reports.RecentTopStations,
        make_trip_source(L2),
        "tallies",
    ),
    queries.stream_rider_durations: (
        reports.RiderDurations,
        make_trip_source(L1),
        "figures",
    ),
    queries.stream_station_busy_spells: (
        reports.DepartureSessions,
        make_trip_source(L2),
        "spells",
    ),
}


def is_late(message):
    is_complete = None not in (
        message[name] for name in ("ride_id", "start_station_id", "started_at")
    )
    return (
        is_complete
        and (message["sent_at"] - message["started_at"]).total_seconds() > 7200
    )


@pytest.mark.parametrize(
    ("query", "table", "belongs"),
    [
        (
            queries.stream_current_trips,
            "quarantine",
            lambda message: message["ride_id"] is None,
        ),
        (queries.stream_station_windows, "late", is_late),
    ],
)
def test_invalid_and_late_messages_are_quarantined_exactly_once(
    spark, awkward_tables, tmp_path, query, table, belongs
):
    job = run_with_restart(spark, *JOBS[query], awkward_tables, tmp_path)
    expected = [
        (m["message_id"],) for m in read_rows(awkward_tables, "trip_feed") if belongs(m)
    ]
    assert expected
    assert_same_rows(
        spark.read.parquet(f"{job.folder}/{table}").select("message_id"), expected
    )


def expected_load_log(rows):
    for row in filter_zip_archives(rows):
        rejected_flags = [
            bool(entry.missing_columns) for entry in iter_csv_entries([row])
        ]
        loaded_trips = load_archived_trips([row])
        start_times = [trip[5] for trip in loaded_trips if trip[5]]
        yield (
            row["archive_path"],
            "broken" if is_corrupt_archive(row) else "loaded",
            *(
                rejected_flags.count(False),
                rejected_flags.count(True),
                len(loaded_trips),
            ),
            *(min(start_times, default=None), max(start_times, default=None)),
        )


def test_load_log(spark, any_tables):
    result_df = queries.stream_archive_ingest(spark, any_tables)
    assert_same_rows(
        result_df, expected_load_log(read_rows(any_tables, "trip_archives"))
    )


def test_archives_are_loaded_exactly_once(spark, awkward_tables, tmp_path):
    source = make_table_source("trip_archives")
    job = run_with_restart(
        spark, ArchiveIngest, source, "trips", awkward_tables, tmp_path
    )
    rows = read_rows(awkward_tables, "trip_archives")
    assert_same_rows(job.trips(), load_archived_trips(rows))
    assert_same_rows(job.result(), expected_load_log(rows))
    rejected_rows = collect_rows(job.rejects().select("archive_path", "reason"))
    assert ("data/zero.zip", "broken_archive") in rejected_rows


def test_running_job_ingests_new_archives_from_watched_folder(spark, tmp_path):
    inbox = write_archives(tmp_path / "inbox", [])
    job = ArchiveIngest(spark, str(tmp_path / "job"))
    assert collect_rows(job.result()) == []
    (query,) = job.start(stream_archive_folder(spark, inbox), every="100 milliseconds")
    try:
        for count in (1, 2):
            entry = "Trips_2020_Q1.csv", make_csv_text([make_l2_trip()] * count)
            write_archives(tmp_path / "inbox", [archive("upload.tmp", entry)])
            (tmp_path / "inbox" / "upload.tmp").rename(
                tmp_path / "inbox" / f"{count}.zip"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    load_log_df = job.result().select("archive_path", "trip_count")
    assert_same_rows(load_log_df, [("1.zip", 1), ("2.zip", 2)])


def test_watch_logs_empty_and_hidden_archives_once(spark, tmp_path):
    def write_and_watch(*names):
        entry = "Trips_2020_Q1.csv", make_csv_text([make_l2_trip()])
        inbox = write_archives(
            tmp_path / "inbox", [archive(name, entry) for name in names]
        )
        (tmp_path / "inbox" / "empty.zip").touch()
        load_log_df = ArchiveIngest(spark, str(tmp_path / "job")).watch(inbox)
        return load_log_df.select("archive_path", "status", "trip_count")

    initial_rows = [
        ("a.zip", "loaded", 1),
        ("_b.zip", "loaded", 1),
        ("empty.zip", "broken", 0),
    ]
    assert_same_rows(write_and_watch("a.zip", "_b.zip"), initial_rows)
    with stopped_after_writing("/job/trips/"):
        write_and_watch(".c.zip")
    assert_same_rows(write_and_watch(), [*initial_rows, (".c.zip", "loaded", 1)])
    assert ArchiveIngest(spark, str(tmp_path / "job")).trips().count() == 3


def test_running_watch_detects_empty_archive(spark, tmp_path):
    inbox = write_archives(tmp_path / "inbox", [])
    job = ArchiveIngest(spark, str(tmp_path / "job"))

    def wait_for(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not watch_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        watch_future = pool.submit(job.watch, inbox, "200 milliseconds")
        try:
            wait_for(lambda: len(spark.streams.active) == 2)
            (tmp_path / "inbox" / "late.zip").touch()
            wait_for((tmp_path / "job/load_log/batch=-1/_SUCCESS").exists)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        job.result().select("archive_path", "status"), [("late.zip", "broken")]
    )


def test_daily_report_updates_incrementally_without_scanning_history(spark, tmp_path):
    def run_batch(ride_ids, day):
        timestamps = {
            "sent_at": at(f"2020-05-0{day}"),
            "started_at": at(f"2020-04-0{day}"),
        }
        messages = [
            {"message_id": n, "ride_id": str(n), "tripduration": 6.0, **timestamps}
            for n in ride_ids
        ]
        (query,) = job.start(
            job.source(write_tables(tmp_path / "inbox", trip_feed=messages))
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsUpdated

    job = feed.LiveDailyReport(spark, str(tmp_path / "job"))
    assert (run_batch(range(2000), day=1), run_batch([7, 8], day=2)) == (2000, 2)
    assert_same_rows(job.result().drop("start_date"), [(1998, 6.0), (2, 6.0)])
    # Besides the keyed state, only daily aggregates are stored, so there is no history to scan.
    row_counts = (
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "job").rglob("*.parquet")
    )
    assert sum(row_counts) == 3


def test_daily_report_applies_corrections_without_per_ride_python_calls(
    spark, tmp_path
):
    def run_batch(*message_ids):
        ride = {"ride_id": "a", "sent_at": at("2020-05-01")}
        messages = [
            ride
            | {
                "message_id": n,
                "started_at": at(f"2020-04-0{n}"),
                "tripduration": 10.0 * n,
            }
            for n in message_ids
        ]
        (query,) = job.start(
            job.source(write_tables(tmp_path / "inbox", trip_feed=messages))
        )
        query.awaitTermination()
        operators = [state.operatorName for state in query.lastProgress.stateOperators]
        assert operators == ["stateStoreSave"]
        return [(date.day, *metrics) for date, *metrics in collect_rows(job.result())]

    job = feed.LiveDailyReport(spark, str(tmp_path / "job"))
    assert run_batch(2) == run_batch(1, 2) == [(2, 1, 20.0)]
    assert run_batch(5, 3) == run_batch(4) == [(5, 1, 50.0)]


def test_stream_expires_old_snapshots(spark, settings, tmp_path):
    settings({RETAINED_VERSIONS_SETTING: 2})
    for _ in range(4):
        data_dir = write_tables(tmp_path / "inbox", trips_l1=[make_l1_trip()])
    job = reports.RiderDurations(spark, str(tmp_path / "job"))
    assert collect_rows(job.run(make_trip_source(L1)(spark, data_dir))) == [
        ("gender", "Female", 4, 600.0)
    ]
    assert len(list(tmp_path.glob("job/figures/*"))) == 2


def deliver_starts(spark, job, inbox, *starts):
    data_dir = write_tables(
        inbox, trips_l2=[make_l2_trip(started_at=start) for start in starts]
    )
    return collect_rows(job.run(stream_prepared_trips(spark, data_dir, L2)))


def test_late_departure_merges_two_sessions(spark, tmp_path):
    job = reports.DepartureSessions(spark, str(tmp_path / "job"))
    run_batch = partial(deliver_starts, spark, job, tmp_path)
    assert (
        run_batch("2020-01-01 23:50:00", "2020-01-02 00:10:00", "2020-01-02 00:20:01")
        == []
    )
    assert run_batch("2020-01-02 00:00:00") == [
        ("10", datetime(2020, 1, 1, 23, 50), datetime(2020, 1, 2, 0, 10), 3)
    ]


def test_batch_writes_sessions_only_for_affected_days(spark, tmp_path):
    run_batch = partial(
        deliver_starts,
        spark,
        reports.DepartureSessions(spark, str(tmp_path / "job")),
        tmp_path,
    )
    run_batch(
        *(
            f"2020-01-{day:02} 08:{minute}:00"
            for day in range(1, 30)
            for minute in (15, 25)
        )
    )
    assert len(run_batch("2020-01-09 08:35:00")) == 29
    written_df = spark.read.parquet(str(max(tmp_path.glob("job/spells/*")))).drop("day")
    assert collect_rows(written_df) == [
        ("10", datetime(2020, 1, 9, 8, 15), datetime(2020, 1, 9, 8, 35), 3)
    ]


def test_recent_top_stations_drops_days_outside_window(spark, tmp_path):
    job = reports.RecentTopStations(spark, str(tmp_path / "job"))

    def run_batch(*days):
        start_times = (f"2020-01-{day:02} 08:00:00" for day in days)
        top_stations = deliver_starts(spark, job, tmp_path, *start_times)
        return {row[0].day: row[3] for row in top_stations}

    assert run_batch(1, 2) == {1: 1, 2: 1}
    assert run_batch(16) == {2: 1, 16: 1}
    assert run_batch(1, 2) == {2: 2, 16: 1}


def test_out_of_order_events_are_kept_only_within_watermark(spark, tmp_path):
    job = feed.StationWindows(spark, str(tmp_path / "job"), max_disorder="1 day")
    for index, start in enumerate(
        ["2020-04-10 12:00", "2020-04-09 12:00", "2020-04-01 12:00"]
    ):
        message = {
            "message_id": index,
            "ride_id": str(index),
            "start_station_id": str(index),
        }
        message |= {"started_at": at(start), "sent_at": at(start)}
        data_dir = write_tables(tmp_path, trip_feed=[message])
        windows_df = job.run(stream_table(spark, data_dir, "trip_feed"))
    assert_same_rows(
        windows_df.groupBy("start_station_id").sum("departures"), [("0", 4), ("1", 4)]
    )


def test_job_leaves_spark_config_unchanged(spark, empty_tables):
    original_conf = spark.conf.getAll
    queries.stream_rider_durations(spark, empty_tables)
    assert spark.conf.getAll == original_conf
