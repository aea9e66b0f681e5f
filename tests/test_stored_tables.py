"""Test batch table updates for order independence, idempotency and failure recovery."""

import math
from collections import defaultdict
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from spokeline.plans import queries
from spokeline.plans.daily_report import DailyReport
from spokeline.plans.deliveries import DeliveredTrips
from spokeline.plans.trip_store import TripStore
from spokeline.quality.validation import validate
from spokeline.sources import upsert_table
from spokeline.sources.tables import read_trips
from spokeline.sources.upsert_table import UpsertTable
from tests.support.builders import at, make_raw_df, read_rows, trips
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.plain_loader import iter_csv_entries
from tests.support.stops import stopped_after_writing

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return UpsertTable(spark, str(tmp_path / "table {a}"), SCHEMA, ["key"], max_parts=3)


def test_upsert_replaces_all_rows_for_matching_keys_and_retains_history(spark, table):
    assert (table.version(), collect_rows(table.read())) == (-1, [])
    initial_rows = [("a", 1), ("a", 1), ("b", 2), (None, 3)]
    table.replace(spark.createDataFrame(initial_rows, SCHEMA))
    table.upsert(spark.createDataFrame([("a", 4), (None, 5), ("c", 6)], SCHEMA))
    table.upsert(spark.createDataFrame([("c", 7), ("c", 8)], SCHEMA))
    changed_rows = [("a", 4), (None, 5), ("c", 7), ("c", 8)]
    assert_same_rows(table.read(), [*changed_rows, ("b", 2)])
    assert table.superseded_folders() == []

    table.upsert(spark.createDataFrame([], SCHEMA))
    assert len(table.superseded_folders()) == 4
    assert_same_rows(table.read(), [*changed_rows, ("b", 2)])
    assert_same_rows(table.read(version=0), initial_rows)
    assert_same_rows(table.changes_after(0), changed_rows)


def test_old_versions_expire_unless_written_by_previous_run(spark, table):
    table.replace(spark.createDataFrame([("a", 0)], SCHEMA))
    table_with_retention = replace(table, kept_versions=2)
    for value in range(1, 8):
        table_with_retention.upsert(spark.createDataFrame([("a", value)], SCHEMA))
    versions = sorted(
        int(part.name.partition("-")[0]) for part in Path(table.folder).iterdir()
    )
    assert versions == [0, 6, 7]
    assert [collect_rows(table.read(version)) for version in (6, 7)] == [
        [("a", 6)],
        [("a", 7)],
    ]


def test_compaction_is_deferred_when_rewrite_is_expensive(spark, table, monkeypatch):
    monkeypatch.setattr(upsert_table, "_COST_OF_A_PART", 1)
    table.replace(spark.createDataFrame([("a", 0), ("b", 0)], SCHEMA))
    for value in range(1, 6):
        table.upsert(spark.createDataFrame([("a", value)], SCHEMA))
    assert table.superseded_folders() == []
    assert_same_rows(table.read(), [("a", 5), ("b", 0)])


def test_uncommitted_write_is_invisible_and_committed_version_is_not_rewritten(
    spark, table
):
    table.upsert(spark.createDataFrame([("a", 1)], SCHEMA), version=0)
    # Simulate partial output from a write that failed before committing.
    uncommitted_dir = Path(table.folder) / "0000000001-changes"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("half a file")
    assert (table.version(), collect_rows(table.read())) == (0, [("a", 1)])

    table.upsert(spark.createDataFrame([("a", 2)], SCHEMA), version=1)
    table.upsert(spark.createDataFrame([("a", 3)], SCHEMA), version=1)
    assert collect_rows(table.read()) == [("a", 2)]


def split_feed_into_batches(spark, data_dir):
    """Split the feed into thirds (middle, newest, oldest) so that stale versions arrive last."""
    messages = read_rows(data_dir, "trip_feed")
    messages.sort(key=lambda row: row["sent_at"], reverse=True)
    size = math.ceil(len(messages) / 3)
    return [
        make_raw_df(spark, messages[i * size : (i + 1) * size], "trip_feed")
        for i in (1, 0, 2)
    ]


def test_feed_merge_is_order_independent_and_idempotent(
    spark, awkward_tables, tmp_path
):
    batches = split_feed_into_batches(spark, awkward_tables)
    for batch_df in [*batches, batches[0]]:
        store = TripStore(spark, str(tmp_path))
        store.create(read_trips(spark, awkward_tables))
        store.merge(batch_df)
    assert_matches_sql(
        store.table.read().drop("sent_at"), queries.upsert_trips, awkward_tables
    )
    assert store.table.changes_after(3).isEmpty()


def test_daily_report_recovers_after_interruption(spark, awkward_tables, tmp_path):
    report = DailyReport(spark, str(tmp_path))
    report.create(read_trips(spark, awkward_tables))
    initial_version = report.version()
    first_df, second_df, third_df = split_feed_into_batches(spark, awkward_tables)
    report.apply(first_df)
    with stopped_after_writing("/trips/"):
        report.apply(second_df)
    report.apply(third_df)
    recovered_version = report.version()
    report.apply(first_df)

    assert_matches_sql(
        report.compare_with(initial_version),
        queries.refresh_daily_reports,
        awkward_tables,
    )
    assert report.compare_with(recovered_version).where("refreshed").isEmpty()


def test_extreme_durations_do_not_affect_mean_after_correction(spark, tmp_path):
    def make_message(message_id, ride_id, day, seconds):
        return {
            "message_id": message_id,
            "sent_at": at("2020-06-01"),
            "ride_id": ride_id,
            "started_at": at(f"2020-04-0{day}"),
            "tripduration": seconds,
        }

    outliers = {"huge": 1e300, "nan": math.nan, "endless": math.inf}
    initial_rows = [
        make_message(0, ride_id, 1, seconds)
        for ride_id, seconds in {**outliers, "sound": 100.5}.items()
    ]
    initial_rows += [
        make_message(0, "moved", 2, 7.0),
        *(make_message(0, ride_id, 3, math.inf) for ride_id in "ab"),
    ]
    report = DailyReport(spark, str(tmp_path))
    report.create(trips(spark, initial_rows))
    corrections = [
        make_message(n, ride_id, 1, 10.0)
        for n, ride_id in enumerate([*outliers, "moved", "a"])
    ]
    report.apply(make_raw_df(spark, corrections, "trip_feed"))
    expected = [(date(2020, 4, 1), 6, 150.5 / 6), (date(2020, 4, 3), 1, math.inf)]
    assert_same_rows(report.read(), expected)


def get_latest_deliveries(archives):
    deliveries = defaultdict(list)
    for entry in iter_csv_entries(archives):
        if not entry.missing_columns:
            deliveries[entry.name.rpartition("/")[2]].append(entry)
    for file_name, entries in deliveries.items():
        latest_entry = max(
            entries, key=lambda entry: (entry.archive["modified_at"], *entry.key)
        )
        for record_no, trip in enumerate(latest_entry.trips(), 1):
            yield file_name, record_no, latest_entry.key[0], len(entries), *trip


def test_keeps_only_latest_delivery_per_file(spark, any_tables):
    result_df = queries.archive_replace_redelivered(spark, any_tables)
    assert_same_rows(
        result_df, get_latest_deliveries(read_rows(any_tables, "trip_archives"))
    )


@pytest.mark.parametrize("step", [1, -1], ids=["oldest first", "newest first"])
def test_delivery_load_is_order_independent_idempotent_and_restartable(
    spark, awkward_tables, tmp_path, step
):
    rows = read_rows(awkward_tables, "trip_archives")
    chunks = [rows[:2], rows[2:3], rows[3:]][::step]
    batches = [make_raw_df(spark, chunk, "trip_archives") for chunk in chunks]
    delivered_trips = DeliveredTrips(spark, str(tmp_path))
    with stopped_after_writing("/trips/"):
        delivered_trips.load(batches[2])
    for batch_df in [*batches, batches[0]]:
        delivered_trips.load(batch_df)
    assert_same_rows(delivered_trips.read(), get_latest_deliveries(rows))


def test_every_trip_is_either_clean_or_quarantined(spark, awkward_tables, tmp_path):
    trips_df = read_trips(spark, awkward_tables)
    validate(trips_df.limit(5), str(tmp_path))
    clean_df, quarantine_df = validate(trips_df, str(tmp_path))
    assert not clean_df.isEmpty()
    assert_same_rows(
        clean_df.unionByName(quarantine_df.drop("reasons")), collect_rows(trips_df)
    )
