import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, sha2, timestamp_seconds

from spokeline.operators.lookup import BROADCAST_LIMIT_SETTING
from spokeline.plans import consolidation, queries
from spokeline.plans.consolidation import consolidate, consolidate_tables
from spokeline.schema import TRIP_COLUMNS, TRIP_SCHEMA, TRIP_TYPES
from spokeline.sources.archives import archive_entries, is_skewed
from spokeline.sources.tables import read_table, read_trips
from tests.support.builders import (
    archive,
    at,
    make_csv_text,
    make_raw_df,
    make_l1_trip,
    make_l2_trip,
    write_tables,
)
from tests.support.compare import assert_schema, assert_same_rows, collect_records
from tests.support.shuffles import shuffle_files


def make_feed_message(message_id, ride_id, day, **overrides):
    timestamps = {"started_at": at("2020-01-01"), "ended_at": at("2020-01-01 00:01")}
    metadata = {
        "message_id": message_id,
        "sent_at": at(f"2020-06-0{day}"),
        "ride_id": ride_id,
    }
    return (
        metadata
        | timestamps
        | {"start_station_id": "10", "tripduration": 60.0}
        | overrides
    )


def test_deduplicates_rides_and_reports_rejected_records(spark, tmp_path, caplog):
    def make_delivery(day, *ride_ids):
        entry = "Trips_2020_Q1.csv", make_csv_text(
            [make_l2_trip(ride_id=ride_id) for ride_id in ride_ids]
        )
        return archive(f"{day}.zip", entry, day=day)

    csv_lines = [*make_csv_text([make_l1_trip(trip_id=1)]).splitlines(), '"broken']
    data_dir = write_tables(
        tmp_path / "data",
        trip_archives=[
            make_delivery(1, "replaced"),
            make_delivery(2, "1"),
            make_delivery(3, "x") | {"content": b""},
        ],
        trip_csv_lines=[
            {"file_name": "Trips_2019_Q4.csv", "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(csv_lines)
        ],
        trip_feed=[
            *[make_feed_message(1, "fixed", 2)] * 2,
            make_feed_message(2, "fixed", 1, tripduration=1.0),
            make_feed_message(3, "spoilt", 1, tripduration=0.0),
        ],
        trips_l1=[make_l1_trip(trip_id=1), *[make_l1_trip(trip_id=None)] * 2],
        trips_l2=[make_l2_trip(ride_id="fixed"), make_l2_trip(ride_id="spoilt")],
        trips_spring=[make_l2_trip(ride_id="spring")],
    )
    caplog.set_level("INFO", "spokeline")
    for _ in range(2):
        trusted_df = consolidate_tables(spark, data_dir, str(tmp_path / "out"))

    def read_output(name, *columns):
        return spark.read.parquet(str(tmp_path / "out" / name)).select(*columns)

    assert_schema(trusted_df, f"{TRIP_SCHEMA}, copies bigint, sources array<string>")
    assert_same_rows(
        trusted_df.select("ride_id", "tripduration", "copies", "sources"),
        [
            ("1", 300.0, 3, ["trip_archives", "trip_csv_lines", "trips_l1"]),
            ("fixed", 60.0, 4, ["trip_feed", "trips_l2"]),
            ("spring", 300.0, 1, ["trips_spring"]),
        ],
    )
    assert_same_rows(
        read_output("trips/verdict=quarantine", "ride_id", "source", "reasons"),
        [
            *[(None, "trips_l1", ["no_ride_id"])] * 2,
            ("spoilt", "trip_feed", ["bad_duration"]),
        ],
    )
    assert_same_rows(
        read_output("skipped_entries", "archive_path", "reason"),
        [("3.zip", "broken_archive")],
    )
    assert_same_rows(
        read_output("skipped_lines", "line_no", "reason"), [(2, "broken_quoting")]
    )
    assert "3 trips are trusted, 3 are quarantined and 6 lost" in caplog.text


def test_avoids_shuffling_full_rows_for_unique_rides(spark, settings, tmp_path):
    id_col = col("id").cast("string")
    columns = {name: lit(None).cast(dtype) for name, dtype in TRIP_TYPES.items()} | {
        "ride_id": id_col,
        "started_at": timestamp_seconds("id"),
        "ended_at": timestamp_seconds(col("id") + 60),
        "start_station_id": sha2(id_col, 512),
        "tripduration": lit(60.0),
    }
    steps = {"all": 1, "some": 1000}
    sources = {
        name: spark.range(0, 80_000, n, 2).withColumns(columns)
        for name, n in steps.items()
    }
    expected = [(1, ["all"], 79_920), (2, ["all", "some"], 80)]

    with shuffle_files(spark) as shuffle_sizes:
        trusted_df = consolidate(sources, str(tmp_path))
    assert_same_rows(trusted_df.groupBy("copies", "sources").count(), expected)
    assert 0 < sum(shuffle_sizes.values()) < 50 * 80_000

    settings({BROADCAST_LIMIT_SETTING: 0})
    trusted_df = consolidate(sources, str(tmp_path))
    assert_same_rows(trusted_df.groupBy("copies", "sources").count(), expected)


def test_no_spark_jobs_run_after_table_write(spark, tmp_path, monkeypatch):
    sc = spark.sparkContext
    replace_table = consolidation.replace_table

    def write_and_set_job_group(*args, **kwargs):
        result = replace_table(*args, **kwargs)
        sc.setLocalProperty("spark.jobGroup.id", "after the write")
        return result

    monkeypatch.setattr(consolidation, "replace_table", write_and_set_job_group)
    try:
        consolidate(
            {"feed": make_raw_df(spark, [make_feed_message(1, "a", 1)], "trip_feed")},
            str(tmp_path),
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup("after the write")


@pytest.mark.parametrize("trips", [1, 60_000])
def test_detects_archive_skew_with_and_without_inventory(spark, trips):
    rows = [
        archive(
            "a.zip", ("Trips_2019_Q4.csv", make_csv_text([make_l1_trip()] * trips))
        ),
        archive("b.zip", ("Trips_2019_Q4.csv", make_csv_text([make_l1_trip()]))),
        archive("empty.zip"),
        # Deliberately not a valid ZIP file.
        archive("broken.zip") | {"content": b""},
    ]
    archives_df = make_raw_df(spark, rows, "trip_archives")
    expected = trips > 1 and spark.sparkContext.defaultParallelism > 1
    assert (
        is_skewed(archives_df, archive_entries(archives_df))
        == is_skewed(archives_df)
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
@pytest.mark.parametrize(
    ("ride_ids", "outcome"),
    [
        ([], (0, 0, 0)),
        ([None, None], (0, 2, 0)),
        (["a", "a", "a", "", None], (2, 1, 2)),
    ],
)
def test_row_counts_reconcile_for_empty_input_and_null_or_duplicate_ids(
    spark, settings, tmp_path, caplog, ride_ids, outcome, broadcast_bytes
):
    settings({BROADCAST_LIMIT_SETTING: broadcast_bytes})
    caplog.set_level("INFO", "spokeline")
    feed_df = make_raw_df(
        spark, [make_feed_message(1, ride_id, 1) for ride_id in ride_ids], "trip_feed"
    )
    assert consolidate({"feed": feed_df}, str(tmp_path)).count() == outcome[0]
    assert (
        "{} trips are trusted, {} are quarantined and {} lost".format(*outcome)
        in caplog.text
    )


def test_empty_tables_produce_empty_output(spark, empty_tables, tmp_path):
    assert consolidate_tables(spark, empty_tables, str(tmp_path)).count() == 0


def test_row_count_mismatch_fails_the_load(spark, tmp_path, monkeypatch):
    spill = consolidation.spill
    monkeypatch.setattr(
        consolidation, "spill", lambda df: spill(df).where("ride_id != 'b'")
    )
    feed_df = make_raw_df(
        spark, [make_feed_message(1, "a", 1), make_feed_message(2, "b", 1)], "trip_feed"
    )
    with pytest.raises(RuntimeError, match=r"\(1, 0, 0\) aren't 2"):
        consolidate({"feed": feed_df}, str(tmp_path))


def test_consolidate_trips_matches_reference_implementation(spark, awkward_tables):
    def precedence_key(trip):
        values = map(trip.get, ("sent_at", "message_id", "ended_at", *TRIP_COLUMNS))
        return [(0,) if v is None else (2,) if v != v else (1, v) for v in values]

    def is_valid(trip):
        duration = trip["tripduration"]
        birth_year = trip["birthyear"]
        has_required_fields = None not in (
            trip["started_at"],
            trip["ended_at"],
            trip["start_station_id"],
            duration,
        )
        return (
            has_required_fields
            and (duration > 0 or math.isnan(duration))
            and (birth_year is None or 1919 <= birth_year <= 2003)
        )

    sources = {
        "trip_archives": queries.archive_replace_redelivered(spark, awkward_tables),
        "trip_csv_lines": queries.csv_load_trips(spark, awkward_tables),
        "trip_feed": read_table(spark, awkward_tables, "trip_feed"),
        "trips_l1": read_trips(spark, awkward_tables).where("layout = 'l1'"),
        "trips_l2": read_trips(spark, awkward_tables).where("layout = 'l2'"),
    }
    versions_by_ride = defaultdict(list)
    for name, df in sources.items():
        for trip in collect_records(df.dropna(subset="ride_id")):
            versions_by_ride[trip["ride_id"]].append(trip | {"source": name})
    assert_same_rows(
        queries.consolidate_trips(spark, awkward_tables),
        (
            (
                *map(latest.get, TRIP_COLUMNS),
                len(versions),
                sorted({v["source"] for v in versions}),
            )
            for versions in versions_by_ride.values()
            if is_valid(latest := max(versions, key=precedence_key))
        ),
    )
