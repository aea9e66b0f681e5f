"""Test that jobs read expensive inputs in a single pass."""

import pytest

from spokeline.analytics.stations import trending
from spokeline.catalog import all_queries
from spokeline.models.scorecard import scorecard
from spokeline.operators.prepare import prepare
from spokeline.plans.archive_jobs import ingest_archives, report_on_archives
from spokeline.plans.consolidation import consolidate_tables
from spokeline.quality.drift import monthly_drift
from spokeline.reports.standard import top_stations_of_recent_days
from spokeline.sources import unzip
from spokeline.sources.tables import read_trips
from tests.support.builders import (
    archive,
    make_csv_text,
    write_archives,
    make_l1_trip,
    write_tables,
)
from tests.support.compare import collect_rows

ARCHIVES = [
    archive(f"{n}.zip", ("Trips_2019_Q4.csv", make_csv_text([make_l1_trip()])))
    for n in range(3)
]


@pytest.fixture
def inflations(spark, monkeypatch):
    open_count = spark.sparkContext.accumulator(0)
    open_entry = unzip._open_entry

    def open_entry_spy(zip_file, name):
        open_count.add(1)
        return open_entry(zip_file, name)

    monkeypatch.setattr(unzip, "_open_entry", open_entry_spy)
    return open_count


@pytest.mark.parametrize(
    "name",
    ["archive_repeated_entries", "archive_infer_schema", "stream_archive_ingest"],
)
def test_query_decompresses_each_entry_once(spark, tmp_path, inflations, name):
    assert collect_rows(
        all_queries()[name](spark, write_tables(tmp_path, trip_archives=ARCHIVES))
    )
    assert inflations.value == len(ARCHIVES)


@pytest.mark.parametrize("job", [ingest_archives, report_on_archives])
def test_folder_job_decompresses_each_entry_once(spark, tmp_path, inflations, job):
    job(spark, write_archives(tmp_path / "data", ARCHIVES), str(tmp_path / "output"))
    assert inflations.value == len(ARCHIVES)


def test_consolidation_opens_archives_only_to_validate_and_load(
    spark, tmp_path, monkeypatch
):
    open_count = spark.sparkContext.accumulator(0)
    open_archive = unzip._open

    def open_archive_spy(row):
        open_count.add(1)
        return open_archive(row)

    monkeypatch.setattr(unzip, "_open", open_archive_spy)
    data_dir = write_tables(tmp_path / "data", trip_archives=ARCHIVES)
    assert collect_rows(consolidate_tables(spark, data_dir, str(tmp_path / "output")))
    # All archives contain the same file, so only one is loaded.
    assert open_count.value == len(ARCHIVES) + 1


@pytest.mark.parametrize(
    "analysis", [top_stations_of_recent_days, trending, scorecard, monthly_drift]
)
def test_analysis_reads_each_trip_once(spark, small_tables, analysis):
    trips_df = prepare(read_trips(spark, small_tables))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    assert collect_rows(analysis(trips_df.mapInArrow(count_rows, trips_df.schema)))
    assert rows_read.value == trips_df.count()
