import io
import tracemalloc
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    spark_partition_id,
    substring_index,
)

from spokeline.quality.queries import archive_repeated_entries
from spokeline.sources import archives, queries, unzip
from spokeline.sources.archive_folders import read_archive_folder
from spokeline.sources.csv_lines import infer_file_schemas
from spokeline.sources.tables import read_table
from tests.support.builders import (
    archive,
    make_csv_text,
    write_archives,
    make_raw_df,
    make_l1_trip,
    read_rows,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_loader import (
    load_archived_trips,
    iter_csv_entries,
    is_corrupt_archive,
    parse_csv,
    filter_zip_archives,
)


def get_readable_entries(data_dir):
    return [
        e
        for e in iter_csv_entries(read_rows(data_dir, "trip_archives"))
        if e.records is not None
    ]


def test_records_match_reference(spark, any_tables):
    assert_same_rows(
        archives.archive_records(read_table(spark, any_tables, "trip_archives")),
        (
            (*entry.key, record_no, row)
            for entry in get_readable_entries(any_tables)
            for record_no, row in enumerate(entry.rows, 1)
        ),
    )


def test_trips_match_reference(spark, any_tables):
    assert_same_rows(
        archives.archive_trips(read_table(spark, any_tables, "trip_archives")),
        load_archived_trips(read_rows(any_tables, "trip_archives")),
    )


def test_profile_matches_reference(spark, any_tables):
    assert_same_rows(
        queries.archive_profile(spark, any_tables),
        (
            (
                *entry.key,
                len(entry.rows),
                len(entry.header),
                entry.header,
                entry.rows[:5],
            )
            for entry in get_readable_entries(any_tables)
        ),
    )


def test_layout_check_matches_reference(spark, any_tables):
    def make_expected_row(entry):
        unused = set(entry.header) - {None, *entry.layout.needed_columns}
        missing = entry.missing_columns
        return (*entry.key, entry.layout.name, not missing, missing, sorted(unused))

    result = queries.archive_layout_check(spark, any_tables)
    assert_same_rows(result, map(make_expected_row, get_readable_entries(any_tables)))


def test_rejects_match_reference(spark, any_tables):
    rows = filter_zip_archives(read_rows(any_tables, "trip_archives"))
    expected = [
        (row["archive_path"], None, "broken_archive")
        for row in rows
        if is_corrupt_archive(row)
    ]
    expected += [
        (*entry.key, "unreadable_entry" if entry.records is None else "missing_columns")
        for entry in iter_csv_entries(rows)
        if entry.missing_columns
    ]
    result = collect_rows(queries.archive_rejects(spark, any_tables))
    assert_same_rows([row[:3] for row in result], expected)
    assert all(detail for *_, detail in result)


def test_detects_duplicate_entries(spark, any_tables):
    originals, expected = {}, []
    for entry in sorted(get_readable_entries(any_tables), key=lambda entry: entry.key):
        if not entry.missing_columns and (trip_counts := Counter(entry.trips())):
            original = originals.setdefault(frozenset(trip_counts.items()), entry.key)
            if original != entry.key:
                expected.append((*entry.key, *original, trip_counts.total()))
    assert_same_rows(archive_repeated_entries(spark, any_tables), expected)


def test_inferred_entry_schemas_match_plain_csv_files(spark, any_tables):
    def to_quoted_line(record):
        return ",".join(
            '"' + (field or "").replace('"', '""') + '"' for field in record
        )

    lines = [
        {
            "file_name": "|".join(entry.key),
            "line_no": line_no,
            "line_text": to_quoted_line(record),
        }
        for entry in get_readable_entries(any_tables)
        for line_no, record in enumerate(entry.records)
    ]
    expected = collect_rows(
        infer_file_schemas(make_raw_df(spark, lines, "trip_csv_lines"))
    )
    assert_same_rows(
        queries.archive_infer_schema(spark, any_tables),
        ((*name.split("|"), *column) for name, *column in expected),
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"large_bytes": 0}, {"large_bytes": 0, "content_bytes": 500}],
    ids=["in one piece", "dealt out", "partly in ranges"],
)
def test_folder_source_matches_table_source(spark, awkward_tables, tmp_path, limits):
    rows = read_rows(awkward_tables, "trip_archives")
    folder = write_archives(tmp_path / "drop [1] %41", rows)
    write_archives(tmp_path / folder / "deeper", rows)
    paths_before = sorted(tmp_path.rglob("*"))
    table_df = read_table(spark, awkward_tables, "trip_archives").withColumn(
        "archive_path", substring_index("archive_path", "/", -1)
    )
    files_df = read_archive_folder(spark, folder, **limits)

    assert_same_rows(
        archives.archive_trips(files_df), collect_rows(archives.archive_trips(table_df))
    )
    rejects_df, expected_df = (
        archives.rejects(archives.archive_entries(df)) for df in (files_df, table_df)
    )
    assert_same_rows(rejects_df, collect_rows(expected_df))
    assert sorted(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize(
    "limits", [{}, {"content_bytes": 0}], ids=["by Spark", "in ranges"]
)
def test_loads_hidden_archive_files(spark, tmp_path, limits):
    counts = {"a.zip": 1, "_b.zip": 10, ".c.zip": 100, "_B é+%41 [x].zip": 2}
    rows = [
        archive(n, ("Trips_2019_Q4.csv", make_csv_text([make_l1_trip()] * k)))
        for n, k in counts.items()
    ]
    folder = write_archives(
        tmp_path / "drop [é]", [*rows, rows[0] | {"archive_path": "_not.zip.tmp"}]
    )
    (tmp_path / folder / "_empty.zip").touch()
    (tmp_path / folder / "_folder.zip").mkdir()
    files_df = read_archive_folder(spark, folder, **limits)
    assert_same_rows(
        archives.archive_trips(files_df).groupBy("archive_path").count(), counts.items()
    )
    rejects_df = archives.rejects(archives.archive_entries(files_df)).select(
        "archive_path", "reason"
    )
    assert_same_rows(rejects_df, [("_empty.zip", "broken_archive")])


def test_only_oversized_archives_require_arrow_filesystem(spark, tmp_path, monkeypatch):
    def deny_access(uri):
        raise OSError("no credentials")

    monkeypatch.setattr(unzip, "arrow_file_system", deny_access)
    entry = "Trips_2019_Q4.csv", make_csv_text([make_l1_trip()])
    folder = write_archives(
        tmp_path, [archive("a.zip", entry), archive("_b.zip", entry)]
    )
    assert (
        archives.archive_trips(
            read_archive_folder(spark, folder, large_bytes=0)
        ).count()
        == 2
    )
    with pytest.raises(
        unzip.StorageError, match="its own access to that storage: no credentials"
    ):
        read_archive_folder(spark, folder, content_bytes=0)


def test_large_entry_is_parsed_by_multiple_tasks(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    rows = [
        make_l1_trip(trip_id=n, to_station_name=f"line\nbreak {n}")
        for n in range(1, 40_001)
    ]
    folder = write_archives(
        tmp_path, [archive("big.zip", ("Trips_2019_Q4.csv", make_csv_text(rows)))]
    )
    trips_df = archives.archive_trips(
        read_archive_folder(spark, folder, large_bytes=1000)
    )
    correctly_numbered_count, task_count = (
        trips_df.withColumn("task", spark_partition_id())
        .agg(count_if(col("ride_id") == col("record_no")), count_distinct("task"))
        .first()
    )
    assert correctly_numbered_count == len(rows)
    assert task_count > 1


def test_larger_archives_are_distributed_across_tasks(spark, tmp_path):
    def make_trip_archive(name, count):
        rows = [make_l1_trip(trip_id=n) for n in range(count)]
        return archive(f"{name}.zip", ("Trips_2019_Q4.csv", make_csv_text(rows)))

    archive_rows = [make_trip_archive(n, 500 if n < 16 else 1) for n in range(400)]
    trips_df = archives.archive_trips(
        read_archive_folder(spark, write_archives(tmp_path, archive_rows))
    )
    rows_per_task = [
        count
        for _, count in collect_rows(trips_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(rows_per_task) == 16 * 500 + 384
    assert max(rows_per_task) < 15 * 500 or spark.sparkContext.defaultParallelism == 1


@settings(max_examples=3000, deadline=None, derandomize=True)
@given(st.text('a,""\r\n\n', max_size=14), st.integers(1, 6))
def test_record_splitting_is_independent_of_block_boundaries(text, block_chars):
    try:
        blocks = list(unzip.read_records(io.StringIO(text, newline="\n"), block_chars))
    except ValueError:
        assert parse_csv(text) is None
        with pytest.raises(ValueError, match="quoting"):
            unzip.count_records(io.StringIO(text, newline="\n"), block_chars)
    else:
        records = [
            parse_csv(record, one_line=True)[0] for block in blocks for record in block
        ]
        assert records == parse_csv(text)
        assert unzip.count_records(io.StringIO(text, newline="\n"), block_chars) == len(
            records
        )


def unpack_locally(row):
    str_type = pa.string()
    columns = {
        "problem": str_type,
        "first_record_no": pa.int64(),
        "records": pa.list_(str_type),
    }
    batches = unzip.unpack(
        [pa.RecordBatch.from_pylist([row])], pa.schema(columns), preview=None
    )
    return [block for batch in batches for block in batch.to_pylist()]


def test_streamed_entry_matches_buffered_and_is_rejected_if_tail_is_malformed(
    monkeypatch,
):
    text = "a,b\n" + '1,"two\nlines"\n' * 200_000
    buffered_blocks = unpack_locally(archive("a.zip", ("a.csv", text)))
    monkeypatch.setattr(unzip, "HELD_ENTRY_BYTES", 0)
    assert len(buffered_blocks) > 1
    assert unpack_locally(archive("a.zip", ("a.csv", text))) == buffered_blocks
    assert unpack_locally(archive("a.zip", ("a.csv", text + '"open'))) == [
        {"problem": "unreadable_entry", "first_record_no": None, "records": None}
    ]


def test_loads_very_long_record():
    length = 257 << 20
    blocks = unpack_locally(
        archive("a.zip", ("a.csv", b"a\nshort\n" + b"x" * length + b"\nend"))
    )
    assert [len(record) for block in blocks for record in block["records"]] == [
        5,
        length,
        3,
    ]


def test_unterminated_quote_is_rejected_with_bounded_memory():
    malformed_archive = archive(
        "a.zip", ("a.csv", b'a\n"' + b"line\n" * (unzip.HELD_ENTRY_BYTES // 5 + 1))
    )
    tracemalloc.start()
    try:
        (block,) = unpack_locally(malformed_archive)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert block["problem"] == "unreadable_entry"
    assert peak_bytes < 16 * unzip.BLOCK_CHARS


def test_corrupt_archive_never_raises_or_yields_altered_records():
    valid_archive = archive("a.zip", ("é.csv", "a,b\n1,2\n"))
    rng = Random(0)
    for _ in range(3000):
        # Deliberately corrupt up to three random bytes.
        content = bytearray(valid_archive["content"])
        for _ in range(rng.randint(1, 3)):
            corrupt_byte = rng.choice([0, 1, 12, 14, 255, rng.randrange(256)])
            content[rng.randrange(len(content))] = corrupt_byte
        for block in unpack_locally(valid_archive | {"content": bytes(content)}):
            assert block["records"] in (None, ["1,2"])
