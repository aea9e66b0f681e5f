from itertools import groupby, product
from operator import itemgetter

import pytest
from pyspark.sql.functions import col, desc

from spokeline.functions.csv_text import header_names
from spokeline.plans.csv_jobs import load_csv_trips
from spokeline.schema import TRIP_SCHEMA
from spokeline.sources.archives import archive_trips
from spokeline.sources.csv_files import read_csv, write_csv, write_report
from spokeline.sources.csv_lines import read_csv_folder
from spokeline.sources.queries import combine_trips
from spokeline.sources.tables import read_table
from tests.support.builders import archive, at, make_raw_df, read_rows, trips
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_loader import CsvFile, parse_csv


def generate_all_strings(alphabet, max_len):
    return [
        "".join(chars)
        for n in range(max_len + 1)
        for chars in product(alphabet, repeat=n)
    ]


def test_line_splitting_matches_reference_parser(spark):
    texts = generate_all_strings('a,"\n', 6) + [
        '"' + 'x"",' * 50_000 + '"',
        '"a"' + ",b" * 50_000,
    ]
    lines_df = spark.createDataFrame([(text,) for text in texts], "text string")
    expected = [((parse_csv(text, one_line=True) or [[]])[0],) for text in texts]
    assert collect_rows(lines_df.select(header_names(col("text")))) == expected


def test_every_line_is_loaded_or_quarantined(spark, any_tables, tmp_path):
    loaded, quarantined = [], []
    lines = sorted(
        tuple(row.values()) for row in read_rows(any_tables, "trip_csv_lines")
    )
    for name, (header_line, *data_lines) in groupby(lines, itemgetter(0)):
        header = parse_csv(header_line[2], one_line=True) or []
        if CsvFile(name, header).missing_columns:
            quarantined.append((*header_line, "missing_columns"))
            continue
        for line in data_lines:
            record = parse_csv(line[2], one_line=True)
            if record is None:
                quarantined.append((*line, "broken_quoting"))
            else:
                loaded += [
                    (*line[:2], *trip)
                    for trip in CsvFile(name, header + record).trips()
                ]

    result_df = load_csv_trips(
        read_table(spark, any_tables, "trip_csv_lines"), str(tmp_path / "bad")
    )
    assert_same_rows(result_df, loaded)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "bad")).drop("missing_columns"), quarantined
    )


def test_read_csv_folder_numbers_lines_across_input_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    lines = [f"line {n}" if n % 7 else "" for n in range(1, 2000)]
    (tmp_path / "long +%41.csv").write_text("\n".join(lines))
    # The second line's byte is deliberately not UTF-8.
    (tmp_path / "short.csv").write_bytes(b"\xef\xbb\xbfa\r\n\xff\r\nb\rc\n")
    (tmp_path / "notes.txt").write_text("not a table")
    (tmp_path / "_hidden.csv").write_text("\n".join(lines))
    file_names = "long +%41.csv", "_hidden.csv"
    expected = [
        (name, n, text) for name in file_names for n, text in enumerate(lines, 1)
    ]
    expected += [("short.csv", n, text) for n, text in enumerate(["a", "�", "b\rc"], 1)]
    assert_same_rows(read_csv_folder(spark, str(tmp_path)), expected)


def read_report_text(report_dir):
    (file,) = report_dir.glob("*.csv")
    return file.read_text("utf-8")


def test_write_report_overwrites_with_single_sorted_file(spark, settings, tmp_path):
    settings(
        {"spark.sql.adaptive.enabled": False, "spark.sql.files.maxRecordsPerFile": 10}
    )
    report_dir = tmp_path / "reports" / "numbers.csv"
    write_report(spark.range(5000).repartition(8).orderBy(desc("id")), str(report_dir))
    assert read_report_text(report_dir).split() == [
        "id",
        *map(str, range(4999, -1, -1)),
    ]

    strings_df = spark.createDataFrame(
        [(None, "", ' "a", b ')], "a string, b string, c string"
    )
    write_report(strings_df, str(report_dir))
    assert read_report_text(report_dir) == 'a,b,c\n,""," ""a"", b "\n'
    write_report(strings_df.limit(0), str(report_dir))
    assert read_report_text(report_dir) == "a,b,c\n"


def test_report_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    texts = [
        None,
        "a",
        "é\U0001f6b2",
        "﻿",
        "x" * 100_000,
        *generate_all_strings('a,"\\ \r\n#\0\t', 4),
    ]
    rows = [(text, text) for text in texts] + [("a", "b")]
    report_df = spark.createDataFrame(rows, "a string, b string")
    write_report(report_df, str(tmp_path / "texts.csv"))
    loaded_df = read_csv(
        spark, str(tmp_path / "texts.csv"), report_df.schema, keep_empty_text=True
    )
    assert collect_rows(loaded_df) == rows


def test_export_round_trip_preserves_extreme_values(spark, tmp_path):
    times = [
        "0001-01-01",
        "1582-10-10 12:00",
        "1969-12-31 23:59:59",
        "9999-12-31 23:59:59",
    ]
    numbers = [
        float("nan"),
        float("inf"),
        float("-inf"),
        5e-324,
        1.7976931348623157e308,
    ]
    rows = (
        [{"started_at": at(time)} for time in times]
        + [{"end_lat": x} for x in numbers]
        + [{}]
    )
    write_csv(trips(spark, rows), str(tmp_path / "export"))
    loaded_df = read_csv(spark, str(tmp_path / "export"), TRIP_SCHEMA)
    assert_same_rows(loaded_df, collect_rows(trips(spark, rows)))


def test_archive_loader_reads_exported_csv_unchanged(spark, small_tables, tmp_path):
    write_csv(
        combine_trips(spark, small_tables),
        str(tmp_path / "export"),
        records_per_file=500,
    )
    files = [(file.name, file.read_bytes()) for file in tmp_path.glob("export/*.csv")]
    loaded_df = archive_trips(
        make_raw_df(spark, [archive("export.zip", *files)], "trip_archives")
    )
    exported_df = read_csv(spark, str(tmp_path / "export"), TRIP_SCHEMA)
    assert len(files) > 2
    assert_same_rows(loaded_df.select(exported_df.columns), collect_rows(exported_df))


def test_header_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()
