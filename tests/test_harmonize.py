from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from spokeline.functions.parsing import parse_integer, parse_number, parse_time
from spokeline.operators.harmonize import LayoutError, harmonize, harmonize_files
from spokeline.operators.prepare import prepare
from spokeline.schema import CANONICAL, L1, L2, TRIP_TYPES, detect_layout
from spokeline.sources.csv_files import read_csv
from tests.support.builders import (
    at,
    make_csv_text,
    make_raw_df,
    make_l1_trip,
    make_l2_trip,
    trips,
)
from tests.support.compare import collect_records, collect_rows
from tests.support.plain_loader import parse_value


def test_l1_layout_renames_columns_and_fills_defaults(spark):
    raw_df = make_raw_df(spark, [make_l1_trip(tripduration="1,783.0")], "trips_l1")
    assert collect_records(harmonize(raw_df, L1)) == [
        dict.fromkeys(["start_lat", "start_lng", "end_lat", "end_lng"])
        | {
            "ride_id": "1",
            "rideable_type": "classic_bike",
            "started_at": datetime(2019, 10, 1, 8),
            "ended_at": datetime(2019, 10, 1, 8, 10),
            "start_station_name": "Mill Quay",
            "start_station_id": "10",
            "end_station_name": "Elm Row",
            "end_station_id": "20",
            "member_casual": "Subscriber",
            "gender": "Female",
            "birthyear": 1990,
            "tripduration": 1783.0,
        }
    ]


def test_l2_layout_derives_duration_from_wall_clock_timestamps(spark):
    rows = [
        make_l2_trip(),
        make_l2_trip(ended_at="2020-01-05 07:59:00"),
        make_l2_trip(ended_at="05/01/2020 08:05"),
        make_l2_trip(started_at="2020-03-08 01:50:00", ended_at="2020-03-08 03:10:00"),
    ]
    harmonized_df = harmonize(make_raw_df(spark, rows, "trips_l2"), L2)
    assert harmonized_df.dtypes == list(TRIP_TYPES.items())
    assert collect_rows(harmonized_df.select("tripduration")) == [
        (300.0,),
        (-60.0,),
        (None,),
        (4800.0,),
    ]


def test_ntz_timestamps_are_not_shifted_and_duration_ignores_fractional_seconds(spark):
    raw_df = make_raw_df(
        spark, [make_l2_trip(started_at="2020-01-05 08:00:00.9")], "trips_l2"
    ).withColumns(
        {name: col(name).cast("timestamp_ntz") for name in ("started_at", "ended_at")}
    )
    assert collect_rows(harmonize(raw_df, L2).select("ended_at", "tripduration")) == [
        (datetime(2020, 1, 5, 8, 5), 300.0)
    ]


@pytest.mark.parametrize(
    ("name", "layout"),
    [
        ("x/City_Trips_2019_Q4.csv", L1),
        ("Trips_2020_Q1.csv.bak", L2),
        ("Trips_2019_Q4.csv/other.csv", CANONICAL),
        ("trips_2019_q4.csv", CANONICAL),
    ],
)
def test_layout_is_detected_from_file_basename(name, layout):
    assert detect_layout(name) is layout


def test_files_with_inferred_schemas_are_unioned_by_name(spark, tmp_path):
    rows_by_file = {
        "Trips_2019_Q4.csv": [make_l1_trip()],
        "Trips_2020_Q1.csv": [make_l2_trip(start_station_id="QX1")],
    }
    for name, rows in rows_by_file.items():
        (tmp_path / name).write_text(make_csv_text(rows))
    file_dfs = {name: read_csv(spark, str(tmp_path / name)) for name in rows_by_file}
    assert dict(file_dfs["Trips_2019_Q4.csv"].dtypes)["from_station_id"] == "int"
    file_dfs["other.csv"] = trips(spark, [{"start_station_id": "7"}]).select(
        *reversed(TRIP_TYPES)
    )

    assert collect_rows(
        harmonize_files(file_dfs).select("start_station_id", "started_at")
    ) == [
        ("10", datetime(2019, 10, 1, 8)),
        ("QX1", datetime(2020, 1, 5, 8)),
        ("7", None),
    ]


def test_missing_column_raises_layout_error_with_file_name(spark):
    with pytest.raises(
        LayoutError, match="docks.csv: layout canonical needs the columns gender$"
    ):
        harmonize_files({"docks.csv": trips(spark, []).drop("gender")})


def test_calendar_columns_and_age(spark):
    rows = [
        {
            "started_at": at("2020-02-29 23:59"),
            "ended_at": at("2020-03-01"),
            "birthyear": 1990,
        },
        {"started_at": at("1969-12-31 23:59:59.5"), "birthyear": 2021},
        {"birthyear": -(2**31)},
    ]
    derived_columns = ["start_date", "end_date", "month", "year", "day", "age"]
    assert collect_rows(prepare(trips(spark, rows)).select(derived_columns)) == [
        (date(2020, 2, 29), date(2020, 3, 1), 2, 2020, 29, 29),
        (date(1969, 12, 31), None, 12, 1969, 31, -2),
        (None,) * 6,
    ]
    assert prepare(trips(spark, rows), as_of_year=2020).first().age == 30


_TIMESTAMP_STRINGS = st.one_of(
    st.datetimes().map(lambda dt: str(dt.replace(microsecond=0))),
    st.from_regex(
        r"[0-9]{4}-[01][0-9]-[0-3][0-9][ T][0-2][0-9]:[0-6]0:[0-6]0\n?", fullmatch=True
    ),
)
_NUMERIC_STRINGS = st.one_of(
    st.text("0123456789+-.eE fd\t", max_size=6),
    st.floats().map(str),
    st.integers().map(str),
)


@pytest.mark.parametrize(
    ("parse", "kind", "texts"),
    [
        (parse_time, "timestamp", _TIMESTAMP_STRINGS),
        (parse_number, "double", _NUMERIC_STRINGS),
        (parse_integer, "int", _NUMERIC_STRINGS),
    ],
)
@settings(max_examples=8, deadline=None, derandomize=True)
@given(data=st.data())
def test_string_parsing_matches_reference_parser(spark, parse, kind, texts, data):
    values = data.draw(st.lists(texts, min_size=60, max_size=60))
    parsed_df = spark.createDataFrame([(v,) for v in values], "v string").select(
        parse(col("v"))
    )
    assert collect_rows(parsed_df) == [(parse_value(value, kind),) for value in values]
