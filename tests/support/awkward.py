"""Synthetic tables covering a wide range of edge cases and invalid input.

Values are sampled from small pools, so ties, duplicates and key collisions are common. The
malformed text and corrupt archives are deliberate.
"""

from __future__ import annotations

import csv
import math
import zipfile
from datetime import UTC, datetime, timedelta
from random import Random

from spokeline.schema import TRIP_COLUMNS
from tests.support.builders import archive, make_csv_text, make_zip_bytes

_STATION_NAMES = [
    "Mill Quay",
    "mill quay",
    " Mill Quay ",
    "",
    "Elm, North",
    'The "Hub"',
    "back\\slash",
    'a\\"',
    "two\nlines",
    "two\r\nlines",
    "Café",
    "Café",
    "\U0001f6b2 Depot",
    "～ Wave",
    "#1",
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2019-11-03",
    "2019-11-03 01:30",
    "2019-11-03T01:30:00",
    "2019-02-29 10:00:00",
    "2019-11-03 24:00:00",
    "2019-11-03 10:00:60",
    "0000-01-01 00:00:00",
    " 2019-11-03 01:30:00",
    "2019-11-03 01:30:00\n",
    "2019-11-03 01:30:00.5",
    "2019-1-3 1:30:00",
]
_EDGE_CASE_DURATIONS = [
    None,
    "",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "12f",
    "0x10",
    "\t5",
    "0",
    "-45.0",
    " 137 ",
    "+7",
    "1,912.0",
    "1,2,3",
    "1e3",
    ".5",
    "5.",
    "300.1",
    "300.2",
    "300.3",
    "300.4",
    "250,000",
]
_STATION_IDS = [
    "9",
    "10",
    "10",
    "10",
    "94",
    "094",
    "94.0",
    "QX1",
    "",
    "3:1",
    "11",
    "12",
    None,
    None,
]
_BASE_COORDINATES = [(35.9, -101.0)] * 6 + [
    (-16.5, 179.9995),
    (-16.5, -179.9995),
    (89.9985, 40.0),
]
_EDGE_CASE_COORDINATES = [
    (None, None),
    (35.9, None),
    (0.0, 0.0),
    (-0.0, 0.0),
    (0.0, 5.0),
    (math.nan, -101.0),
    (91.0, 0.0),
    (35.9, math.inf),
    (90.0, 180.0),
    (89.999, -140.0),
]
_RIDER_TYPES = [
    "Subscriber",
    "Customer",
    "member",
    "casual",
    " CASUAL ",
    "Member\t",
    "staff",
    "",
    None,
]
# Dates around a month boundary, both DST transitions and a year boundary.
_L1_DATES = [
    "2019-09-30",
    "2019-10-01",
    "2019-11-02",
    "2019-11-03",
    "2019-11-03",
    "2019-12-31",
]
_L2_DATES = [
    "2020-01-01",
    "2020-02-22",
    "2020-02-23",
    "2020-03-07",
    "2020-03-08",
    "2020-03-09",
    "2020-03-22",
    "2020-03-23",
]


def generate_edge_case_rows(seed: int, num_rows: int = 1200) -> dict[str, list[dict]]:
    dice = Random(seed)
    l1_trips = _add_duplicates(
        dice, [_random_l1_trip(dice) for _ in range(num_rows)]
    ) + [{}]
    l2_trips = _add_duplicates(
        dice, [_random_l2_trip(dice) for _ in range(num_rows)]
    ) + [{}]
    return {
        "trips_l1": l1_trips,
        "trips_l2": l2_trips,
        "trip_feed": _add_duplicates(
            dice, [_random_feed_message(dice, i) for i in range(num_rows // 2)]
        ),
        "trip_archives": _random_archives(dice),
        "trip_csv_lines": _random_csv_lines(dice),
    }


def _add_duplicates(dice: Random, rows: list[dict]) -> list[dict]:
    """Duplicate 10% of the rows and add skew by repeating one row to about a third of the table."""
    rows = (
        rows
        + dice.sample(rows, len(rows) // 10)
        + [dice.choice(rows)] * (len(rows) // 2)
    )
    dice.shuffle(rows)
    return rows


def _maybe_edge_case(dice: Random, edge_cases: list, default):
    return dice.choice(edge_cases) if dice.random() < 0.15 else default


def _random_time_range(dice: Random, dates: list[str]) -> tuple[datetime, datetime]:
    minutes = dice.choice(
        [dice.randrange(0, 200, 10), dice.randrange(0, 1440, 5), 1430]
    )
    start = datetime.fromisoformat(dice.choice(dates)) + timedelta(minutes=minutes)
    duration = _maybe_edge_case(
        dice, [0, -600, -2400, 30, 86400, 300000], dice.randrange(300, 5000, 300)
    )
    return start + timedelta(seconds=dice.choice([0, 0, 1])), start + timedelta(
        seconds=duration
    )


def _random_coordinates(dice: Random) -> tuple:
    lat, lng = dice.choice(_BASE_COORDINATES)
    stddev = dice.choice([0, 1e-7, 4e-4, 4e-3])
    return _maybe_edge_case(
        dice,
        _EDGE_CASE_COORDINATES,
        (lat + dice.gauss(0, stddev), lng + dice.gauss(0, stddev)),
    )


def _random_l1_trip(dice: Random) -> dict:
    start, end = _random_time_range(dice, _L1_DATES)
    seconds = (end - start).total_seconds() + dice.choice([0, 0, 1, 2])
    return {
        "trip_id": _maybe_edge_case(dice, [None, -1, 2**63 - 1], dice.randrange(400)),
        "start_time": _maybe_edge_case(dice, _INVALID_TIMESTAMPS, str(start)),
        "end_time": _maybe_edge_case(dice, _INVALID_TIMESTAMPS, str(end)),
        "bikeid": dice.choice([None, 0, 0, dice.randrange(60)]),
        "tripduration": _maybe_edge_case(dice, _EDGE_CASE_DURATIONS, f"{seconds:,.1f}"),
        "from_station_id": dice.choice(
            [None, 9, 10, 10, 94, -3, dice.randrange(200, 230)]
        ),
        "from_station_name": dice.choice([None, *_STATION_NAMES]),
        "to_station_id": dice.choice([None, 9, 10, 94, 77]),
        "to_station_name": dice.choice([None, *_STATION_NAMES]),
        "usertype": dice.choice(_RIDER_TYPES),
        "gender": dice.choice(
            ["Male", "Male", "Female", "Female", "male", "Female ", "", None]
        ),
        "birthyear": _maybe_edge_case(
            dice,
            [None, 0, 1918, 1919, 2003, 2004, -(2**31), 2**31 - 1],
            dice.randrange(1950, 2000),
        ),
    }


def _random_l2_trip(dice: Random) -> dict:
    start, end = _random_time_range(dice, _L2_DATES)
    return {
        "ride_id": _maybe_edge_case(dice, [None, "", "7"], f"{dice.randrange(400):X}"),
        "rideable_type": dice.choice(["docked_bike", "electric_bike", "", None]),
        "started_at": _maybe_edge_case(dice, _INVALID_TIMESTAMPS, str(start)),
        "ended_at": _maybe_edge_case(dice, _INVALID_TIMESTAMPS, str(end)),
        "start_station_name": dice.choice([None, *_STATION_NAMES]),
        "start_station_id": dice.choice(_STATION_IDS),
        "end_station_name": _maybe_edge_case(
            dice, ["x" * 5000], dice.choice([None, *_STATION_NAMES])
        ),
        "end_station_id": dice.choice([*_STATION_IDS, str(dice.randrange(300, 330))]),
        **dict(
            zip(
                ("start_lat", "start_lng", "end_lat", "end_lng"),
                _random_coordinates(dice) + _random_coordinates(dice),
            )
        ),
        "member_casual": dice.choice(_RIDER_TYPES),
    }


def _random_feed_message(dice: Random, message_id: int) -> dict:
    dates = _L2_DATES[3:] + ["2020-04-01"]
    start, end = (
        timestamp.replace(tzinfo=UTC) for timestamp in _random_time_range(dice, dates)
    )
    delay = timedelta(seconds=dice.choice([-60, 600, 600, 7200, 7200.001, 500_000]))
    return _random_l2_trip(dice) | {
        "message_id": message_id,
        "sent_at": _maybe_edge_case(
            dice, [datetime(2020, 5, 1, tzinfo=UTC)], start + delay
        ),
        "ride_id": _maybe_edge_case(dice, [None, ""], str(dice.randrange(300, 500))),
        "started_at": _maybe_edge_case(
            dice, [None, datetime(1969, 12, 31, 23, 59, 59, 5, UTC)], start
        ),
        "ended_at": _maybe_edge_case(dice, [None], end),
        "tripduration": _maybe_edge_case(
            dice, [None, 0.25], (end - start).total_seconds()
        ),
    }


def _random_canonical_trip(dice: Random) -> dict:
    return _random_l2_trip(dice) | {
        "gender": dice.choice(["Male", "Female", None]),
        "birthyear": dice.choice(
            ["1990", " 1985 ", "+1970", "1990.0", "2e3", "99999999999", None]
        ),
        "tripduration": dice.choice(_EDGE_CASE_DURATIONS),
    }


def _random_csv_files(dice: Random) -> list[tuple[str, str]]:
    """Generate (name, text) pairs for CSV files in every layout and dialect, some invalid."""
    l1_trips, l2_trips, canonical_trips = (
        [make_trip(dice) for _ in range(120)]
        for make_trip in (_random_l1_trip, _random_l2_trip, _random_canonical_trip)
    )
    shuffled_columns = dice.sample(list(l2_trips[0]), len(l2_trips[0]))
    quoted_csv = make_csv_text(
        l2_trips, shuffled_columns, quoting=csv.QUOTE_ALL, lineterminator="\n"
    )
    columns_without_bikeid = [name for name in l1_trips[0] if name != "bikeid"]
    columns_with_duplicates = ["ride_id", "note", "", *l2_trips[0], "note"]
    ragged_lines = (
        '1,2019-10-01 08:00:00\n\n""\n \n2' + ",x" * 20 + '\n3,a"b,c""\n4,bare\rreturn'
    )
    type_inference_csv = "i,b,d,day,time,flag,mixed,,none,i\n" + "\n".join(
        [
            '+1,2147483648,1,2020-02-29,2020-01-01 00:00:00,TRUE,2020-01-01,1,,"1,912.0"',
            '-2147483648,1, 2.5 ,0001-01-01,,false,2020-01-01 00:00:00,9223372036854775808,"",1',
            '007,"3",1e3',
        ]
    )
    return [
        ("a/Trips_2019_Q4.csv", make_csv_text(l1_trips)),
        (
            "b_Trips_2019_Q4.csv",
            make_csv_text(l1_trips[:9], columns_without_bikeid) + ragged_lines,
        ),
        ("Trips_2020_Q1.csv", quoted_csv),
        (
            "twice_Trips_2020_Q1.csv",
            make_csv_text(l2_trips[:5], columns_with_duplicates),
        ),
        ("Trips_2019_Q4.csv/all.csv", make_csv_text(canonical_trips, TRIP_COLUMNS)),
        ("Trips_2020_Q1.csv_Trips_2019_Q4.csv", make_csv_text(l1_trips[:3])),
        ("wrong_Trips_2019_Q4.csv", make_csv_text(l2_trips[:3])),
        ("header_Trips_2020_Q1.csv", make_csv_text([], shuffled_columns)),
        (
            "broken_Trips_2019_Q4.csv",
            make_csv_text(l1_trips[:3]) + '5,"shut"open\n6,"never shut\n7,ok\n',
        ),
        ("broken_header.csv", '"a"b,c\n1,2\n'),
        ("blank_first.csv", "\na,b\n1,2\n"),
        ("données/typed.csv", type_inference_csv),
    ]


def _random_archives(dice: Random) -> list[dict]:
    files = _random_csv_files(dice)
    l1_csv, l2_csv = files[0][1], files[2][1]
    valid_zip = make_zip_bytes(
        ("bad_Trips_2019_Q4.csv", l1_csv), files[3], method=zipfile.ZIP_STORED
    )
    return [
        archive("data/all.zip", *files, ("empty.csv", ""), ("marks.csv", "﻿\r\n\n")),
        archive(
            "data/extras +%20.zip",
            ("__MACOSX/._Trips_2019_Q4.csv", l1_csv),
            ("old_Trips_2019_Q4.CSV", l1_csv),
            ("folder/", ""),
            ("inner.zip", make_zip_bytes(files[0])),
            ("bom_Trips_2020_Q1.csv", "﻿" + l2_csv),
            ("latin_Trips_2020_Q1.csv", l2_csv.encode("latin-1", "replace")),
            ("again_Trips_2020_Q1.csv", "overwritten"),
            ("again_Trips_2020_Q1.csv", l2_csv),
        ),
        archive(
            "data/later.zip", ("z/Trips_2019_Q4.csv", files[5][1]), files[0], day=3
        ),
        archive("data/last.zip", files[0], ("Trips_2020_Q1.csv", files[7][1]), day=3),
        archive("data/refused.zip", ("b_Trips_2019_Q4.csv", l2_csv), day=9),
        archive("data/no_entries.zip"),
        archive("data/upper.ZIP", files[0]),
        archive("data/partial.zip.tmp", files[0]),
        archive("data/checksum.zip")
        | {"content": valid_zip.replace(b"Male", b"Mole", 1)},
        archive("data/cut.zip") | {"content": valid_zip[:-30]},
        archive("data/zero.zip") | {"content": b""},
    ]


def _random_csv_lines(dice: Random) -> list[dict]:
    lines = [
        {
            "file_name": name,
            "line_no": 3 * index - 4,
            "line_text": line.removesuffix("\r"),
        }
        for name, text in _random_csv_files(dice)
        for index, line in enumerate(text.split("\n"))
    ]
    dice.shuffle(lines)
    return lines
