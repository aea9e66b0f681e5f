from datetime import date

import pytest

from spokeline.operators.harmonize import harmonize
from spokeline.operators.prepare import prepare
from spokeline.operators.tally import aggregate_trip_stats
from spokeline.reports import standard
from spokeline.schema import L1, to_ddl
from tests.support.builders import at, make_raw_df, make_l1_trip, make_prepared_trips_df
from tests.support.compare import collect_rows


def make_prepared_l1_df(spark, rows):
    columns = ("start_time", "tripduration", "from_station_id", "gender", "birthyear")
    raw_rows = (make_l1_trip(**dict(zip(columns, row))) for row in rows)
    return prepare(harmonize(make_raw_df(spark, raw_rows, "trips_l1"), L1))


FIVE_TRIPS = [
    ("2019-10-01 08:00:00", "900.0", 10, "Male", 1990),
    ("2019-10-01 09:00:00", "600.0", 11, "Female", 1985),
    ("2019-10-02 08:30:00", "900.0", 10, "Male", 1995),
    ("2019-10-02 10:00:00", "1,200.0", 12, "Female", 1980),
    ("2019-11-01 07:00:00", "300.0", 10, "Male", 1975),
]
DAYS = date(2019, 10, 1), date(2019, 10, 2), date(2019, 11, 1)
EXPECTED_FIVE_TRIP_REPORTS = {
    "average_trip_duration_per_day": list(zip(DAYS, [750.0, 1050.0, 300.0])),
    "trips_per_day": list(zip(DAYS, [2, 2, 1])),
    "most_popular_starting_station_per_month": [
        (2019, 10, "10", "Mill Quay", 2),
        (2019, 11, "10", "Mill Quay", 1),
    ],
    "top_3_stations_last_two_weeks": [(DAYS[2], "10", "Mill Quay", 1, 1)],
    "gender_trip_duration_analysis": [("Female", 900.0, 2), ("Male", 700.0, 3)],
    "top_ages_longest_shortest_trips": [],
}


@pytest.mark.parametrize("report", standard.REPORTS, ids=lambda report: report.name)
def test_report_is_identical_from_trips_and_preaggregated_stats(spark, report):
    trips_df = make_prepared_l1_df(spark, FIVE_TRIPS)
    for source_df in (trips_df, aggregate_trip_stats(trips_df, *report.grain)):
        result_df = report.build(source_df)
        assert to_ddl(dict(result_df.dtypes)) == report.schema
        assert collect_rows(result_df) == EXPECTED_FIVE_TRIP_REPORTS[report.name]


def test_longest_and_shortest_rankings_overlap_with_few_distinct_ages(spark):
    extra_trips = [
        (
            "2019-10-03 08:00:00",
            str(500 + 100 * i + 50 * age_offset),
            10,
            "Male",
            1980 - age_offset,
        )
        for i in range(10)
        for age_offset in (0, 10, 20, 30)
    ]
    age_stats = [
        (69, 2450.0, 10),
        (59, 1950.0, 10),
        (49, 1450.0, 10),
        (39, 10700 / 11, 11),
    ]
    assert collect_rows(
        standard.ages_with_extreme_durations(
            make_prepared_l1_df(spark, FIVE_TRIPS + extra_trips)
        )
    ) == [
        *((*stats, "longest") for stats in age_stats),
        *((*stats, "shortest") for stats in reversed(age_stats)),
    ]


def test_age_ranking_handles_limits_ties_and_null_means(spark):
    def make_trip_rows(age, count, duration):
        return [{"birthyear": 2019 - age, "tripduration": duration}] * count

    rows = (
        make_trip_rows(15, 10, 1.0)
        + make_trip_rows(101, 10, 9.0)
        + make_trip_rows(30, 9, 1.0)
    )
    rows += (
        make_trip_rows(100, 10, 5.0)
        + make_trip_rows(16, 10, 5.0)
        + make_trip_rows(40, 10, None)
    )
    assert collect_rows(
        standard.ages_with_extreme_durations(make_prepared_trips_df(spark, rows), n=2)
    ) == [
        (16, 5.0, 10, "longest"),
        (100, 5.0, 10, "longest"),
        (40, None, 10, "shortest"),
        (16, 5.0, 10, "shortest"),
    ]


def make_departure(started_at, station_id, name="Mill Quay"):
    station = {"start_station_id": station_id, "start_station_name": name}
    return {"started_at": started_at and at(started_at), **station}


def test_top_station_breaks_ties_by_string_id_and_counts_each_name_separately(spark):
    rows = [
        make_departure("2020-01-01", *station)
        for station in [("9",), ("10", "Old"), ("10", None)]
    ]
    rows += [make_departure("2020-01-01", None)] * 3 + [make_departure(None, "5")]
    assert collect_rows(
        standard.most_popular_starting_station_per_month(
            make_prepared_trips_df(spark, rows)
        )
    ) == [
        (None, None, "5", "Mill Quay", 1),
        (2020, 1, "10", None, 1),
    ]


def test_two_week_window_spans_fifteen_dates_ending_at_latest_trip_even_with_null_station(
    spark,
):
    rows = [
        make_departure("2020-03-31", None),
        make_departure(None, "1"),
        make_departure("2020-03-16 23:59", "1"),
    ]
    rows += [make_departure("2020-03-17", station_id) for station_id in "12344"]
    assert collect_rows(
        standard.top_stations_of_recent_days(make_prepared_trips_df(spark, rows))
    ) == [
        (date(2020, 3, 17), "4", "Mill Quay", 2, 1),
        (date(2020, 3, 17), "1", "Mill Quay", 1, 2),
        (date(2020, 3, 17), "2", "Mill Quay", 1, 3),
    ]


def test_daily_reports_sort_null_dates_first_and_include_negative_durations(spark):
    rows = [
        {"started_at": at("2020-01-01"), "tripduration": d} for d in (-30.0, 0.0, None)
    ] + [{}]
    trips_df = make_prepared_trips_df(spark, rows)
    day = date(2020, 1, 1)
    assert collect_rows(standard.trips_per_day(trips_df)) == [(None, 1), (day, 3)]
    assert collect_rows(standard.average_trip_duration_per_day(trips_df)) == [
        (None, None),
        (day, -15.0),
    ]


def test_gender_report_requires_exact_match_and_sorts_null_means_last(spark):
    rows = [
        {"gender": gender, "tripduration": 5.0}
        for gender in ("Male", "male", "Male ", None)
    ]
    report_df = standard.duration_by_gender(
        make_prepared_trips_df(spark, [*rows, {"gender": "Female"}])
    )
    assert collect_rows(report_df) == [("Male", 5.0, 1), ("Female", None, 1)]
