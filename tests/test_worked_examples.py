"""Test queries on small synthetic datasets against hand-computed expected rows and schemas."""

import math
from datetime import date, datetime, timedelta

import pytest

from spokeline.catalog import all_queries
from spokeline.schema import TRIP_SCHEMA
from tests.support.builders import archive, at, make_l1_trip, make_l2_trip, write_tables
from tests.support.compare import assert_schema, assert_same_rows

QUERIES = all_queries()
ROUTE_COLUMNS = "start_station_id string, end_station_id string"
AVG_DURATION_COLUMN = "avg_trip_duration double"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, expected_schema, **tables):
        result_df = QUERIES[name](spark, write_tables(tmp_path, **tables))
        assert_schema(result_df, expected_schema)
        return result_df

    return run_query


def make_timestamp(text, seconds=0):
    return datetime.fromisoformat(text) + timedelta(seconds=seconds)


def jan(day):
    return date(2020, 1, day)


def ride(start, seconds=60, route="ab", **changes):
    """Build an L2 trip. `route` holds the start and end station IDs (e.g. "ab"); "-" means null."""
    times = {
        "started_at": str(make_timestamp(start)),
        "ended_at": str(make_timestamp(start, seconds)),
    }
    origin, destination = (None if station == "-" else station for station in route)
    return (
        make_l2_trip(**times, start_station_id=origin, end_station_id=destination)
        | changes
    )


def make_timed_l1_trip(start, seconds=60, **changes):
    times = {
        "start_time": str(make_timestamp(start)),
        "end_time": str(make_timestamp(start, seconds)),
    }
    return make_l1_trip(**times, tripduration=str(seconds)) | changes


def lines(name, *texts):
    return [
        {"file_name": name, "line_no": n, "line_text": text}
        for n, text in enumerate(texts, 5)
    ]


def test_weekday_weekend_profile(run):
    trips = [
        ride("2020-01-03 08:59", 100),
        ride("2020-01-06 08:00", 300),
        ride("2020-01-07 09:00"),
    ]
    trips += [ride("2020-01-04 08:00")] * 2 + [make_l2_trip(started_at=None)]
    schema = f"day_type string, hour int, trip_count bigint, trips_per_day double, {AVG_DURATION_COLUMN}"
    assert_same_rows(
        run("weekday_weekend_profile", schema, trips_l2=trips),
        [
            ("weekday", 8, 2, 2 / 3, 200.0),
            ("weekday", 9, 1, 1 / 3, 60.0),
            ("weekend", 8, 2, 2.0, 60.0),
        ],
    )


def test_monthly_change(run):
    days = ["2019-12-31"] * 2 + ["2020-01-01"] * 2 + ["2020-01-02", "2020-03-01"]
    schema = "year int, month int, trip_count bigint, active_days bigint, previous_count bigint, "
    assert_same_rows(
        run(
            "monthly_change", schema + "change_percent double", trips_l2=map(ride, days)
        ),
        [(2019, 12, 2, 1, 0, None), (2020, 1, 3, 2, 2, 50.0), (2020, 3, 1, 1, 0, None)],
    )


def test_daily_rolling_trend(run):
    trips = [ride("2020-01-01", 100)] * 3 + [
        ride("2020-01-07", 500),
        ride("2020-01-08", 700),
    ]
    schema = "start_date date, trip_count bigint, avg_trips_7d double, avg_duration_7d double, "
    assert_same_rows(
        run("daily_rolling_trend", schema + "cumulative_trips bigint", trips_l2=trips),
        [
            (jan(1), 3, 3.0, 100.0, 3),
            *((jan(day), 0, 3 / day, 100.0, 3) for day in range(2, 7)),
            (jan(7), 1, 4 / 7, 200.0, 4),
            (jan(8), 1, 2 / 7, 600.0, 5),
        ],
    )


def test_unusual_days(run):
    counts = {1: 1, 8: 2, 15: 4, 2: 2, 9: 2, 3: 1, 10: 1, 17: 2, 4: 2, 11: 2, 18: 1}
    trips = [ride(str(jan(day))) for day, count in counts.items() for _ in range(count)]
    schema = (
        "start_date date, trip_count bigint, expected_count double, direction string"
    )
    expected = [(jan(15), 4, 1.5, "high"), (jan(16), 0, 2.0, "low")]
    assert_same_rows(run("unusual_days", schema, trips_l2=trips), expected)


def test_peak_concurrent_trips_at_midnight(run):
    trips = [ride("2020-01-01 23:00", 49 * 3600), ride("2020-01-01 23:30", 1800)]
    trips += [
        ride("2020-01-03 10:00", 600),
        ride("2020-01-03 10:10", 600),
        ride("2020-01-09", 0),
    ]
    schema = "trip_date date, peak_trips bigint, peak_at timestamp"
    assert_same_rows(
        run("peak_concurrent_trips", schema, trips_l2=trips),
        [
            (jan(1), 2, make_timestamp("2020-01-01 23:30")),
            (jan(2), 1, make_timestamp("2020-01-02 00:00")),
            (jan(3), 2, make_timestamp("2020-01-03 10:00")),
        ],
    )


def test_dashboard_totals(run):
    trips = [ride("2020-01-05", 100), ride("2020-02-05", 200, member_casual=None)]
    trips += [ride("2020-02-06", 600, "-b")]
    schema = "level int, month_start date, member_casual string, rideable_type string, "
    schema += f"gender string, trip_count bigint, {AVG_DURATION_COLUMN}, start_stations bigint"
    totals_df = run("dashboard_totals", schema, trips_l2=trips)
    assert totals_df.count() == 4 * (3 + 2 + 2 + 1)
    assert_same_rows(
        totals_df.where("level IN (7, 11, 15)").drop("rideable_type", "gender"),
        [
            (7, jan(1), None, 1, 100.0, 1),
            (7, date(2020, 2, 1), None, 2, 400.0, 1),
            (11, None, "member", 2, 350.0, 1),
            (11, None, None, 1, 200.0, 1),
            (15, None, None, 3, 300.0, 1),
        ],
    )


def test_duration_percentiles_per_day(run):
    trips = [ride("2020-01-01", seconds) for seconds in (-10, 0, 100, 1100)]
    schema = (
        "start_date date, duration_count bigint, p50 double, p90 double, p99 double, "
    )
    incomplete_trips = [make_l1_trip(start_time=None), make_l1_trip(tripduration="n/a")]
    assert_same_rows(
        run(
            "duration_percentiles_per_day",
            schema + "max_duration double",
            trips_l1=incomplete_trips,
            trips_l2=trips,
        ),
        [
            (jan(1), 4, 50.0, 800.0, 1070.0, 1100.0),
            (None, 1, 600.0, 600.0, 600.0, 600.0),
        ],
    )


def test_route_duration_outliers(run):
    durations = (10, 20, 30, 30, 30, 30, 40, 50, 110, 111)
    trips = [ride("2020-01-01", duration) for duration in (*durations, 0)]
    trips += [ride("2020-01-01", duration, "ba") for duration in (*durations[:8], 9000)]
    schema = (
        f"ride_id string, started_at timestamp, {ROUTE_COLUMNS}, tripduration double, "
    )
    assert_same_rows(
        run(
            "route_duration_outliers",
            schema + "route_trips bigint, upper_limit double",
            trips_l2=trips,
        ),
        [("0A", make_timestamp("2020-01-01"), "a", "b", 111.0, 10, 110.0)],
    )


def test_top_routes_per_month(run):
    trips = [ride("2020-01-01", 60, f"a{end}") for end in "kjihgfedcba--"]
    trips += [
        ride("2020-01-02", 10, "zz"),
        ride("2020-01-03", 30, "zz"),
        ride("2020-02-01"),
    ]
    schema = f"year int, month int, rank int, {ROUTE_COLUMNS}, trip_count bigint, {AVG_DURATION_COLUMN}"
    assert_same_rows(
        run("top_routes_per_month", schema, trips_l2=trips),
        [
            (2020, 1, 1, "z", "z", 2, 20.0),
            *(
                (2020, 1, rank, "a", end, 1, 60.0)
                for rank, end in enumerate("abcdefghi", 2)
            ),
            (2020, 2, 1, "a", "b", 1, 60.0),
        ],
    )


def test_gender_gap_by_age_band(run):
    riders = [
        ("Male", 1999, 100),
        ("Male", 1990, 300),
        ("Female", 1995, 400),
        ("Female", 1995, 800),
    ]
    riders += [
        ("Male", 2003, 50),
        ("Male", 2004, 1),
        ("female", 1995, 1),
        ("Male", 1995, "n/a"),
    ]
    trips = [
        make_l1_trip(gender=g, birthyear=year, tripduration=str(s))
        for g, year, s in riders
    ]
    schema = "age_band int, male_count bigint, female_count bigint, male_avg double, "
    schema += "female_avg double, gap double, gap_std_error double"
    assert_same_rows(
        run("gender_gap_by_age_band", schema, trips_l1=trips),
        [
            (20, 2, 2, 200.0, 600.0, 400.0, math.sqrt(50_000)),
            (10, 1, 0, 50.0, None, None, None),
        ],
    )


def test_rider_type_by_month(run):
    durations = {" SUBSCRIBER ": 10, "member": 30, "Customer": 60, None: 90}
    trips = [
        ride("2020-01-01", seconds, member_casual=label)
        for label, seconds in durations.items()
    ]
    schema = f"year int, month int, rider_type string, trip_count bigint, share double, {AVG_DURATION_COLUMN}"
    assert_same_rows(
        run(
            "rider_type_by_month",
            schema,
            trips_l2=[*trips, make_l2_trip(started_at="soon")],
        ),
        [
            (2020, 1, "member", 2, 0.5, 20.0),
            (2020, 1, "casual", 1, 0.25, 60.0),
            (2020, 1, "unknown", 1, 0.25, 90.0),
            (None, None, "member", 1, 1.0, None),
        ],
    )


def test_station_directory(run):
    trips = [
        ride(
            "2020-01-02",
            60,
            "aa",
            start_lat=1.0,
            start_lng=8.0,
            end_lat=2.0,
            end_lng=7.0,
        ),
        ride(
            "2020-01-01",
            60,
            "ab",
            start_station_name=None,
            start_lat=91.0,
            end_lat=0.0,
            end_lng=0.0,
        ),
    ]
    schema = "station_id string, station_name string, lat double, lng double, "
    schema += (
        "first_seen timestamp, last_seen timestamp, departures bigint, arrivals bigint"
    )
    assert_same_rows(
        run("station_directory", schema, trips_l2=trips),
        [
            (
                "a",
                "Elm Row",
                1.0,
                7.0,
                make_timestamp("2020-01-01"),
                make_timestamp("2020-01-02", 60),
                2,
                1,
            ),
            (
                "b",
                "Elm Row",
                None,
                None,
                make_timestamp("2020-01-01", 60),
                make_timestamp("2020-01-01", 60),
                0,
                1,
            ),
        ],
    )


def test_station_name_history(run):
    names = [
        (1, "Old"),
        (4, "Old"),
        (4, "Old"),
        (4, "New"),
        (6, "Old"),
        (6, "New"),
        (9, "Old"),
    ]
    trips = [
        ride(str(jan(day)), start_station_name=name)
        for day, name in [*names, (7, None)]
    ]
    schema = "station_id string, version int, station_name string, valid_from date, "
    schema += "valid_to date, "
    assert_same_rows(
        run("station_name_history", schema + "active_days bigint", trips_l2=trips),
        [
            ("a", 1, "Old", jan(1), jan(6), 2),
            ("a", 2, "New", jan(6), jan(9), 1),
            ("a", 3, "Old", jan(9), None, 1),
        ],
    )


def test_station_monthly_ranks(run):
    trips = [ride("2020-01-01", route=f"{start}z") for start in "aabb-"]
    trips += [ride("2020-01-01", start_station_name=None)]
    schema = "year int, month int, start_station_id string, start_station_name string, "
    schema += "station_count bigint, rank int, dense_rank int, share double"
    assert_same_rows(
        run("station_monthly_ranks", schema, trips_l2=trips),
        [
            (2020, 1, "a", "Mill Quay", 2, 1, 1, 0.4),
            (2020, 1, "b", "Mill Quay", 2, 1, 1, 0.4),
            (2020, 1, "a", None, 1, 3, 2, 0.2),
        ],
    )


def test_trending_stations(run):
    days = {"-": [31], "a": [17, 17, 1], "b": [16, 2, 17], "c": [2, 30], "d": [20, 21]}
    trips = [
        ride(str(jan(day)), route=f"{start}z") for start in days for day in days[start]
    ]
    schema = "category string, rank int, start_station_id string, recent_count bigint, "
    assert_same_rows(
        run(
            "trending_stations",
            schema + "earlier_count bigint, change bigint",
            trips_l2=trips,
        ),
        [
            ("rising", 1, "a", 2, 0, 2),
            ("rising", 2, "d", 2, 0, 2),
            ("falling", 1, "b", 1, 2, -1),
        ],
    )


def test_station_daily_balance(run):
    trips = [
        ride("2020-01-01 23:59:30"),
        ride("2020-01-03", 60, "aa"),
        ride("2020-01-03", 60, "-a"),
    ]
    schema = (
        "station_id string, activity_date date, departures bigint, arrivals bigint, "
    )
    assert_same_rows(
        run(
            "station_daily_balance",
            schema + "net_flow bigint, running_net bigint",
            trips_l2=trips,
        ),
        [
            ("a", jan(1), 1, 0, -1, -1),
            ("b", jan(2), 0, 1, 1, 1),
            ("a", jan(3), 1, 2, 1, 0),
        ],
    )


def test_station_daily_capacity(run):
    trips = [ride("2020-01-01 08:00")] * 2 + [ride("2020-01-01 17:00", 60, "ba")] * 3
    schema = "station_id string, activity_date date, bikes_needed bigint, docks_needed bigint"
    expected = [("a", jan(1), 2, 1), ("b", jan(1), 1, 2)]
    assert_same_rows(run("station_daily_capacity", schema, trips_l2=trips), expected)


def test_station_idle_spells(run):
    trips = [ride("2020-01-01", 60, "a-"), ride("2020-01-08 23:59:30", 60, "-a")]
    trips += [ride("2020-01-16"), ride("2020-03-01", 60, "cc")]
    schema = "station_id string, idle_from date, idle_to date, idle_days int"
    assert_same_rows(
        run("station_idle_spells", schema, trips_l2=trips), [("a", jan(2), jan(8), 7)]
    )


def test_bike_relocations_across_weeks(run):
    legs = [
        (1, "10-02 23:59", 1, 2),
        (1, "10-03 00:00", 9, 4),
        (1, "10-03 00:00", 10, 3),
    ]
    legs += [
        (1, "10-20 08:00", 4, 2),
        (1, "12-01 08:00", 9, 5),
        (2, "10-01 08:00", 7, 2),
    ]
    legs += [(2, "10-01 09:00", None, 9), (2, "10-01 10:00", 9, 1)]
    trips = [
        make_timed_l1_trip(
            f"2019-{time}",
            bikeid=bike_id,
            from_station_id=origin,
            to_station_id=destination,
        )
        for bike_id, time, origin, destination in legs
    ]
    schema = "taken_from bigint, brought_to bigint, relocations bigint, bikes bigint"
    assert_same_rows(run("bike_relocations", schema, trips_l1=trips), [(2, 9, 3, 2)])


def test_bike_utilization_across_weeks(run):
    day_seconds = 86_400
    trips = [make_timed_l1_trip("2019-10-01", 10 * day_seconds)] * 2 + [
        make_timed_l1_trip("2019-10-05"),
        make_timed_l1_trip("2019-11-05", 0),
    ]
    trips += [
        make_timed_l1_trip("2019-10-10", 2 * day_seconds),
        make_timed_l1_trip("2019-10-20", day_seconds),
    ]
    schema = (
        "bikeid bigint, trip_count bigint, first_start timestamp, last_end timestamp, "
    )
    schema += "busy_seconds bigint, longest_idle_seconds bigint, utilization double"
    assert_same_rows(
        run("bike_utilization", schema, trips_l1=trips),
        [
            (
                7,
                5,
                make_timestamp("2019-10-01"),
                make_timestamp("2019-10-21"),
                12 * day_seconds,
                8 * day_seconds,
                0.6,
            )
        ],
    )


def test_column_profile(run):
    values = [(0.0, ""), (-0.0, "a"), (math.nan, "A"), (math.nan, None), (None, None)]
    trips = [
        make_l2_trip(start_lat=lat, ride_id=ride_id, ended_at="later")
        for lat, ride_id in values
    ]
    schema = "layout string, column_name string, row_count bigint, null_count bigint, "
    profile_df = run("column_profile", schema + "distinct_count bigint", trips_l2=trips)
    assert (
        profile_df.where(
            "layout = 'l1' AND row_count + null_count + distinct_count = 0"
        ).count()
        == 16
    )
    assert_same_rows(
        profile_df.where(
            "layout = 'l2' AND column_name IN ('start_lat', 'ride_id', 'ended_at')"
        ),
        [
            ("l2", "start_lat", 5, 1, 2),
            ("l2", "ride_id", 5, 2, 3),
            ("l2", "ended_at", 5, 5, 0),
        ],
    )


def test_deduplicate_trips_breaks_ties(run):
    trips = [
        ride("2020-01-01", 60, "zz", ride_id="1"),
        *[ride("2020-01-01", 61, ride_id="1")] * 2,
    ]
    trips += [
        ride("2020-01-01", 60, route, ride_id="tie") for route in ("-z", "bc", "az")
    ]
    trips += [
        make_l2_trip(ride_id="nan", start_lat=lat) for lat in (math.inf, math.nan)
    ]
    schema = f"layout string, {TRIP_SCHEMA}, copies bigint, versions bigint"
    deduplicated_df = run(
        "deduplicate_trips",
        schema,
        trips_l1=[make_l1_trip()],
        trips_l2=[*trips, make_l2_trip(ride_id=None)],
    )
    assert_same_rows(
        deduplicated_df.select(
            "layout", "ride_id", "end_station_id", "start_lat", "copies", "versions"
        ),
        [
            ("l1", "1", "20", None, 1, 1),
            ("l2", "1", "b", 35.9, 3, 2),
            ("l2", "tie", "c", 35.9, 3, 3),
            ("l2", "nan", "20", math.nan, 2, 2),
        ],
    )


def test_duration_audit(run):
    trips = [
        make_l1_trip(tripduration=text)
        for text in ("601", " 598.0 ", "1,201.0", "n,a", None)
    ]
    trips += [make_l1_trip(start_time="2019-02-30 08:00:00", tripduration="1,000")]
    schema = "start_date date, trip_count bigint, unreadable_count bigint, comma_count bigint, "
    schema += (
        f"mismatch_count bigint, {AVG_DURATION_COLUMN}, avg_without_comma_rows double"
    )
    assert_same_rows(
        run("duration_audit", schema, trips_l1=trips),
        [
            (date(2019, 10, 1), 5, 2, 1, 2, 800.0, 599.5),
            (None, 1, 0, 1, 0, 1000.0, None),
        ],
    )


def test_zone_aware_durations_across_dst_transitions(run):
    cases = {
        "spring": ("2020-03-08 01:50", 4800),
        "skipped": ("2020-03-08 02:30", 4200),
        "repeated": ("2019-11-03 01:50", -2400),
        "within": ("2019-11-03 01:10", 600),
        "backwards": ("2020-01-01 12:00", -60),
    }
    trips = [ride(*ride_args, ride_id=name) for name, ride_args in cases.items()]
    schema = (
        "layout string, ride_id string, started_utc timestamp, ended_utc timestamp, "
    )
    schema += "clock_seconds bigint, elapsed_seconds bigint"
    assert_same_rows(
        run(
            "zone_aware_durations",
            schema,
            trips_l2=[*trips, make_l2_trip(ended_at=None)],
        ).drop("layout"),
        [
            (
                "spring",
                make_timestamp("2020-03-08 07:50"),
                make_timestamp("2020-03-08 08:10"),
                4800,
                1200,
            ),
            (
                "skipped",
                make_timestamp("2020-03-08 08:30"),
                make_timestamp("2020-03-08 08:40"),
                4200,
                600,
            ),
            (
                "repeated",
                make_timestamp("2019-11-03 06:50"),
                make_timestamp("2019-11-03 07:10"),
                -2400,
                1200,
            ),
            (
                "within",
                make_timestamp("2019-11-03 06:10"),
                make_timestamp("2019-11-03 06:20"),
                600,
                600,
            ),
            (
                "backwards",
                make_timestamp("2020-01-01 18:00"),
                make_timestamp("2020-01-01 17:59"),
                -60,
                -60,
            ),
            ("0A", make_timestamp("2020-01-05 14:00"), None, None, None),
        ],
    )


def test_report_coverage(run):
    l1_trips = [make_l1_trip()] * 10 + [
        make_l1_trip(birthyear=1980, gender="x"),
        make_l1_trip(birthyear=1800),
    ]
    l2_trips = [
        ride("2020-01-01"),
        ride("2020-01-01", 60, "-b"),
        *[make_l2_trip(started_at=None)] * 2,
    ]
    schema = "report string, outcome string, trip_count bigint, share double"
    outcomes = {
        "average_trip_duration_per_day": {"used": 14, "no_duration": 2},
        "trips_per_day": {"used": 16},
        "most_popular_starting_station_per_month": {"used": 15, "no_start_station": 1},
        "top_3_stations_last_two_weeks": {
            "used": 1,
            "no_start_station": 1,
            "no_start_date": 2,
            "too_early": 12,
        },
        "gender_trip_duration_analysis": {
            "used": 11,
            "other_gender": 1,
            "no_gender": 4,
        },
        "top_ages_longest_shortest_trips": {
            "used": 10,
            "rare_age": 1,
            "implausible_age": 1,
            "no_age": 4,
        },
    }
    assert_same_rows(
        run("report_coverage", schema, trips_l1=l1_trips, trips_l2=l2_trips),
        (
            (report, name, n, n / 16)
            for report in outcomes
            for name, n in outcomes[report].items()
        ),
    )


def test_station_id_variants(run):
    routes = [("94", "94"), ("94", "094"), ("94.0", "94.5"), ("07", "7")]
    trips = [ride("2020-01-01", 60, route) for route in routes]
    schema = (
        "station_id string, usual_id string, sightings bigint, usual_sightings bigint"
    )
    expected = [("094", "94", 1, 3), ("94.0", "94", 1, 3), ("7", "07", 1, 1)]
    assert_same_rows(run("station_id_variants", schema, trips_l2=trips), expected)


def test_feed_delays(run):
    def make_message(message_id, delay):
        ended_at = delay and at("2020-01-01 12:00") - timedelta(seconds=delay)
        return {
            "message_id": message_id,
            "sent_at": at("2020-01-01 12:00"),
            "ended_at": ended_at,
        }

    feed = [
        *map(make_message, range(5), (5, 10, 20, 7200, None)),
        *[make_message(3, 7200)] * 2,
    ]
    schema = "sent_date date, messages bigint, redeliveries bigint, "
    schema += "median_delay bigint, p99_delay bigint, max_delay bigint"
    assert_same_rows(
        run("feed_delays", schema, trip_feed=feed), [(jan(1), 5, 2, 10, 7200, 7200)]
    )


def test_departure_density_grid(run):
    trips = [
        ride("2020-01-01", 100, "-b", start_lat=1.0625, start_lng=-0.0005),
        ride("2020-01-01", 300, start_lat=1.0645, start_lng=-0.0005),
        ride("2020-01-01", start_lat=0.0, start_lng=0.0),
    ]
    schema = "cells_per_degree int, cell_y bigint, cell_x bigint, trip_count bigint, "
    assert_same_rows(
        run(
            "departure_density_grid",
            schema + f"dockless_count bigint, {AVG_DURATION_COLUMN}",
            trips_l2=trips,
        ),
        [
            (10, 10, -1, 2, 1, 200.0),
            (100, 106, -1, 2, 1, 200.0),
            (1000, 1062, -1, 1, 1, 100.0),
            (1000, 1064, -1, 1, 0, 300.0),
        ],
    )


def test_backfill_coordinates(run):
    points = [(1.0, 9.0), (4.0, 6.0), (2.0, 8.0), (3.0, 7.0), (0.0, 0.0)]
    l2_trips = [
        make_l2_trip(start_lat=lat, start_lng=lng, end_station_id="020")
        for lat, lng in points
    ]
    backfilled_df = run(
        "backfill_coordinates",
        TRIP_SCHEMA,
        trips_l1=[make_l1_trip()] * 2,
        trips_l2=l2_trips,
    )
    coordinates_df = backfilled_df.select(
        "ride_id", "start_lat", "start_lng", "end_lat", "end_lng"
    )
    assert_same_rows(coordinates_df, [("1", 2.0, 7.0, None, None)] * 2)


TYPED_LINES = (
    "small,big,padded,day,time,flag,grouped,mixed,unused",
    '-7,1,1,2020-02-29,2020-01-01 00:00:00,TRUE,1,2020-01-01,""',
    '+2147483647,2147483648, 2,,,false,"1,912.0",2020-01-01 00:00:00,,surplus',
    "",
    "3",
)
EXPECTED_TYPES = [
    "int",
    "bigint",
    "double",
    "date",
    "timestamp",
    "boolean",
    "string",
    "string",
    "string",
]
EXPECTED_INFERRED_ROWS = list(
    zip(
        range(1, 10),
        TYPED_LINES[0].split(","),
        EXPECTED_TYPES,
        (3, 2, 2, 1, 1, 2, 2, 2, 0),
    )
)
INFERRED_COLUMNS = (
    "position int, column_name string, inferred_type string, value_count bigint"
)


def test_csv_infer_schema(run):
    csv_lines = lines("a.csv", *TYPED_LINES, '"open,x') + lines("b.csv", '"open', "1")
    result_df = run(
        "csv_infer_schema",
        f"file_name string, {INFERRED_COLUMNS}",
        trip_csv_lines=csv_lines,
    )
    assert_same_rows(result_df, (("a.csv", *row) for row in EXPECTED_INFERRED_ROWS))


def test_archive_infer_schema(run):
    zip_archive = archive(
        "a.zip", ("a.csv", "\n".join(TYPED_LINES)), ("b.csv", "x"), ("c.csv", 'x\n"')
    )
    schema = f"archive_path string, entry_name string, {INFERRED_COLUMNS}"
    assert_same_rows(
        run("archive_infer_schema", schema, trip_archives=[zip_archive]).drop(
            "archive_path"
        ),
        [
            *(("a.csv", *row) for row in EXPECTED_INFERRED_ROWS),
            ("b.csv", 1, "x", "string", 0),
        ],
    )


def test_csv_malformed_lines(run):
    csv_lines = lines(
        "a.csv", "a,b", '"1,2",3', "1,", "", "1", "1,2,", '"1"x,2'
    ) + lines("b.csv", "", "1")
    schema = "file_name string, line_no bigint, problem string, expected_fields int, "
    assert_same_rows(
        run(
            "csv_malformed_lines",
            schema + "found_fields int, line_text string",
            trip_csv_lines=csv_lines,
        ),
        [
            ("a.csv", 9, "too_few_fields", 2, 1, "1"),
            ("a.csv", 10, "too_many_fields", 2, 3, "1,2,"),
            ("a.csv", 11, "broken_quoting", 2, None, '"1"x,2'),
        ],
    )


def test_monthly_distribution_drift(run):
    l1_trips = [
        make_timed_l1_trip("2019-10-01", seconds) for seconds in (10, 20, 30, 40)
    ]
    l2_trips = [
        ride("2020-01-01", 20, ("10", "20")),
        ride("2020-01-01", 50, ("9", "-")),
    ]
    schema = "month_start date, column_name string, previous_month_start date, "
    schema += "value_count bigint, previous_count bigint, distance double"
    expected_metrics = {
        "tripduration": (2, 4, 0.5),
        "age": (0, 4, None),
        "start_station_id": (2, 4, 0.5),
        "end_station_id": (1, 4, 0.0),
        "rideable_type": (2, 4, 1.0),
        "member_casual": (2, 4, 1.0),
        "gender": (0, 4, None),
    }
    assert_same_rows(
        run(
            "monthly_distribution_drift",
            schema,
            trips_l1=l1_trips,
            trips_l2=[*l2_trips, make_l2_trip(started_at=None)],
        ),
        (
            (jan(1), name, date(2019, 10, 1), *values)
            for name, values in expected_metrics.items()
        ),
    )
