import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, rand

from spokeline.analytics import queries, sketches
from spokeline.operators.prepare import ROUTE_KEY
from spokeline.schema import TRIP_COLUMNS
from spokeline.sources.tables import read_prepared_trips, read_trips
from tests.support.builders import read_rows
from tests.support.compare import collect_rows
from tests.support.plain_loader import parse_value


def test_duration_quantile_rank_error_is_within_one_percent(spark, any_tables):
    durations = defaultdict(list)
    durations_df = (
        read_trips(spark, any_tables)
        .select("start_station_id", "tripduration")
        .dropna()
    )
    for station, seconds in sorted(collect_rows(durations_df)):
        durations[station].append(seconds)
    rows = sorted(collect_rows(queries.approx_duration_quantiles(spark, any_tables)))
    assert [row[:3] for row in rows] == [
        (station, percentile, len(station_durations))
        for station, station_durations in durations.items()
        for percentile in (50, 90, 99)
    ]
    for station, percentile, count, estimate in rows:
        assert estimate in durations[station]
        assert (
            bisect_left(durations[station], estimate)
            <= (percentile + 1) / 100 * count + 1
        )
        assert (
            bisect_right(durations[station], estimate)
            >= (percentile - 1) / 100 * count - 1
        )


def test_distinct_counts_are_within_five_percent(spark, any_tables):
    periods = defaultdict(list)
    for row in read_rows(any_tables, "trips_l1"):
        if start := parse_value(row["start_time"] or "", "timestamp"):
            day = start.date()
            periods["day", day].append(row)
            periods["week", day - timedelta(day.weekday())].append(row)
            periods["month", day.replace(day=1)].append(row)
    rows = collect_rows(queries.approx_distinct_bikes_routes(spark, any_tables))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(v)) for key, v in periods.items()
    )
    for grain, start, _, *estimates in rows:
        bikes = {(row["bikeid"],) for row in periods[grain, start]}
        routes = {
            (row["from_station_id"], row["to_station_id"])
            for row in periods[grain, start]
        }
        for estimate, values in zip(estimates, (bikes, routes)):
            exact_count = sum(None not in value for value in values)
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def assert_finds_frequent_routes(result_df, trips_df):
    exact_counts = Counter(collect_rows(trips_df.select(*ROUTE_KEY).dropna()))
    total = exact_counts.total()
    rows = collect_rows(result_df)
    frequent_routes = {
        route for route, count in exact_counts.items() if count >= total / 1000
    }
    assert frequent_routes <= {row[:2] for row in rows}
    assert len({row[:2] for row in rows}) == len(rows)
    for start, end, estimate, reported_total in rows:
        assert reported_total == total
        assert (
            abs(estimate - exact_counts[start, end])
            <= total / 2000
            <= exact_counts[start, end]
        )


def test_frequent_routes(spark, any_tables):
    result_df = queries.approx_frequent_routes(spark, any_tables)
    assert_finds_frequent_routes(result_df, read_trips(spark, any_tables))


def test_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    skewed_id = floor(F.pow(1e9, rand(1))).cast("string").alias("end_station_id")
    trips_df = spark.range(0, 600_000, numPartitions=6).select(
        lit("94").alias(ROUTE_KEY[0]), skewed_id
    )
    assert_finds_frequent_routes(sketches.find_frequent_routes(trips_df), trips_df)


def by_value(row):
    """Return a comparison key with SQL equality semantics: NaN equals NaN and -0.0 equals 0.0."""
    return tuple(value if value == value else "NaN" for value in row)


def test_stratified_sample_is_representative(spark, any_tables):
    trips = collect_rows(
        read_prepared_trips(spark, any_tables).select(*TRIP_COLUMNS, "start_date")
    )
    sample = collect_rows(queries.stratified_trip_sample(spark, any_tables))
    assert Counter(by_value(row[:-1]) for row in sample) <= Counter(
        map(by_value, trips)
    )
    assert Counter(row[-2:] for row in sample) == {
        (day, count / math.ceil(count / 10)): math.ceil(count / 10)
        for day, count in Counter(trip[-1] for trip in trips).items()
    }
    for limit in range(100, 3000, 100):
        exact_count = sum(
            seconds is not None and seconds <= limit for *_, seconds, _ in trips
        )
        weighted_count = sum(
            weight
            for *_, seconds, _, weight in sample
            if seconds is not None and seconds <= limit
        )
        assert abs(weighted_count - exact_count) * math.sqrt(len(sample)) <= 3 * len(
            trips
        )
