from datetime import datetime, timedelta
from itertools import combinations, combinations_with_replacement
from random import Random

from pyspark.sql.functions import lit

from spokeline.analytics.bikes import utilization
from spokeline.analytics.queries import bike_utilization
from spokeline.functions.dates import DAY, HOUR, WEEK
from tests.support.builders import make_raw_df, make_l1_trip, write_tables
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.shuffles import shuffle_files

# Week boundaries fall at every multiple of ``WEEK`` from the epoch, including negative multiples.
EPOCH = datetime(1970, 1, 1)


def from_epoch_seconds(seconds):
    return EPOCH + timedelta(seconds=seconds)


def use(bike_id, start, end):
    return make_l1_trip(
        bikeid=bike_id,
        start_time=str(from_epoch_seconds(start)),
        end_time=str(from_epoch_seconds(end)),
    )


def test_utilization_plan_has_at_most_three_shuffles_and_no_join(
    spark, tmp_path, capsys
):
    bike_utilization(spark, write_tables(tmp_path, trips_l1=[make_l1_trip()])).explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan
    assert plan.count("Exchange") <= 3
    assert plan.count("FileScan") == 1


def test_utilization_matches_sql_for_intervals_overlapping_across_weeks(
    spark, tmp_path
):
    times = [
        week * WEEK + offset for week in range(-2, 2) for offset in (-1, 0, 1, DAY)
    ]
    pairs = combinations_with_replacement(combinations(times, 2), 2)
    trips = [
        use(bike_id, *interval)
        for bike_id, pair in enumerate(pairs)
        for interval in pair
    ]
    rng = Random(1)
    for _ in range(4000):
        start = rng.randrange(-3 * WEEK, 3 * WEEK, HOUR)
        duration = rng.choice(
            [-HOUR, 0, 1, HOUR, HOUR, HOUR, DAY, DAY, WEEK, 2 * WEEK + DAY]
        )
        trips.append(use(-rng.randrange(1, 300), start, start + duration))
    data_dir = write_tables(tmp_path, trips_l1=trips)
    assert_matches_sql(bike_utilization(spark, data_dir), bike_utilization, data_dir)


def test_utilization_skips_invalid_records_and_counts_duplicates(spark):
    min_time = datetime(1, 1, 1)
    max_time = datetime(9999, 12, 31, 23, 59, 59)
    trips = [use(1, 0, 60)] * 2 + [
        use(1, 0, 0),
        use(1, 2 * WEEK, WEEK),
        use(None, 0, 60),
    ]
    # These timestamps are deliberately null, unparseable or extreme.
    trips += [
        use(1, 0, 90) | {"start_time": None},
        use(2, 0, 60) | {"end_time": "later"},
    ]
    trips += [make_l1_trip(bikeid=3, start_time=str(min_time), end_time=str(max_time))]
    trips += [use(3, 0, 60), use(3, DAY, 2 * DAY), {}]
    assert_same_rows(
        utilization(make_raw_df(spark, trips, "trips_l1")),
        [
            (1, 2, from_epoch_seconds(0), from_epoch_seconds(60), 60, 0, 1.0),
            (
                3,
                3,
                min_time,
                max_time,
                int((max_time - min_time).total_seconds()),
                0,
                1.0,
            ),
        ],
    )
    assert_same_rows(utilization(make_raw_df(spark, [], "trips_l1")), [])


def test_duplicate_records_are_aggregated_before_shuffle(spark, tmp_path):
    record = {name: lit(value) for name, value in use(1, DAY, 2 * WEEK).items()}
    duplicates_df = spark.range(0, 500_000, numPartitions=2).withColumns(record)
    with shuffle_files(spark) as sizes:
        utilization(duplicates_df).write.parquet(str(tmp_path / "result"))
    assert 0 < sum(sizes.values()) < 2000
