import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from spokeline.operators import components
from spokeline.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    ROWS_PER_TASK_SETTING,
    lookup,
)
from spokeline.operators.quantiles import lower_median, order_statistics
from spokeline.operators.ranking import top_k_per_group
from spokeline.operators.sampling import stratified_sample
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_graphs import find_connected_components


@pytest.mark.parametrize(
    ("ties", "ranks"),
    [("row_number", [1, 2]), ("rank", [1, 1, 1]), ("dense_rank", [1, 1, 1, 2])],
)
def test_top_k_ties(spark, ties, ranks):
    df = spark.createDataFrame([(None, n) for n in (9, 9, 9, 5, 1)], "g string, n int")
    top_k_df = top_k_per_group(df, ["g"], [desc("n")], 2, ties)
    assert sorted(row.rank for row in top_k_df.collect()) == ranks


def test_top_k_rejects_unknown_tie_strategy(spark):
    with pytest.raises(ValueError, match="dense_rank"):
        top_k_per_group(spark.range(1), [], ["id"], 1, ties="coin")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "salted"])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_null_safe_join(spark, settings, broadcast_bytes, how):
    settings({BROADCAST_LIMIT_SETTING: broadcast_bytes, ROWS_PER_TASK_SETTING: 10})
    rows = [("hot", None)] * 100 + [(None, "hot")] * 50 + [(None, None)] * 30
    rows += [("a", "b"), ("c", "d")]
    lookup_table = {
        ("hot", None): 1,
        (None, None): 2,
        ("a", "b"): 3,
        ("unused", "key"): 4,
    }
    expected = {
        "inner": [(*key, lookup_table[key]) for key in rows if key in lookup_table],
        "left": [(*key, lookup_table.get(key)) for key in rows],
        "semi": [key for key in rows if key in lookup_table],
        "anti": [key for key in rows if key not in lookup_table],
    }
    joined_df = lookup(
        spark.createDataFrame(rows, "x string, y string"),
        spark.createDataFrame(
            [(*k, v) for k, v in lookup_table.items()], "x string, y string, v int"
        ),
        ["x", "y"],
        how,
    )
    assert_same_rows(joined_df, expected[how])


def test_lookup_salts_hot_key_when_broadcast_is_disabled(spark, settings):
    settings(
        {
            BROADCAST_LIMIT_SETTING: 0,
            ROWS_PER_TASK_SETTING: 500,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 32,
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("id")
    skewed_df = spark.range(0, 60_000, numPartitions=40).select(skewed_key)
    joined_df = lookup(skewed_df, spark.range(60_000), ["id"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 5000


@pytest.mark.parametrize("resolution", [1e-9, 1.0, 1e9])
def test_order_statistics_are_exact_at_any_resolution(spark, resolution):
    rng = Random(3)
    values = [None, 7.0, 1e300, -1e300] + [rng.gauss(0, 3) for _ in range(300)]
    keys = (rng.choice([None, "hot", str(rng.randrange(150))]) for _ in range(2000))
    rows = [(key, rng.choice(values)) for key in keys]
    groups = defaultdict(list)
    for key, value in sorted(
        (row for row in rows if row[1] is not None), key=lambda row: row[1]
    ):
        groups[key].append(value)
    rank_fns = {"first": lambda n: lit(1), "middle": lower_median, "last": lambda n: n}
    result_df = order_statistics(
        spark.createDataFrame(rows, "key string, x double"),
        ["key"],
        "x",
        rank_fns,
        resolution,
    )
    assert set(collect_rows(result_df)) == {
        (key, len(xs), xs[0], xs[(len(xs) - 1) // 2], xs[-1])
        for key, xs in groups.items()
    }


def test_connected_components_converge_in_few_passes_on_long_chains(spark, monkeypatch):
    rng = Random(5)
    edges = (
        [(n, n + 1) for n in range(3000)]
        + [(5000, n) for n in range(5000, 6000)]
        + [(-1, -1)]
    )
    edges += [
        (rng.randrange(7000, 8000), rng.randrange(7000, 8000)) for _ in range(500)
    ]
    passes, original_fn = [], components._pieces
    monkeypatch.setattr(
        components, "_pieces", lambda *args: passes.append(1) or original_fn(*args)
    )

    components_df = components.connected_components(
        spark.createDataFrame(edges, "src long, dst long"), edges_at_once=200
    )
    groups = defaultdict(list)
    for node, component in collect_rows(components_df):
        groups[component].append(node)
    assert sorted(map(sorted, groups.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )
    assert 1 < len(passes) <= 12


@pytest.fixture(scope="module")
def population():
    return (
        [(None, n) for n in range(41)]
        + [("one", 1)]
        + [("hot", 0)] * 3000
        + [("hot", n) for n in range(1, 6001)]
    )


def test_stratified_sample_has_exact_sizes_and_samples_duplicates_individually(
    spark, population
):
    df = spark.createDataFrame(population, "stratum string, n int")
    sample = collect_rows(stratified_sample(df, ["stratum"], copies_per_task=700))
    assert Counter((stratum, weight) for stratum, _, weight in sample) == {
        (None, 41 / 5): 5,
        ("one", 1.0): 1,
        ("hot", 10.0): 900,
    }
    sample_counts = Counter(row[:2] for row in sample)
    assert sample_counts <= Counter(population)
    assert abs(sample_counts["hot", 0] - 300) < 4 * math.sqrt(900 * 2 / 9)


def test_stratified_sample_depends_on_seed_but_not_row_order_or_partitioning(
    spark, population
):
    def draw_sample(rows, num_partitions, **kwargs):
        df = spark.createDataFrame(rows, "stratum string, n int").repartition(
            num_partitions
        )
        return Counter(collect_rows(stratified_sample(df, ["stratum"], **kwargs)))

    baseline = draw_sample(population, 1)
    assert draw_sample(population[::-1], 7, copies_per_task=700) == baseline
    assert draw_sample(population, 1, seed=1) != baseline
