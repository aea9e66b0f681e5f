import math
from collections import Counter, defaultdict
from random import Random
from statistics import median_low

import pytest

from spokeline.network import queries
from spokeline.network.communities import detect_communities
from spokeline.network.pagerank import pagerank
from spokeline.network.paths import MAX_COST, shortest_paths
from spokeline.operators.lookup import BROADCAST_LIMIT_SETTING, ROWS_PER_TASK_SETTING
from spokeline.operators.prepare import ROUTE_KEY
from spokeline.sources.tables import read_trips
from tests.support.builders import make_l1_trip, write_tables
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_graphs import (
    find_connected_components,
    dijkstra,
    exact_pagerank,
    louvain,
    modularity,
)


def rides(spark, data_dir):
    return collect_rows(read_trips(spark, data_dir).select(*ROUTE_KEY, "tripduration"))


def count_routes(spark, data_dir):
    return Counter((a, b) for a, b, _ in rides(spark, data_dir) if None not in (a, b))


def make_edges_df(spark, weights):
    rows = [(*edge, weight) for edge, weight in weights.items()]
    return spark.createDataFrame(rows, "src string, dst string, weight long")


def test_pagerank(spark, any_tables):
    scores = dict(collect_rows(queries.station_pagerank(spark, any_tables)))
    assert scores == pytest.approx(
        exact_pagerank(count_routes(spark, any_tables)), rel=1e-3
    )
    assert not scores or sum(scores.values()) == pytest.approx(1, abs=1e-12)


def test_pagerank_converges_on_two_node_cycle(spark):
    weights = {(f"feeder{n}", "a"): 1 for n in range(30)} | {
        ("a", "b"): 1,
        ("b", "a"): 1,
    }
    weights |= {("feeder0", "dead end"): 5}
    scores = dict(collect_rows(pagerank(make_edges_df(spark, weights))))
    assert scores == pytest.approx(exact_pagerank(weights), rel=1e-3)


def test_pagerank_is_unchanged_when_hub_is_split_across_tasks(spark, settings):
    weights = {("hub", str(n)): n + 1 for n in range(30)} | {("0", "hub"): 1}
    settings({ROWS_PER_TASK_SETTING: 4})
    scores = dict(collect_rows(pagerank(make_edges_df(spark, weights))))
    assert scores == pytest.approx(exact_pagerank(weights), rel=1e-3)


def test_pagerank_converges_on_long_directed_cycle(spark):
    weights = {(str(n), str((n + 1) % 23)): 1 for n in range(23)} | {
        ("outside", "0"): 1
    }
    scores = dict(collect_rows(pagerank(make_edges_df(spark, weights))))
    assert scores == pytest.approx(exact_pagerank(weights), rel=1e-3)


def test_service_areas(spark, any_tables):
    routes = [ride[:2] for ride in rides(spark, any_tables)]
    departures = Counter(start for start, _ in routes)
    edges = [
        (a, b) for pair in set(routes) for a in pair for b in pair if None not in (a, b)
    ]
    assert_same_rows(
        queries.service_areas(spark, any_tables),
        (
            (station, min(area), len(area), sum(departures[member] for member in area))
            for area in find_connected_components(edges)
            for station in area
        ),
    )


def test_travel_times(spark, any_tables):
    durations = defaultdict(list)
    departures = Counter()
    for start, end, seconds in rides(spark, any_tables):
        if start is not None:
            departures[start] += 1
            if end not in (None, start) and (seconds or 0) > 0:
                durations[start, end].append(seconds)
    weights = {
        route: math.ceil(median_low(seconds)) for route, seconds in durations.items()
    }
    hubs = sorted(departures, key=lambda station: (-departures[station], station))[:1]
    assert_same_rows(
        queries.travel_times_from_hub(spark, any_tables),
        (
            (station, hub, *path)
            for hub in hubs
            for station, path in dijkstra(weights, hub).items()
        ),
    )


def test_shortest_paths_prefer_lowest_cost_then_fewest_hops(spark):
    weights = {(str(n), str(n + 1)): 1 for n in range(24)}
    weights |= {("0", "24"): 25, ("0", "2"): 2, ("9", "0"): 1, ("elsewhere", "0"): 1}
    paths_df = shortest_paths(
        make_edges_df(spark, weights), spark.createDataFrame([("0",)], ["node"])
    )
    assert_same_rows(
        paths_df, ((node, *path) for node, path in dijkstra(weights, "0").items())
    )


def test_shortest_paths_are_unchanged_with_small_edge_blocks(spark):
    rng = Random(8)
    weights = {
        (str(rng.randrange(60)), str(rng.randrange(60))): rng.randint(1, 4)
        for _ in range(200)
    }
    weights |= {("0", "far"): 2**62}
    origin_df = spark.createDataFrame([("0",)], ["node"])
    overflow_weights = {("far", "too far"): 2**62, ("too far", "farther"): MAX_COST}
    paths_df = shortest_paths(
        make_edges_df(spark, weights | overflow_weights), origin_df, edges_at_once=7
    )
    expected = dijkstra(weights, "0") | {
        "too far": (MAX_COST, 2),
        "farther": (MAX_COST, 3),
    }
    assert_same_rows(paths_df, ((node, *path) for node, path in expected.items()))


def test_overflowing_travel_time_is_capped_at_max_cost(spark, tmp_path):
    data_dir = write_tables(tmp_path, trips_l1=[make_l1_trip(tripduration="1e19")])
    travel_times_df = queries.travel_times_from_hub(spark, data_dir)
    assert_same_rows(travel_times_df, [("10", "10", 0, 0), ("20", "10", MAX_COST, 1)])


def test_communities(spark, any_tables):
    weights = {
        (a, b): count
        for (a, b), count in count_routes(spark, any_tables).items()
        if a != b
    }
    rows = collect_rows(queries.station_communities(spark, any_tables))
    labels = {station: label for station, label, _ in rows}
    components = find_connected_components(weights)
    assert sorted(row[0] for row in rows) == sorted(set().union(*components))
    for _, label, size in rows:
        members = {station for station in labels if labels[station] == label}
        assert (label, size) == (min(members), len(members))
        assert any(members <= component for component in components)
    assert modularity(weights, labels) >= 0.9 * modularity(weights, louvain(weights))


def test_modularity_is_close_to_louvain_for_weakly_separated_communities(spark):
    rng, weights = Random(2), Counter()
    while len(weights) < 4000:
        a = rng.randrange(600)
        b = rng.randrange(600) if rng.random() < 0.2 else (a + rng.randint(1, 25)) % 600
        weights[str(a), str(b + (a == b))] += rng.randint(1, 5)
    labels = dict(collect_rows(detect_communities(make_edges_df(spark, weights))))
    assert modularity(weights, labels) >= 0.95 * modularity(weights, louvain(weights))


def test_communities_do_not_depend_on_partitions_or_broadcasts(spark, settings):
    weights = {
        (f"{clique}{a}", f"{clique}{b}"): 3
        for clique in "xyz"
        for a in range(4)
        for b in range(a)
    }
    weights |= {("x0", "y0"): 1, ("y1", "z1"): 1}
    assignments = collect_rows(
        detect_communities(make_edges_df(spark, weights).coalesce(1))
    )
    assert len({community for _, community in assignments}) == 3
    assert all(node[0] == community[0] for node, community in assignments)
    settings({BROADCAST_LIMIT_SETTING: 0, ROWS_PER_TASK_SETTING: 3})
    assert_same_rows(
        detect_communities(make_edges_df(spark, weights).repartition(5)), assignments
    )
