import math
from collections import defaultdict
from itertools import product
from random import Random
from statistics import fmean

import numpy as np
import pytest

from spokeline.geo import maps, queries
from spokeline.geo.nearest import find_candidate_pairs, find_nearest_stations
from spokeline.geo.positions import station_positions
from spokeline.schema import L2
from spokeline.sources.tables import read_trips
from tests.support.builders import make_l2_trip, read_rows, trips, write_tables
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.plain_graphs import find_connected_components

DEGREES_PER_METRE = math.degrees(1 / 6_371_000)


def starts(points):
    return [{"start_lat": lat, "start_lng": lng} for lat, lng in points]


def test_distance_matches_known_values(spark):
    ends = [(10.0, 20.0), (11.0, 20.0), (-10.0, -160.0), (0.0, 0.0)]
    rows = [
        starts([(10.0, 20.0)])[0] | {"end_lat": lat, "end_lng": lng}
        for lat, lng in ends
    ]
    distances_df = maps.with_distance_and_speed(trips(spark, rows)).select("distance_m")
    same_point, one_degree, antipode, unknown = (
        value for (value,) in collect_rows(distances_df)
    )
    assert (same_point, unknown) == (0.0, None)
    assert (one_degree, antipode) == pytest.approx(
        (1 / DEGREES_PER_METRE, 180 / DEGREES_PER_METRE)
    )


def test_nearest_station_handles_ties_search_radius_and_antimeridian(spark):
    stations = [
        ("9", 5, 10 + 100 * DEGREES_PER_METRE, 0.0),
        ("10", 5, 10 - 100.0005 * DEGREES_PER_METRE, 0.0),
        ("1", 4, 10 + 100.0002 * DEGREES_PER_METRE, 0.0),
        ("0", 9, 10 + 100.002 * DEGREES_PER_METRE, 0.0),
        ("just in", 1, 20 + 499.9999 * DEGREES_PER_METRE, 0.0),
        ("just out", 9, 20 - 500.0001 * DEGREES_PER_METRE, 0.0),
        ("too far", 1, 30 + 500.01 * DEGREES_PER_METRE, 0.0),
        ("east", 1, 40.0, -179.999),
        ("over the pole", 1, 89.999, -90.0),
    ]
    points = [(10.0, 0.0), (20.0, 0.0), (30.0, 0.0), (40.0, 179.999), (89.999, 90.0)]
    nearest_df = find_nearest_stations(
        trips(spark, starts(points)),
        spark.createDataFrame(
            stations, "station_id string, points long, lat double, lng double"
        ),
    )
    assert collect_rows(
        nearest_df.orderBy("start_lat").select("nearest_station_id")
    ) == [
        (station_id,) for station_id in ("10", "just in", None, "east", "over the pole")
    ]


def test_nearest_station_matches_sql_in_dense_cluster(spark, tmp_path):
    rng = Random(4)

    def jitter(centre, stddevs_m):
        return centre + rng.gauss(0, rng.choice(stddevs_m) * DEGREES_PER_METRE)

    rows = [
        make_l2_trip(
            start_station_id=None,
            start_lat=jitter(35.9, [5, 100, 2000]),
            start_lng=jitter(-101, [5, 100, 2000]),
            end_station_id=str(station_id),
            end_lat=jitter(35.9, [10, 400]),
            end_lng=jitter(-101, [10, 400]),
        )
        for station_id in range(600)
    ]
    data_dir = write_tables(tmp_path, trips_l2=rows)
    trips_df = read_trips(spark, data_dir, L2)
    nearest_df = find_nearest_stations(
        trips_df, station_positions(trips_df), crowd=20
    ).select("ride_id", "start_lat", "start_lng", "nearest_station_id", "distance_m")
    assert_matches_sql(nearest_df, queries.nearest_station, data_dir)


def test_candidate_pairs_are_pruned_near_dense_cluster(spark):
    def offset_to_lat_lng(north, east):
        return 10 + north * DEGREES_PER_METRE, east * DEGREES_PER_METRE / math.cos(
            math.radians(10)
        )

    rng = Random(5)
    stations = [
        (str(n), 1, *offset_to_lat_lng(rng.uniform(-20, 20), rng.uniform(-20, 20)))
        for n in range(4000)
    ]
    stations += [
        ("nearer", 1, *offset_to_lat_lng(30.0005, 0)),
        ("busier", 2, *offset_to_lat_lng(30, 0)),
    ]
    points = [
        offset_to_lat_lng(400 * math.cos(n), 400 * math.sin(n)) for n in range(200)
    ]
    stations_df = spark.createDataFrame(
        stations, "station_id string, points long, lat double, lng double"
    )
    trips_df = trips(spark, starts(points))
    pairs_df = find_candidate_pairs(
        trips_df.select("start_lat", "start_lng"), stations_df, 500.0, crowd=16
    )
    assert pairs_df.count() < 10 * len(points)

    def find_nearest_brute_force(lat, lng):
        lats, lngs = np.radians([station[2:] for station in stations]).T
        lat_term = np.sin((lats - math.radians(lat)) / 2)
        lng_term = np.sin((lngs - math.radians(lng)) / 2)
        half_chords = np.sqrt(
            lat_term**2 + np.cos(lats) * math.cos(math.radians(lat)) * lng_term**2
        )
        distances_m = 2 * 6_371_000 * np.arcsin(half_chords)
        tied = (
            stations[index]
            for index in np.flatnonzero(distances_m <= distances_m.min() + 0.001)
        )
        return min(tied, key=lambda station: (-station[1], station[0]))[0]

    assert find_nearest_brute_force(*points[0]) == "busier"
    nearest_df = find_nearest_stations(trips_df, stations_df).select(
        "start_lat", "start_lng", "nearest_station_id"
    )
    assert_same_rows(
        nearest_df, ((*point, find_nearest_brute_force(*point)) for point in points)
    )


def test_hotspots(spark, any_tables):
    cells = defaultdict(list)
    for row, side in product(read_rows(any_tables, "trips_l2"), ("start", "end")):
        station, lat, lng = (
            row[f"{side}_{name}"] for name in ("station_id", "lat", "lng")
        )
        if station is None and None not in (lat, lng):
            if abs(lat) <= 90 and abs(lng) <= 180 and (lat or lng):
                cells[math.floor(lat * 1000), math.floor(lng * 1000)].append((lat, lng))
    min_points = max(2, sum(map(len, cells.values())) / 10_000)
    dense_cells = {cell for cell, points in cells.items() if len(points) >= min_points}
    adjacent_pairs = [
        (a, b) for a, b in product(dense_cells, dense_cells) if math.dist(a, b) < 2
    ]

    expected = []
    for cluster in find_connected_components(adjacent_pairs):
        points = [point for cell in cluster for point in cells[cell]]
        expected.append(
            (*min(cluster), len(cluster), len(points), *map(fmean, zip(*points)))
        )
    assert_same_rows(queries.dockless_hotspots(spark, any_tables), expected)


def test_hotspots_apply_density_threshold_and_merge_diagonal_cells(spark):
    points = [(0.5, 1.5)] * 3 + [(1.5, 0.5)] * 3 + [(2.5, 0.5)] * 2 + [(3.5, 0.5)] * 22
    hotspots_df = maps.dockless_hotspots(
        trips(spark, starts(points)), cells_per_degree=1, one_in=10
    )
    assert_same_rows(hotspots_df, [(0, 1, 2, 6, 1.0, 1.0), (3, 0, 1, 22, 3.5, 0.5)])
