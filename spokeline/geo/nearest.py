"""Nearest-station search using a grid join, which pairs each point only with nearby stations.

Space is divided into cubes as wide as the search radius, and each point starts with its own cube
and the 26 neighbours. The cubes are subdivided while any of them holds too many stations. At each
level, a point prunes the cubes that cannot contain a station nearer than the best one found so far,
so it is never joined to every station in a dense area.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    zeroifnull,
    zip_with,
)

from spokeline.functions.geometry import (
    Point,
    distance_m,
    to_cartesian,
    is_valid,
    point,
)
from spokeline.operators.lookup import Measured, lookup, materialize
from spokeline.operators.ranking import top_k_per_group
from spokeline.storage import checkpoint

# Stations whose distances differ by no more than this are treated as tied.
TIE_TOLERANCE_M = 0.001

_START_COLUMNS = ("start_lat", "start_lng")
_AXES = "xyz"
_SUBDIVISIONS_PER_EDGE = 4


def find_nearest_stations(
    trips: DataFrame, positions: DataFrame, radius_m: float = 500.0, crowd: int = 16
) -> DataFrame:
    """Return the trips with a dockless start, adding ``nearest_station_id`` and ``distance_m``.

    Both are null if no station is within ``radius_m`` metres. Ties are broken by most recorded
    points, then by smallest id. Cubes are subdivided while any has more than ``crowd`` stations.
    """
    dockless = trips.where(col("start_station_id").isNull() & is_valid(point("start_")))
    pairs = find_candidate_pairs(
        dockless.select(*_START_COLUMNS).distinct(), positions, radius_m, crowd
    )
    min_distance = F.min("distance_m").over(Window.partitionBy(*_START_COLUMNS))
    tied = pairs.withColumn("least", min_distance).where(
        col("distance_m") <= col("least") + TIE_TOLERANCE_M
    )
    nearest = _top_station_per_group(tied, _START_COLUMNS).withColumnRenamed(
        "station_id", "nearest_station_id"
    )
    return lookup(
        dockless,
        nearest.select(*_START_COLUMNS, "nearest_station_id", "distance_m"),
        _START_COLUMNS,
        "left",
    )


def find_candidate_pairs(
    points: DataFrame, positions: DataFrame, radius_m: float, crowd: int
) -> DataFrame:
    """Pair each point with its nearest-station candidates and add their ``distance_m``."""
    stations = checkpoint(_top_station_per_group(positions, ["lat", "lng"]))
    edge_m = radius_m + 2 * TIE_TOLERANCE_M
    offsets = explode(
        lit([list(offset) for offset in product((-1, 0, 1), repeat=len(_AXES))])
    )
    neighbour_cube = zip_with(
        _cube_index(point(), edge_m), "shift", lambda index, delta: index + delta
    )
    station_cubes = stations.withColumn("shift", offsets).withColumn(
        "cube", neighbour_cube
    )
    points = points.withColumns(
        {"cube": _cube_index(point("start_"), edge_m), "bound": lit(radius_m)}
    )
    while True:
        subcubes = _build_subcubes(station_cubes, edge_m)
        points = checkpoint(_descend_to_subcubes(points, subcubes))
        station_cubes = stations.withColumn("cube", _cube_index(point(), edge_m))
        if subcubes.totals.fullest <= crowd or edge_m < TIE_TOLERANCE_M:
            break
        edge_m /= _SUBDIVISIONS_PER_EDGE
    pairs = lookup(points, station_cubes, ["cube"])
    pairs = pairs.withColumn("distance_m", distance_m(point("start_"), point()))
    return pairs.where(
        col("distance_m") <= least(col("bound") + TIE_TOLERANCE_M, lit(radius_m))
    )


def _cube_index(coords: Point, edge_m: float) -> Column:
    return array(*(floor(coord / edge_m) for coord in to_cartesian(coords)))


def _build_subcubes(station_cubes: DataFrame, edge_m: float) -> Measured:
    """Compute each non-empty subcube's station count, bounding box and ``sample`` station."""
    bbox_aggs = [
        agg_func(coord).alias(f"{agg_func.__name__}_{axis}")
        for coord, axis in zip(to_cartesian(point()), _AXES)
        for agg_func in (F.min, F.max)
    ]
    subcubes = station_cubes.groupBy(
        "cube", _cube_index(point(), edge_m).alias("part")
    ).agg(
        *bbox_aggs,
        F.min(struct(*point())).alias("sample"),
        count("*").alias("stations"),
    )
    return materialize(subcubes, fullest=zeroifnull(F.max("stations")))


def _descend_to_subcubes(points: DataFrame, subcubes: Measured) -> DataFrame:
    """Replace each point's cubes with the subcubes whose bounding box is within its ``bound``."""
    axis_distances = (
        greatest(col(f"min_{axis}") - coord, coord - col(f"max_{axis}"), lit(0))
        for coord, axis in zip(to_cartesian(point("start_")), _AXES)
    )
    within_bound = col("to_box") <= col("bound") + 2 * TIE_TOLERANCE_M
    sample_distance = distance_m(point("start_"), point("sample."))
    return (
        lookup(points, subcubes, ["cube"])
        .withColumn("to_box", sqrt(sum(distance**2 for distance in axis_distances)))
        .where(within_bound)
        .select(
            *_START_COLUMNS,
            "to_box",
            "part",
            least("bound", sample_distance).alias("bound"),
        )
        .withColumn("bound", F.min("bound").over(Window.partitionBy(*_START_COLUMNS)))
        .where(within_bound)
        .select(*_START_COLUMNS, "bound", col("part").alias("cube"))
    )


def _top_station_per_group(stations: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return top_k_per_group(
        stations, group_cols, [desc("points"), "station_id"], k=1
    ).drop("rank")
