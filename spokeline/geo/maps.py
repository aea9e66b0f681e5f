"""Distances, heat maps and hotspots from the coordinates of canonical trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from spokeline.functions.geometry import is_valid, grid_cell, point, trip_distance_m
from spokeline.operators.components import connected_components
from spokeline.operators.prepare import sightings
from spokeline.storage import checkpoint_with_totals

# The cell itself and half of its neighbours; adjacency is symmetric, so this covers every edge.
_NEIGHBOUR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def with_distance_and_speed(trips: DataFrame) -> DataFrame:
    """Add the straight-line ``distance_m`` and, where the duration is positive, ``speed_kmh``."""
    duration = col("tripduration")
    speed = when(duration > 0, 3.6 * col("distance_m") / duration)
    return trips.withColumn("distance_m", trip_distance_m()).withColumn(
        "speed_kmh", speed
    )


def departure_density(
    trips: DataFrame, zooms: Sequence[int] = (10, 100, 1000)
) -> DataFrame:
    """Aggregate departures, dockless departures and mean duration per grid cell and zoom level.

    Each value in ``zooms`` is a grid resolution in cells per degree.
    """
    start = point("start_")
    cells = (
        struct(lit(z).alias("cells_per_degree"), *grid_cell(start, z)) for z in zooms
    )
    trip_cells = trips.where(is_valid(start)).select("*", inline(array(*cells)))
    return trip_cells.groupBy("cells_per_degree", "cell_y", "cell_x").agg(
        count("*").alias("trip_count"),
        count_if(col("start_station_id").isNull()).alias("dockless_count"),
        avg("tripduration").alias("avg_trip_duration"),
    )


def dockless_hotspots(
    trips: DataFrame,
    cells_per_degree: int = 1000,
    min_points: int = 2,
    one_in: int = 10_000,
) -> DataFrame:
    """Find clusters of adjacent grid cells with many dockless trip starts or ends.

    A cell is dense if it has at least ``min_points`` points and at least ``1 / one_in`` of all
    dockless points, so there are at most ``one_in`` cells to cluster. Each cluster is identified
    by its first cell in row-major order.
    """
    point_count = col("points")
    dockless_points = sightings(trips).where(
        col("station_id").isNull() & is_valid(point())
    )
    cells, totals = checkpoint_with_totals(
        dockless_points.groupBy(*grid_cell(point(), cells_per_degree)).agg(
            count("*").alias("points"),
            F.sum("lat").alias("lats"),
            F.sum("lng").alias("lngs"),
        ),
        points=F.sum(point_count),
    )
    dense = cells.where(
        (point_count >= min_points) & (point_count * one_in >= lit(totals.points))
    )
    nodes = dense.withColumn("node", _cell_id(0, 0))

    neighbour_id = explode(array(*(_cell_id(*offset) for offset in _NEIGHBOUR_OFFSETS)))
    edges = nodes.select(col("node").alias("src"), neighbour_id.alias("dst")).join(
        nodes.select(col("node").alias("dst")), "dst", "semi"
    )
    clusters = (
        nodes.join(connected_components(edges), "node")
        .groupBy("component")
        .agg(
            F.min(struct("cell_y", "cell_x")).alias("first_cell"),
            count("*").alias("cell_count"),
            F.sum(point_count).alias("point_count"),
            (F.sum("lats") / F.sum(point_count)).alias("center_lat"),
            (F.sum("lngs") / F.sum(point_count)).alias("center_lng"),
        )
    )
    return clusters.select(
        "first_cell.*", "cell_count", "point_count", "center_lat", "center_lng"
    )


def _cell_id(row_offset: int, col_offset: int) -> Column:
    """Encode the cell at an offset as one integer. The large row stride prevents wraparound."""
    return (col("cell_y") + row_offset) * (1 << 32) + col("cell_x") + col_offset
