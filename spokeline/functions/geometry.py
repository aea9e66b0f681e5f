"""Geospatial expressions for latitude/longitude points in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_M = 6_371_000.0

Point = tuple[Column, Column]


def point(prefix: str = "") -> Point:
    """Return the columns ``<prefix>lat`` and ``<prefix>lng``."""
    return col(f"{prefix}lat"), col(f"{prefix}lng")


def is_valid(coords: Point) -> Column:
    """Check that a point is in range and not (0, 0), which a GPS receiver without a fix reports."""
    lat, lng = coords
    return lat.between(-90, 90) & lng.between(-180, 180) & ((lat != 0) | (lng != 0))


def distance_m(start: Point, end: Point) -> Column:
    """Return the haversine distance in metres between valid points, exactly 0 if they are equal."""
    # Each term is used only once, since Spark re-evaluates repeated terms inside a conditional.
    lat_term = sin(radians(end[0] - start[0]) / 2) ** 2
    lng_term = sin(radians(end[1] - start[1]) / 2) ** 2
    cos_lat_product = cos(radians(start[0])) * cos(radians(end[0]))
    half_chord = least(sqrt(lat_term + cos_lat_product * lng_term), lit(1.0))
    return 2 * EARTH_RADIUS_M * asin(half_chord)


def trip_distance_m() -> Column:
    """Return the distance from a trip's start to its end, or null unless both points are valid."""
    start, end = point("start_"), point("end_")
    return when(is_valid(start) & is_valid(end), distance_m(start, end))


def to_cartesian(coords: Point) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred x, y, z in metres, continuous across the poles and antimeridian."""
    lat, lng = (radians(degrees) for degrees in coords)
    xy_radius = EARTH_RADIUS_M * cos(lat)
    return xy_radius * cos(lng), xy_radius * sin(lng), EARTH_RADIUS_M * sin(lat)


def grid_cell(coords: Point, cells_per_degree: int) -> tuple[Column, Column]:
    """Return the row (``cell_y``) and column (``cell_x``) of the grid cell containing a point."""
    lat, lng = coords
    return (
        floor(lat * cells_per_degree).alias("cell_y"),
        floor(lng * cells_per_degree).alias("cell_x"),
    )
