"""Map raw layouts to the canonical trip schema. Supports batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from spokeline.functions.dates import seconds_between
from spokeline.functions.parsing import (
    parse_duration,
    parse_integer,
    parse_number,
    parse_time,
)
from spokeline.schema import TRIP_TYPES, Layout, detect_layout

_TEXT_PARSERS = {"timestamp": parse_time, "double": parse_number, "int": parse_integer}


class LayoutError(ValueError):
    """Raised when a table is missing columns required by its layout."""


def parse_column(column_name: str, text: Column) -> Column:
    """Parse text as the named canonical column; invalid timestamps and numbers become null."""
    if column_name == "tripduration":
        return parse_duration(text)
    parser = _TEXT_PARSERS.get(TRIP_TYPES[column_name])
    return parser(text) if parser else text


def wall_clock_duration() -> Column:
    """Derive the duration from timestamps, for layouts that lack it. May be zero or negative."""
    return seconds_between("started_at", "ended_at").cast("double")


def harmonize(
    raw_df: DataFrame, layout: Layout, keep: Iterable[Column | str] = ()
) -> DataFrame:
    """Convert each raw row to the canonical schema and append the columns in ``keep``.

    Raw columns may be strings or already typed. Nothing is filtered, trimmed or recoded.
    """
    raw_types = dict(raw_df.dtypes)
    missing = [name for name in layout.needed_columns if name not in raw_types]
    if missing:
        raise LayoutError(
            f"layout {layout.name} needs the columns {', '.join(missing)}"
        )

    def build_canonical_column(name: str) -> Column:
        source = layout.sources.get(name)
        if source is None:
            return _typed_literal(name, layout.constants.get(name))
        return _convert_column(name, source, raw_types[source])

    trips = raw_df.select(*map(build_canonical_column, TRIP_TYPES), *keep)
    if "tripduration" in layout.sources:
        return trips
    return trips.withColumn("tripduration", wall_clock_duration())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def harmonize_files(dfs_by_file: Mapping[str, DataFrame]) -> DataFrame:
    """Harmonize and union per-file DataFrames, detecting each layout from the file name."""

    def harmonize_file(name: str) -> DataFrame:
        try:
            return harmonize(dfs_by_file[name], detect_layout(name))
        except LayoutError as error:
            raise LayoutError(f"{name}: {error}") from None

    return union_by_name(harmonize_file(name) for name in dfs_by_file)


# Every step of building a Column is a JVM call, so reusable expressions are cached.
@cache
def _typed_literal(name: str, value: str | None) -> Column:
    return lit(value).cast(TRIP_TYPES[name]).alias(name)


@cache
def _convert_column(name: str, source: str, source_type: str) -> Column:
    value = col(source)
    if source_type == "string":
        return parse_column(name, value).alias(name)
    if source_type == "timestamp_ntz":
        value = concat(value.cast("string"), lit("Z"))
    return value.try_cast(TRIP_TYPES[name]).alias(name)
