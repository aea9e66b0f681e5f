"""Harmonize CSV records whose layout and column order vary between files.

Layouts are resolved once per header and stored as column values, so a single query plan reads any
number of files, in any mix of layouts, in one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from spokeline.functions.csv_text import base_name, field_value, split_fields
from spokeline.operators.harmonize import wall_clock_duration, parse_column
from spokeline.schema import LAYOUTS, TRIP_COLUMNS, TRIP_TYPES, Layout


def check_layouts(headers: DataFrame, file_name_col: str) -> DataFrame:
    """Validate each row's ``column_names`` against the layout inferred from its file name.

    Adds ``layout``, ``missing_columns``, ``unused_columns``, ``accepted`` and ``positions``. The
    last holds the zero-based header index of each canonical column's source, or null if unmapped.
    """
    file_name = base_name(file_name_col)
    layout = coalesce(
        *(when(file_name.contains(x.file_marker), x.name) for x in LAYOUTS)
    )
    return headers.withColumn("layout", layout).withColumns(_header_checks())


def declared_schema() -> Column:
    """Build the schema string for a validated header. Unused columns are typed as strings."""
    types = array(*map(lit, TRIP_TYPES.values()))

    def format_field(name: Column, index: Column) -> Column:
        target_pos = array_position("positions", index).cast("int")
        return concat_ws(" ", name, coalesce(get(types, target_pos - 1), lit("string")))

    return array_join(transform("column_names", format_field), ", ")


def parse_trip_records(records: DataFrame, keep: Iterable[str]) -> DataFrame:
    """Parse ``record`` into the canonical columns using ``layout`` and ``positions``.

    Columns listed in ``keep`` are passed through.
    """
    duration_layouts = [
        layout.name for layout in LAYOUTS if "tripduration" in layout.sources
    ]
    has_duration = col("layout").isin(duration_layouts)
    duration = when(has_duration, col("tripduration")).otherwise(wall_clock_duration())
    # Reorder the fields with transform(): one expression per column would generate a method too
    # large for the JVM to compile. The null check stops Spark from inlining the split into the
    # lambda, which it does for columns that are referenced only once.
    ordered_fields = transform("positions", lambda position: get("fields", position))
    return (
        records.withColumn("fields", split_fields(col("record")))
        .withColumn("texts", when(isnotnull("fields"), ordered_fields))
        .withColumns(_texts())
        .withColumns(_typed_values())
        .withColumn("tripduration", duration)
        .select(*keep, *TRIP_COLUMNS)
    )


@cache
def _header_checks() -> dict[str, Column]:
    required = _literals_by_layout(lambda layout: layout.needed_columns)
    sources = _literals_by_layout(lambda layout: map(layout.sources.get, TRIP_COLUMNS))
    names = col("column_names")
    missing = array_except(required, names)
    return {
        "missing_columns": missing,
        "unused_columns": sort_array(array_except(array_compact(names), required)),
        "accepted": size(missing) == 0,
        "positions": transform(
            sources, lambda s: array_position(names, s).cast("int") - 1
        ),
    }


@cache
def _texts() -> dict[str, Column]:
    """Map each canonical column to its raw string: a record field or a layout constant."""
    exprs = {name: get("texts", index) for index, name in enumerate(TRIP_COLUMNS)}
    for layout in LAYOUTS:
        for name, constant in layout.constants.items():
            exprs[name] = when(col("layout") == layout.name, constant).otherwise(
                exprs[name]
            )
    return exprs


@cache
def _typed_values() -> dict[str, Column]:
    return {
        name: (
            field_value(col(name))
            if dtype == "string"
            else parse_column(name, col(name))
        )
        for name, dtype in TRIP_TYPES.items()
    }


def _literals_by_layout(get_values: Callable[[Layout], Iterable[str | None]]) -> Column:
    """Return an array of literals selected by the row's ``layout``."""
    return coalesce(
        *(
            when(col("layout") == x.name, array(*map(lit, get_values(x))))
            for x in LAYOUTS
        )
    )
