"""Infer column types for any number of CSV files in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    get,
    isnotnull,
    lit,
    octet_length,
    when,
)

from spokeline.functions.parsing import parse_date, parse_number, parse_time
from spokeline.schema import TIME_FORMAT

# Numeric types widen from int to bigint to double; any other mix falls back to string.
_TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean", "string")
_INT, _BIGINT, _DOUBLE, _DATE, _TIMESTAMP, _BOOLEAN, _STRING = range(len(_TYPES))


def infer_column_types(fields: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits all non-null values, per file and header column.

    ``fields`` has one row per field, with its zero-based ``index``, its ``value``, and an
    ``is_header`` flag marking column names. Columns without values default to string.
    """
    is_header = col("is_header")
    value = col("value")
    column_name = when(is_header, value)
    value_type = when(~is_header, _narrowest_type(value))
    # Pre-aggregate to counts, because aggregating strings would make Spark sort all fields.
    group_cols = is_header, column_name.alias("name"), value_type.alias("type")
    counts = fields.groupBy(*file_key, "index", *group_cols).count()
    widest_type = F.max("type")
    common_type = when(
        (widest_type <= _DOUBLE) | (widest_type == F.min("type")), widest_type
    ).otherwise(_STRING)
    columns = counts.groupBy(*file_key, (col("index") + 1).alias("position")).agg(
        F.max("name").alias("column_name"),
        get(array(*map(lit, _TYPES)), common_type).alias("inferred_type"),
        F.sum(when(isnotnull("type"), col("count")).otherwise(0)).alias("value_count"),
        bool_or(is_header).alias("is_header"),
    )
    return columns.where(is_header).drop("is_header")


def _narrowest_type(value: Column) -> Column:
    """Return the index in ``_TYPES`` of the narrowest type that fits the value.

    Checks are ordered so that most values short-circuit on a comparison or their first regex.
    """
    is_text = value >= "A"
    is_boolean = (octet_length(value) <= len("false")) & value.rlike(
        r"^(?i:true|false)\z"
    )
    is_timestamp = (octet_length(value) == len(TIME_FORMAT)) & parse_time(
        value
    ).isNotNull()
    integer_type = when(value.try_cast("int").isNotNull(), _INT).otherwise(_BIGINT)
    return (
        when(value.isNull(), None)
        .when(is_text, when(is_boolean, _BOOLEAN).otherwise(_STRING))
        .when(is_timestamp, _TIMESTAMP)
        .when(
            value.rlike(r"^[+-]?\d++\z") & value.try_cast("bigint").isNotNull(),
            integer_type,
        )
        .when(parse_number(value).isNotNull(), _DOUBLE)
        .when(parse_date(value).isNotNull(), _DATE)
        .otherwise(_STRING)
    )
