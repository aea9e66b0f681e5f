"""Profile the completeness and cardinality of canonical columns for each source layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    get,
    inline,
    lit,
    struct,
    when,
)

from spokeline.schema import TRIP_COLUMNS, TRIP_TYPES


def profile_columns(trips: DataFrame, layouts: Sequence[str]) -> DataFrame:
    """Compute row, null and exact distinct counts per layout and canonical column.

    All columns are unpivoted to (column, value) pairs and counted in one scan. The pairs distribute
    evenly across tasks regardless of column cardinality. A layout with no trips gets zero counts.
    """
    unpivoted_df = trips.select(
        "layout", inline(array(*map(_encode_value, TRIP_COLUMNS)))
    )
    value_counts = unpivoted_df.groupBy("layout", "column_no", "text", "number").count()
    zero_counts = (
        trips.sparkSession.range(0, len(TRIP_COLUMNS), numPartitions=1)
        .select(col("id").cast("int").alias("column_no"), lit(0).alias("count"))
        .withColumn("layout", explode(array(*map(lit, layouts))))
    )
    is_null = col("text").isNull() & col("number").isNull()
    column_name = get(array(*map(lit, TRIP_COLUMNS)), "column_no").alias("column_name")
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("layout", column_name)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
        )
    )


def _encode_value(name: str) -> Column:
    """Encode a value as a struct. Non-strings become doubles, which are cheaper to hash than text."""
    is_string = TRIP_TYPES[name] == "string"
    return struct(
        lit(TRIP_COLUMNS.index(name)).alias("column_no"),
        (col(name) if is_string else lit(None)).cast("string").alias("text"),
        (lit(None) if is_string else col(name)).cast("double").alias("number"),
    )
