"""Queries over a data folder's raw tables: canonical trips, file profiling and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from spokeline.schema import L1, L2
from spokeline.sources import archives, csv_lines
from spokeline.sources.archives import ENTRY_KEY
from spokeline.sources.tables import (
    TABLE_LAYOUTS,
    read_prepared_trips,
    read_table,
    read_trips,
)


def harmonize_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map trips in the older layout to the canonical schema."""
    return read_trips(spark, data_dir, L1).drop("layout")


def harmonize_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map trips in the newer layout to the canonical schema, deriving durations from timestamps."""
    return read_trips(spark, data_dir, L2).drop("layout")


def combine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the trips from both layouts under the canonical schema."""
    return read_trips(spark, data_dir).drop("layout")


def combined_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the combined trips per layout and in total."""
    layout_names = [layout.name for layout in TABLE_LAYOUTS]
    counts = (
        count_if(col("layout") == name).alias(f"{name}_rows") for name in layout_names
    )
    return read_trips(spark, data_dir).agg(*counts, count("*").alias("total_rows"))


def prepare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined trips enriched with calendar columns and rider age."""
    return read_prepared_trips(spark, data_dir)


def archive_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each readable CSV entry's row and column counts, header and first five records."""
    entries = archives.archive_entries(
        read_table(spark, data_dir, "trip_archives"), preview=5
    )
    return entries.where("readable").select(
        *ENTRY_KEY, "row_count", "column_count", "column_names", "first_rows"
    )


def archive_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load, reporting each readable CSV entry's layout and missing or unused columns."""
    entries = archives.archive_entries(read_table(spark, data_dir, "trip_archives"))
    return entries.where("readable").select(
        *ENTRY_KEY, "layout", "accepted", "missing_columns", "unused_columns"
    )


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archives and entries that a load rejects, with the reason for each."""
    return archives.rejects(
        archives.archive_entries(read_table(spark, data_dir, "trip_archives"))
    )


def archive_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each readable CSV entry from all of its values."""
    return archives.infer_entry_schemas(read_table(spark, data_dir, "trip_archives"))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each plain CSV file from all of its values."""
    return csv_lines.infer_file_schemas(read_table(spark, data_dir, "trip_csv_lines"))


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines in plain CSV files that have invalid quoting or the wrong number of fields."""
    return csv_lines.find_malformed_lines(read_table(spark, data_dir, "trip_csv_lines"))
