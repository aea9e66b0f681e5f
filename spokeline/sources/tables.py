"""Readers for a data folder's raw Parquet tables. ``NAME.parquet`` may be a file or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokeline.operators.harmonize import union_by_name, harmonize
from spokeline.operators.prepare import prepare
from spokeline.schema import L1, L2, TRIP_SCHEMA, Layout
from spokeline.storage import escape_glob

_L2_EXPORT_SCHEMA = (
    "ride_id string, rideable_type string, started_at string, ended_at string, "
    "start_station_name string, start_station_id string, end_station_name string, "
    "end_station_id string, start_lat double, start_lng double, end_lat double, "
    "end_lng double, member_casual string"
)
SCHEMAS = {
    "trips_l1": (
        "trip_id bigint, start_time string, end_time string, bikeid bigint, tripduration string, "
        "from_station_id bigint, from_station_name string, to_station_id bigint, "
        "to_station_name string, usertype string, gender string, birthyear int"
    ),
    "trips_l2": _L2_EXPORT_SCHEMA,
    "trips_spring": _L2_EXPORT_SCHEMA,
    "trip_feed": f"message_id bigint, sent_at timestamp, {TRIP_SCHEMA}",
    "trip_archives": "archive_path string, modified_at timestamp, content binary",
    "trip_csv_lines": "file_name string, line_no bigint, line_text string",
}
TABLE_LAYOUTS = (L1, L2)

# Per-core input limit for a micro-batch, so a backlog is processed in bounded batches.
_BATCH_BYTES_PER_CORE = 512 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **batch_limit(spark, files_per_batch)
    )
    # The streaming file source accepts a single file only if its path is a glob pattern.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}}}.parquet")


def batch_limit(spark: SparkSession, files_per_batch: int | None) -> dict[str, int]:
    """Return the option that limits micro-batch size: by file count if given, else by bytes."""
    if files_per_batch:
        return {"maxFilesPerTrigger": files_per_batch}
    return {
        "maxBytesPerTrigger": _BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }


def read_trips(spark: SparkSession, data_dir: str, *layouts: Layout) -> DataFrame:
    """Read canonical trips for the given layouts (default: both), with a ``layout`` column."""
    return union_by_name(
        harmonize(
            read_table(spark, data_dir, f"trips_{layout.name}"),
            layout,
            keep=[lit(layout.name).alias("layout")],
        )
        for layout in layouts or TABLE_LAYOUTS
    )


def read_prepared_trips(
    spark: SparkSession, data_dir: str, *layouts: Layout
) -> DataFrame:
    """Read canonical trips enriched with calendar columns and rider age."""
    return prepare(read_trips(spark, data_dir, *layouts).drop("layout"))


def stream_prepared_trips(
    spark: SparkSession,
    data_dir: str,
    *layouts: Layout,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream prepared trips from the tables for the given layouts (default: both)."""
    streams = (
        harmonize(
            stream_table(spark, data_dir, f"trips_{layout.name}", files_per_batch),
            layout,
        )
        for layout in layouts or TABLE_LAYOUTS
    )
    return prepare(union_by_name(streams))
