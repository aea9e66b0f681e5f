"""Builders for small tables, CSV text and ZIP archives. All test trips are synthetic."""

from __future__ import annotations

import csv
import io
import warnings
import zipfile
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spokeline.operators.prepare import prepare
from spokeline.schema import TRIP_SCHEMA
from spokeline.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    columns = (column.split() for column in schema.split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema((n, _ARROW_TYPES[t]) for n, t in columns)
    )


def make_raw_df(spark: SparkSession, rows: Iterable[dict], table: str) -> DataFrame:
    """Build a DataFrame with the given raw table's schema. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS[table]))


def trips(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the canonical trip schema. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(rows, TRIP_SCHEMA))


def make_prepared_trips_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return prepare(trips(spark, rows))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each given table. Other tables are created empty if missing."""
    for name, schema in SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(make_arrow_table(tables.get(name, []), schema), part_file)
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_l1_trip(**overrides) -> dict:
    return {
        "trip_id": 1,
        "start_time": "2019-10-01 08:00:00",
        "end_time": "2019-10-01 08:10:00",
        "bikeid": 7,
        "tripduration": "600.0",
        "from_station_id": 10,
        "from_station_name": "Mill Quay",
        "to_station_id": 20,
        "to_station_name": "Elm Row",
        "usertype": "Subscriber",
        "gender": "Female",
        "birthyear": 1990,
    } | overrides


def make_l2_trip(**overrides) -> dict:
    return {
        "ride_id": "0A",
        "rideable_type": "docked_bike",
        "started_at": "2020-01-05 08:00:00",
        "ended_at": "2020-01-05 08:05:00",
        "start_station_name": "Mill Quay",
        "start_station_id": "10",
        "end_station_name": "Elm Row",
        "end_station_id": "20",
        "start_lat": 35.9,
        "start_lng": -101.0,
        "end_lat": 35.91,
        "end_lng": -101.0,
        "member_casual": "member",
    } | overrides


def make_csv_text(
    rows: Sequence[dict], columns: Sequence[str] | None = None, **dialect
) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, list(columns or rows[0]), extrasaction="ignore", **dialect
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def make_zip_bytes(
    *entries: tuple[str, str | bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as zip_file, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, data in entries:
            zip_file.writestr(name, data)
    return buffer.getvalue()


def archive(path: str, *entries: tuple[str, str | bytes], day: int = 1) -> dict:
    modified_at = datetime(2020, 6, day, tzinfo=UTC)
    return {
        "archive_path": path,
        "modified_at": modified_at,
        "content": make_zip_bytes(*entries),
    }


def write_archives(folder: Path, archives: Iterable[dict]) -> str:
    """Write archives into a folder, each under its base name."""
    folder.mkdir(parents=True, exist_ok=True)
    for row in archives:
        (folder / row["archive_path"].rpartition("/")[2]).write_bytes(row["content"])
    return str(folder)
