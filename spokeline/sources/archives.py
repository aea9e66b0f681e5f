"""ZIP archives of CSV files as a Spark source.

Archives are a DataFrame of ``archive_path``, ``modified_at`` and ``content``, whether they come
from a table or a folder. Executors unpack them in memory without writing the extracted files.

Records are normally parsed by the task that unpacks them, with no shuffle. An archive large enough
to cause a straggler is unpacked per entry, and its records are rebalanced across cores for parsing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    greatest,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeline.functions.csv_text import (
    field_value,
    field_values,
    header_names,
    split_fields,
)
from spokeline.operators.inference import infer_column_types
from spokeline.operators.layouts import (
    check_layouts,
    declared_schema,
    parse_trip_records,
)
from spokeline.operators.lookup import Measured, lookup
from spokeline.sources import unzip
from spokeline.storage import spilled

ENTRY_KEY = ("archive_path", "entry_name")
# Inventory columns persisted in the load log.
LOG_COLUMNS = (
    *ENTRY_KEY,
    "accepted",
    "reason",
    "detail",
    "layout",
    "row_count",
    "column_count",
    "schema",
)
MISSING_COLUMNS = "missing_columns"

_ENTRY_LOCATION_SCHEMA = (
    "archive_path string, modified_at timestamp, location string, entry_name string"
)
_BLOCK_SCHEMA = (
    "archive_path string, modified_at timestamp, archive_bytes bigint, entry_name string, "
    "entry_bytes bigint, problem string, detail string, header string, row_count bigint, "
    "first_record_no bigint, records array<string>"
)


def archive_entries(archives: DataFrame, preview: int = 0) -> DataFrame:
    """Build the inventory: one row per CSV entry with its size, header, layout check and preview.

    ``reason`` is the rejection reason, or null if the entry is accepted. An archive that is corrupt
    or has no CSV entries produces one row with a null ``entry_name``.
    """
    entries = _validate_blocks(_unpack(archives, preview))
    return entries.withColumn("first_rows", _preview_rows()).drop(
        "first_record_no", "records"
    )


def load_log(entries: DataFrame) -> DataFrame:
    """Return each inventory entry's row count, column count, schema and any rejection reason."""
    return entries.where("entry_name IS NOT NULL OR reason IS NOT NULL").select(
        *LOG_COLUMNS
    )


def rejects(entries: DataFrame) -> DataFrame:
    """Return the rejected archives and entries in an inventory."""
    return entries.where(col("reason").isNotNull()).select(
        *ENTRY_KEY, "reason", "detail"
    )


def is_skewed(archives: DataFrame, entries: DataFrame | None = None) -> bool:
    """Check whether any archive exceeds the average bytes per core, without decompressing.

    Return False if archives are flagged ``is_large``, since those are always rebalanced. If the
    stored inventory is passed as ``entries``, sizes come from it and the archives are not read.
    """
    if "is_large" in archives.columns:
        return False
    if entries is None:
        entries = _map_in_arrow(
            _filter_zip_files(archives),
            unzip.list_entries,
            "entry_bytes long, archive_bytes long",
        )
    bytes_per_core = F.sum(
        col("entry_bytes") / archives.sparkSession.sparkContext.defaultParallelism
    )
    has_skew = F.max("archive_bytes") > greatest(
        bytes_per_core, lit(4 * unzip.BLOCK_CHARS)
    )
    return bool(entries.agg(has_skew).first()[0])


def archive_records(archives: DataFrame) -> DataFrame:
    """Return the data records of all readable entries, with one string per header column."""
    fields = field_values(col("record"), col("width"))
    records = _explode_records(
        _unpack(archives).withColumn("width", size("column_names"))
    )
    return records.select(*ENTRY_KEY, "record_no", fields.alias("fields"))


def archive_trips(
    archives: DataFrame, only: Measured | None = None, deal_out: bool = False
) -> DataFrame:
    """Parse all accepted entries into canonical trips, with the lineage columns first.

    ``only`` restricts parsing to the entries it lists, and unpacking to their archives.
    Set ``deal_out`` to rebalance records across partitions when ``is_skewed`` is true.
    """
    if only is None:
        blocks = _unpack(archives)
    else:
        blocks = _unpack(lookup(archives, only, ["archive_path"], "semi"))
        blocks = lookup(blocks, only, ENTRY_KEY, "semi")
    validated = check_layouts(
        _rebalance_blocks(blocks) if deal_out else blocks, "entry_name"
    )
    records = _explode_records(validated.withColumn("records", _accepted_records()))
    return parse_trip_records(records, keep=[*ENTRY_KEY, "record_no"])


def trips_and_inventory(archives: DataFrame, deal_out: bool = False) -> DataFrame:
    """Compute trips and inventory rows in a single pass.

    Rows with a non-null ``log_line`` are inventory rows; the rest are trips with lineage columns.
    """
    blocks = _unpack(archives)
    validated = _validate_blocks(_rebalance_blocks(blocks) if deal_out else blocks)
    records = _explode_records(
        validated.withColumn("records", _with_entry_sentinel(_accepted_records()))
    )
    log_line = when(col("record").isNull(), struct(*LOG_COLUMNS))
    return parse_trip_records(
        records.withColumn("log_line", log_line), [*ENTRY_KEY, "record_no", "log_line"]
    )


@contextmanager
def stored_trips_and_inventory(
    archives: DataFrame, deal_out: bool = False
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield trips and inventory as separate DataFrames, valid until the context exits.

    The combined result is materialized, so both share a single decompression pass.
    """
    is_trip = isnull("log_line")
    with spilled(trips_and_inventory(archives, deal_out)) as df:
        yield df.where(is_trip).drop("log_line"), df.where(~is_trip).select(
            "log_line.*"
        )


def infer_entry_schemas(archives: DataFrame) -> DataFrame:
    """Infer each readable entry's column types from all of its records in a single pass."""
    blocks = (
        _rebalance_blocks(_unpack(archives))
        if is_skewed(archives)
        else _unpack(archives)
    )
    records = _explode_records(
        blocks.withColumn("records", _with_entry_sentinel(col("records")))
    )
    is_header = isnull("record")
    raw_values = when(is_header, col("column_names")).otherwise(
        split_fields(col("record"))
    )
    fields = records.select(
        *ENTRY_KEY,
        is_header.alias("is_header"),
        posexplode(raw_values).alias("index", "value"),
    )
    return infer_column_types(
        fields.withColumn("value", field_value(col("value"))), ENTRY_KEY
    )


def _unpack(archives: DataFrame, preview: int | None = None) -> DataFrame:
    """Unpack each entry into blocks of consecutive records, with the entry's ``column_names``."""
    unpack = partial(
        _map_in_arrow, function=unzip.unpack, schema=_BLOCK_SCHEMA, preview=preview
    )
    archives = _filter_zip_files(archives)
    if "is_large" in archives.columns:
        is_large = col("is_large")
        large_archive_blocks = unpack(_repartition_by_entry(archives.where(is_large)))
        small_archive_blocks = unpack(archives.where(is_large.isNull() | ~is_large))
        blocks = small_archive_blocks.unionByName(
            _rebalance_blocks(large_archive_blocks)
        )
    else:
        blocks = unpack(archives)
    return blocks.withColumn("column_names", _column_names()).drop("header")


def _filter_zip_files(archives: DataFrame) -> DataFrame:
    return archives.where(col("archive_path").endswith(".zip"))


def _repartition_by_entry(archives: DataFrame) -> DataFrame:
    """Repartition range-read archives by entry, so their entries are unpacked in parallel."""
    if "location" not in archives.columns:
        return archives
    entries = _map_in_arrow(
        archives.where("location IS NOT NULL"),
        unzip.list_entries,
        _ENTRY_LOCATION_SCHEMA,
    )
    # An explicit partition count stops AQE from coalescing these tiny rows into one partition.
    # Range partitioning avoids hash collisions when there are only a few entries.
    repartitioned = entries.repartitionByRange(
        archives.sparkSession.sparkContext.defaultParallelism, *ENTRY_KEY
    )
    return archives.where("location IS NULL").unionByName(
        repartitioned, allowMissingColumns=True
    )


def _with_entry_sentinel(records: Column) -> Column:
    """Append a null sentinel to each entry's first block, to become the entry's metadata row."""
    with_sentinel = concat(coalesce(records, array()), array(lit(None)))
    return when(coalesce("first_record_no", lit(1)) == 1, with_sentinel).otherwise(
        records
    )


def _map_in_arrow(
    rows: DataFrame, function: Callable, schema: str, **options
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(partial(function, schema=arrow_schema, **options), schema)


def _rebalance_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.hint("rebalance", *ENTRY_KEY, "first_record_no")


def _validate_blocks(blocks: DataFrame) -> DataFrame:
    return (
        check_layouts(blocks, "entry_name")
        .withColumns(_validation_columns())
        .drop("problem")
    )


def _explode_records(blocks: DataFrame) -> DataFrame:
    # With a non-outer explode, Spark infers a filter that re-evaluates the whole header validation.
    exploded = blocks.select("*", posexplode_outer("records").alias("index", "record"))
    records = exploded.where(col("index").isNotNull()).drop("records")
    return records.withColumn("record_no", col("first_record_no") + col("index"))


def _accepted_records() -> Column:
    return when(col("accepted"), col("records"))


@cache
def _validation_columns() -> dict[str, Column]:
    """Build the load status columns from the header validation and any unpacking error."""
    is_readable = col("entry_name").isNotNull() & col("problem").isNull()
    has_missing_columns = is_readable & ~col("accepted")
    missing_detail = concat(lit("no column "), array_join("missing_columns", ", "))
    return {
        "readable": is_readable,
        "accepted": is_readable & col("accepted"),
        "reason": when(has_missing_columns, MISSING_COLUMNS).otherwise(col("problem")),
        "detail": when(has_missing_columns, missing_detail).otherwise(col("detail")),
        "column_count": size("column_names"),
        "schema": declared_schema(),
    }


@cache
def _column_names() -> Column:
    return header_names(col("header"))


@cache
def _preview_rows() -> Column:
    return transform(
        "records", lambda record: field_values(record, col("column_count"))
    )
