"""Full load that consolidates all trip sources into one validated, deduplicated table."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bool_or,
    col,
    conv,
    count,
    count_if,
    getbit,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from spokeline.functions.csv_text import base_name
from spokeline.operators.harmonize import union_by_name, harmonize
from spokeline.operators.lookup import lookup, materialize
from spokeline.plans.csv_jobs import load_csv_trips
from spokeline.plans.deliveries import get_latest_deliveries
from spokeline.plans.trip_store import MESSAGE_ORDER
from spokeline.quality.duplicates import VERSION_ORDER
from spokeline.quality.validation import violated_rules
from spokeline.schema import L1, L2, TRIP_COLUMNS
from spokeline.sources.archives import (
    ENTRY_KEY,
    archive_entries,
    archive_trips,
    is_skewed,
    rejects,
)
from spokeline.sources.tables import read_table
from spokeline.storage import checkpoint, replace_table, spill

log = logging.getLogger(__name__)

_EXPORT_LAYOUTS = {"trips_l1": L1, "trips_l2": L2, "trips_spring": L2}
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def consolidate_tables(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Consolidate all raw tables in ``data_dir`` into ``trips`` and return the trusted trips.

    Only the latest delivery of each archived file is loaded. Unreadable input is recorded in the
    sibling tables ``skipped_entries`` and ``skipped_lines``. A rerun overwrites all three tables.
    """
    archives = read_table(spark, data_dir, "trip_archives")
    inventory = archive_entries(archives).select(
        *ENTRY_KEY,
        "modified_at",
        "accepted",
        "reason",
        "detail",
        "entry_bytes",
        "archive_bytes",
    )
    entries = checkpoint(inventory.withColumn("file_name", base_name("entry_name")))
    replace_table(rejects(entries).hint("rebalance"), f"{folder}/skipped_entries")
    latest = materialize(
        get_latest_deliveries(entries.where("accepted")).select(*ENTRY_KEY)
    )
    has_skew = is_skewed(archives, entries)

    lines = read_table(spark, data_dir, "trip_csv_lines")
    sources = {
        "trip_archives": archive_trips(archives, only=latest, deal_out=has_skew),
        "trip_csv_lines": load_csv_trips(lines, f"{folder}/skipped_lines"),
        "trip_feed": read_table(spark, data_dir, "trip_feed"),
    }
    for name, layout in _EXPORT_LAYOUTS.items():
        sources[name] = harmonize(read_table(spark, data_dir, name), layout)
    return consolidate(sources, f"{folder}/trips")


def consolidate(sources: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Deduplicate trips across ``sources`` by ride id, write them, and return the valid ones.

    Keeps the latest feed message for each ride, falling back to the version ``deduplicate`` would
    keep. Each output row has the ride's number of ``copies`` and the names of their ``sources``.
    Valid rows are written to ``verdict=trusted``. Invalid rows, including all trips without a ride
    id, are written to ``verdict=quarantine`` with their ``source`` and ``reasons``. Row counts are
    collected during the write and reconciled against the input count.

    The sources are read once. Full rows are shuffled only for potentially duplicated ids, and
    map-side aggregation first reduces them to one row per ride in each task.
    """
    candidates = union_by_name(
        _as_candidates(trips, name) for name, trips in sources.items()
    )
    # Both are observed in a write stage, where Spark counts each task once even if it is retried.
    input_metrics = Observation()
    output_metrics = Observation()
    observed = candidates.observe(input_metrics, count("*").alias("candidates"))
    indexed = spill(observed.withColumn("serial", monotonically_increasing_id()))
    unique_trips, possible_duplicates = _split_unique_trips(indexed)
    # Give each trip with a null id its own group so that these trips aren't merged.
    null_id_key = when(isnull("ride_id"), col("serial")).alias("apart")
    source_exprs = (
        when(bool_or(col("version.source") == name), name) for name in sorted(sources)
    )
    deduplicated = possible_duplicates.groupBy("ride_id", null_id_key).agg(
        F.max("version").alias("winner"),
        count("*").alias("copies"),
        array_compact(array(*source_exprs)).alias("sources"),
    )
    passthrough = unique_trips.select(
        "ride_id", "version", lit(1), array("version.source")
    )
    rides = deduplicated.drop("apart").union(passthrough)
    validated = rides.select("*", "winner.*").select(
        *TRIP_COLUMNS, "copies", "sources", "source", violated_rules().alias("reasons")
    )
    status = when(size("reasons") == 0, "trusted").otherwise("quarantine")
    is_trusted = col("verdict") == "trusted"
    classified = validated.withColumn("verdict", status).observe(
        output_metrics,
        count_if(is_trusted).alias("trusted"),
        count_if(~is_trusted).alias("quarantined"),
        zeroifnull(F.sum(col("copies") - 1)).alias("losing"),
    )
    with _concurrent_output_writers(indexed.sparkSession):
        stored = replace_table(classified, folder, split_by=["verdict"])

    counts = tuple(
        output_metrics.get[name] for name in ("trusted", "quarantined", "losing")
    )
    log.info(
        "%d trips are trusted, %d are quarantined and %d lost to another version",
        *counts,
    )
    if sum(counts) != (expected := input_metrics.get["candidates"]):
        raise RuntimeError(
            f"trusted, quarantined and losing trips {counts} aren't {expected}"
        )
    return stored.where(is_trusted).select(*TRIP_COLUMNS, "copies", "sources")


def _split_unique_trips(indexed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trips into those with a known unique id and the rest, without shuffling full rows.

    Counts the id hashes and broadcasts the result as a bitmap with one bit per ``serial``. Null
    ids and hash collisions go in the second DataFrame, as do all trips if the bitmap is too large
    to broadcast.
    """
    by_id_hash = indexed.where(isnotnull("ride_id")).groupBy(xxhash64("ride_id"))
    unique_ids = by_id_hash.agg(
        F.min("serial").alias("serial"), count("*").alias("trips")
    ).where("trips = 1")
    block = bitmap_bucket_number("serial").alias("block")
    bit = bitmap_bit_position("serial")
    # Every task holds a few bits of every block, so build the bitmaps only after the shuffle.
    blocks = (
        unique_ids.select(block, bit.alias("bit")).repartition("block").groupBy("block")
    )
    bitmaps = materialize(blocks.agg(bitmap_construct_agg("bit").alias("bitmap")))
    if not bitmaps.fits_broadcast:
        return indexed.limit(0), indexed
    byte = conv(F.hex(substring("bitmap", shiftright(bit, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    is_unique = getbit(byte, bit % 8).eqNullSafe(1)
    joined = lookup(indexed.select("*", block), bitmaps, ["block"], "left")
    return joined.where(is_unique), joined.where(~is_unique)


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, unless the setting is already configured.

    Keeping a file open per ``verdict`` partition saves tasks from sorting and spilling output.
    """
    was_unset = spark.conf.get(_OPEN_FILES_SETTING, None) is None
    if was_unset:
        spark.conf.set(_OPEN_FILES_SETTING, 4)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_OPEN_FILES_SETTING)


def _as_candidates(trips: DataFrame, source: str) -> DataFrame:
    """Select ``ride_id`` and a ``version`` struct that sorts by precedence, with nulls lowest."""
    order_cols = (
        col(name) if name in trips.columns else lit(None).cast(dtype).alias(name)
        for name, dtype in MESSAGE_ORDER.items()
    )
    version = struct(*order_cols, *VERSION_ORDER, lit(source).alias("source"))
    return trips.select("ride_id", version.alias("version"))
