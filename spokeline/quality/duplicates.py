"""Deduplicate trips and detect files that were exported more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from spokeline.functions.hashing import fingerprint
from spokeline.operators.lookup import lookup, materialize, get_rows_per_task
from spokeline.schema import TRIP_COLUMNS
from spokeline.sources.archives import ENTRY_KEY
from spokeline.storage import checkpoint

# Deduplication keeps the version of a ride that sorts highest on these columns.
VERSION_ORDER = (
    "ended_at",
    *(name for name in TRIP_COLUMNS if name not in ("ride_id", "ended_at")),
)
_RIDE_KEY = ("layout", "ride_id")


def deduplicate(trips: DataFrame) -> DataFrame:
    """Return one row per layout and ride ID, with counts of ``copies`` and distinct ``versions``.

    Keeps the version with the latest end time and breaks ties on the remaining columns, so the
    result doesn't depend on input order. Trips with a null ride ID can't be matched and are dropped.

    Keys are counted first. If the duplicate keys fit in a broadcast, only their rows are
    shuffled. Otherwise every row is shuffled once, and rows with a hot key twice.
    """
    rides = trips.where(col("ride_id").isNotNull()).select("layout", *TRIP_COLUMNS)
    duplicate_keys = materialize(
        rides.groupBy(*_RIDE_KEY).count().where(col("count") > 1)
    )
    if duplicate_keys.fits_broadcast:
        one = lit(1).cast("bigint")
        isolated_keys = duplicate_keys
        remaining_df = lookup(rides, isolated_keys, _RIDE_KEY, "anti").withColumns(
            {"copies": one, "versions": one}
        )
    else:
        isolated_keys = materialize(
            duplicate_keys.rows.where(
                col("count") > get_rows_per_task(trips.sparkSession)
            )
        )
        remaining_df = _choose_versions(
            lookup(rides, isolated_keys, _RIDE_KEY, "anti").repartition(*_RIDE_KEY)
        )
    return remaining_df.unionByName(
        _choose_versions(lookup(rides, isolated_keys, _RIDE_KEY, "semi"))
    )


def find_duplicate_entries(archived_trips: DataFrame) -> DataFrame:
    """Find CSV entries with the same trips as another entry, which the reports would double-count.

    The comparison ignores file names, row order, column order and quoting. The entry that sorts
    first by archive and name is treated as the original.
    """
    hashes = fingerprint(TRIP_COLUMNS)
    checksums = (
        F.sum(expr.cast("decimal(38)")).alias(name) for name, expr in hashes.items()
    )
    entries = checkpoint(
        archived_trips.groupBy(*ENTRY_KEY).agg(count("*").alias("trips"), *checksums)
    )
    content_key = ["trips", *hashes]
    entry_id = struct(*ENTRY_KEY)
    originals = entries.groupBy(*content_key).agg(F.min(entry_id).alias("original"))
    duplicates = lookup(entries, originals, content_key).where(
        entry_id != col("original")
    )
    original_columns = (
        col("original")[name].alias(f"original_{name}") for name in ENTRY_KEY
    )
    return duplicates.select(
        *ENTRY_KEY, *original_columns, col("trips").alias("trip_count")
    )


def _choose_versions(rides: DataFrame) -> DataFrame:
    """Select one version per ride. Both aggregations combine map-side if a shuffle is needed."""
    versions = rides.groupBy(*rides.columns).count()
    deduplicated_df = versions.groupBy("ride_id", "layout").agg(
        F.max(struct(*VERSION_ORDER)).alias("kept"),
        F.sum("count").alias("copies"),
        count("*").alias("versions"),
    )
    return deduplicated_df.select("*", "kept.*").select(
        *rides.columns, "copies", "versions"
    )
