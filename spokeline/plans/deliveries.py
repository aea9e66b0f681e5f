"""A trip table in which a redelivered file replaces its previous delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit

from spokeline.functions.csv_text import base_name
from spokeline.operators.lookup import lookup, materialize
from spokeline.operators.ranking import top_k_per_group
from spokeline.schema import TRIP_COLUMNS, TRIP_SCHEMA
from spokeline.sources.archives import (
    ENTRY_KEY,
    archive_entries,
    archive_trips,
    is_skewed,
)
from spokeline.sources.upsert_table import UpsertTable
from spokeline.storage import checkpoint_with_totals

# Unique key of a delivery, and the sort order used to find a file's latest delivery.
_DELIVERY_ORDER = ("modified_at", *ENTRY_KEY)


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each ``file_name``."""
    return top_k_per_group(
        deliveries, ["file_name"], [desc(name) for name in _DELIVERY_ORDER], k=1
    )


class DeliveredTrips:
    """Trips from each file's latest accepted delivery, keyed by the archive entry's base name.

    A ledger of all deliveries determines what each load replaces, so loads are idempotent and can
    run in any order. It is safe to reload an archive or retry an interrupted load.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._ledger = UpsertTable(
            spark,
            f"{folder}/ledger",
            "file_name string, modified_at timestamp, archive_path string, entry_name string",
            key=_DELIVERY_ORDER,
        )
        self._trips = UpsertTable(
            spark,
            f"{folder}/trips",
            f"file_name string, record_no bigint, archive_path string, {TRIP_SCHEMA}",
            key=["file_name"],
        )

    def load(self, archives: DataFrame) -> None:
        """Load archives incrementally, parsing and writing only new files and newer deliveries."""
        existing = self._ledger.read()
        incoming = archive_entries(archives).where("accepted").select(*_DELIVERY_ORDER)
        new_entries, totals = checkpoint_with_totals(
            incoming.join(existing, list(_DELIVERY_ORDER), "anti"), entries=count("*")
        )
        if not totals.entries:
            return

        new_entries = new_entries.select(
            base_name("entry_name").alias("file_name"), *_DELIVERY_ORDER
        )
        candidates = new_entries.withColumn("is_new", lit(True)).unionByName(
            existing, allowMissingColumns=True
        )
        files_to_load = materialize(
            get_latest_deliveries(candidates)
            .where("is_new")
            .select("file_name", *ENTRY_KEY)
        )
        trips = archive_trips(
            archives, only=files_to_load, deal_out=is_skewed(archives)
        )
        trips = trips.withColumn("file_name", base_name("entry_name"))
        # Add a placeholder row per file so that an empty file still replaces its previous trips.
        changes = trips.unionByName(files_to_load.rows, allowMissingColumns=True)
        self._trips.upsert(changes.drop("entry_name"))
        # Update the ledger last so that an interrupted load isn't recorded as complete.
        self._ledger.upsert(new_entries)

    def read(self) -> DataFrame:
        """Return the current trips with their lineage columns and their file's delivery count."""
        delivery_counts = (
            self._ledger.read().groupBy("file_name").agg(count("*").alias("deliveries"))
        )
        trips = self._trips.read().where(col("record_no").isNotNull())
        return lookup(trips, delivery_counts, ["file_name"]).select(
            "file_name", "record_no", "archive_path", "deliveries", *TRIP_COLUMNS
        )
