"""A persistent trip table that supports upserts of new and corrected trips from the feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct

from spokeline.operators.lookup import lookup
from spokeline.operators.ranking import top_k_per_group
from spokeline.schema import TRIP_COLUMNS, TRIP_TYPES, to_ddl
from spokeline.sources.upsert_table import UpsertTable

# Sort keys that determine a ride's latest message, in order of precedence.
MESSAGE_ORDER = {"sent_at": "timestamp", "message_id": "bigint"}


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each ride, dropping messages with a null ``ride_id``."""
    keyed_messages = feed.where(col("ride_id").isNotNull())
    latest_first = [desc(name) for name in MESSAGE_ORDER]
    return top_k_per_group(keyed_messages, ["ride_id"], latest_first, k=1).drop("rank")


class TripStore:
    """A trip table that tracks the ``sent_at`` and ``message_id`` of each row's message, if any.

    A message only replaces older rows, so merges are idempotent and independent of batching
    and arrival order.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Sequence[str] = TRIP_COLUMNS
    ):
        self._types = {name: TRIP_TYPES[name] for name in columns} | MESSAGE_ORDER
        self.table = UpsertTable(spark, path, to_ddl(self._types), key=["ride_id"])

    def create(self, trips: DataFrame) -> None:
        """Create the table from ``trips`` if it doesn't exist. Duplicates are preserved."""
        null_metadata = {
            name: lit(None).cast(dtype) for name, dtype in MESSAGE_ORDER.items()
        }
        if self.table.version() < 0:
            self.table.replace(trips.withColumns(null_metadata).select(*self._types))

    def merge(self, feed: DataFrame) -> None:
        """Upsert each ride's latest message, replacing all existing rows for that ride."""
        updates = get_latest_messages(feed.select(*self._types))
        if self.table.version() >= 0:
            updates = self._not_outdated(
                updates, rides=feed.select("ride_id").distinct()
            )
        self.table.upsert(updates)

    def _not_outdated(self, messages: DataFrame, rides: DataFrame) -> DataFrame:
        """Drop stale messages. The table is filtered to ``rides`` on scan to avoid shuffling it."""
        sort_key = struct(*MESSAGE_ORDER)
        merged_df = self.table.read().where(col("message_id").isNotNull())
        existing_versions = lookup(merged_df, rides, ["ride_id"], "semi").select(
            col("ride_id").alias("rival_ride"), sort_key.alias("rival_order")
        )
        is_stale = (col("ride_id") == col("rival_ride")) & (
            sort_key <= col("rival_order")
        )
        return messages.join(existing_versions, is_stale, "anti")
