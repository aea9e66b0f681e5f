"""Convert a stream of trip versions into inserts and retractions for incremental sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    create_map,
    current_timestamp,
    explode,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from spokeline.operators.chunks import drop_nearby_duplicates

_ORDER_COLUMNS = ["sent_micros", "message_id"]


def build_changelog(feed: DataFrame) -> DataFrame:
    """Emit ``started_at`` and ``tripduration`` of each ride's new latest version, with ``sign`` 1.

    The superseded version, if any, is retracted with sign -1. Stale messages, duplicates and
    messages with a null ``ride_id`` emit nothing. The query must run in ``update`` output mode.

    State is managed by a built-in aggregation. It stores a few numbers each time a ride appears,
    with consecutive messages for the same ride collapsed into one entry.
    """
    messages = feed.where(isnotnull("ride_id")).select(
        unix_micros("sent_at").alias("sent_micros"),
        "message_id",
        unix_micros("started_at").alias("start_micros"),
        "tripduration",
        "ride_id",
    )
    # In a stream this is the micro-batch timestamp, which separates new versions from prior state.
    batch_timestamp = current_timestamp()
    version = struct(*_ORDER_COLUMNS, "start_micros", "tripduration")
    arrival = struct(version.alias("version"), batch_timestamp.alias("batch"))
    deduplicated = drop_nearby_duplicates(
        messages, ["ride_id"], greatest=_ORDER_COLUMNS
    )
    by_ride = deduplicated.withColumn("arrival", arrival).groupBy("ride_id")
    prior_arrivals = F.filter("arrivals", lambda x: x["batch"] != batch_timestamp)
    versions = by_ride.agg(collect_list("arrival").alias("arrivals")).select(
        array_max("arrivals.version").alias("latest"),
        array_max(prior_arrivals["version"]).alias("counted"),
    )
    versions_by_sign = create_map(lit(1), "latest", lit(-1), "counted")
    changes = versions.where("NOT latest <=> counted").select(explode(versions_by_sign))
    return changes.where(isnotnull("value")).select(
        timestamp_micros("value.start_micros").alias("started_at"),
        "value.tripduration",
        col("key").cast("bigint").alias("sign"),
    )
