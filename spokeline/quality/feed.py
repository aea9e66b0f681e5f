"""Latency and redelivery metrics for the trip feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col

from spokeline.functions.dates import MINUTE, seconds_between, utc_date
from spokeline.operators.quantiles import lower_median, order_statistics
from spokeline.storage import spill


def compute_daily_delays(feed: DataFrame) -> DataFrame:
    """Compute message counts, redeliveries and delays in seconds from trip end, per ``sent_date``.

    The delays show how long late-arriving data keeps changing a day's metrics. Redelivered messages
    are counted once, and messages without an end time have a null delay.
    """
    sent_date = utc_date("sent_at").alias("sent_date")
    delay = seconds_between("ended_at", "sent_at").alias("delay")
    messages = spill(
        feed.groupBy("message_id", sent_date, delay).count().drop("message_id")
    )
    daily_counts = messages.groupBy("sent_date").agg(
        F.count("*").alias("messages"), F.sum(col("count") - 1).alias("redeliveries")
    )
    rank_functions = {
        "median_delay": lower_median,
        "p99_delay": lambda count: ceil(99 * count / 100),
        "max_delay": lambda count: count,
    }
    delay_stats = order_statistics(
        messages, ["sent_date"], "delay", rank_functions, resolution=MINUTE
    )
    return daily_counts.join(delay_stats.drop("value_count"), "sent_date", "left")
