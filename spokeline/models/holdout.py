"""Time-based train/test splits for evaluating models on unseen dates."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, date_sub, lit, unix_date

from spokeline.operators.ranking import RECENT_DAYS
from spokeline.schema import L2


class HoldoutSplit(NamedTuple):
    earlier: DataFrame
    held_out: DataFrame
    first_date: Column
    last_date: Column


def split_by_date(trips: DataFrame, days: int = RECENT_DAYS) -> HoldoutSplit:
    """Hold out the prepared trips from the latest start date and the preceding ``days`` days.

    The date is collected once rather than left as a subquery, since training runs several jobs.
    Trips with a null start date are excluded from both sets.
    """
    last_epoch_day = trips.agg(F.max(unix_date("start_date"))).first()[0]
    last_date = date_from_unix_date(lit(last_epoch_day))
    first_date = date_sub(last_date, days)
    is_recent = col("start_date") >= first_date
    return HoldoutSplit(
        trips.where(~is_recent), trips.where(is_recent), first_date, last_date
    )


def split_trips_with_coordinates(trips: DataFrame) -> HoldoutSplit:
    """Split the trips in the newer ``layout``, the only one that includes coordinates."""
    return split_by_date(trips.where(col("layout") == L2.name))
