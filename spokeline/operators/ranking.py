"""Top-k selection per group and filters for the most recent dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, dense_rank, row_number

# Lookback for "the last two weeks". Both ends are inclusive, so the range spans 15 dates.
RECENT_DAYS = 14

_RANK_FUNCTIONS = {"row_number": row_number, "rank": F.rank, "dense_rank": dense_rank}


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    ties: str = "row_number",
) -> DataFrame:
    """Return the rows ranked 1 to ``k`` in each group, with a ``rank`` column.

    With ``ties="rank"`` or ``"dense_rank"``, rows tied on ``order_by`` share a rank. Spark applies
    the group limit before the shuffle, so a large group doesn't overload a single task.
    """
    if ties not in _RANK_FUNCTIONS:
        raise ValueError(
            f"ties must be one of {', '.join(_RANK_FUNCTIONS)}, not {ties!r}"
        )
    rank = _RANK_FUNCTIONS[ties]().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("rank", rank).where(col("rank") <= k)


def last_start_date(trips: DataFrame) -> Column:
    """Return the latest ``start_date`` as a scalar subquery, without collecting it."""
    return trips.agg(F.max("start_date")).scalar()


def filter_recent_days(trips: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Keep rows from the latest ``start_date`` and the preceding ``days`` days."""
    return trips.where(col("start_date") >= date_sub(last_start_date(trips), days))
