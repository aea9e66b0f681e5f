"""Increase parallelism for input that is small on disk but expensive to process."""

from __future__ import annotations

from pyspark.sql import DataFrame


def tasks_per_core(df: DataFrame) -> float:
    """Return the number of input partitions per core."""
    return df.rdd.getNumPartitions() / df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rebalance ``df`` by ``keys`` if it has fewer partitions than there are cores.

    This limits the shuffle to one input split per core. Larger inputs are returned unchanged.
    """
    return df.hint("rebalance", *keys) if tasks_per_core(df) < 1 else df
