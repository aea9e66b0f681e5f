"""Scalable, skew-tolerant joins against lookup tables with few rows per key."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from spokeline.storage import checkpoint, checkpoint_with_totals

BROADCAST_LIMIT_SETTING = "spark.spokeline.lookup.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.spokeline.lookup.rowsPerTask"
_DEFAULT_BROADCAST_BYTES = 128 << 20
_DEFAULT_ROWS_PER_TASK = 2_000_000
# Fixed overhead per value in a broadcast table: its slot, padding and a share of the index.
_BYTES_PER_VALUE = 24
# Expected number of samples during skew detection for a key with enough rows to fill one task.
_SAMPLES_PER_TASK = 200


@dataclass(frozen=True)
class Measured:
    """A checkpointed table with an upper bound on its in-memory size and any requested totals."""

    rows: DataFrame
    size_in_bytes: int
    totals: Row

    @property
    def fits_broadcast(self) -> bool:
        conf = self.rows.sparkSession.conf
        limit = conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_BYTES))
        return self.size_in_bytes <= int(limit)

    def where(self, condition: Column | str) -> Measured:
        return replace(self, rows=self.rows.where(condition))

    def select(self, *columns: str, **aliases: str) -> Measured:
        """Select columns, renaming those passed as ``alias="column"``."""
        aliased = (col(name).alias(alias) for alias, name in aliases.items())
        return replace(self, rows=self.rows.select(*columns, *aliased))


def materialize(df: DataFrame, **totals: Column) -> Measured:
    """Checkpoint a table for reuse in lookups, computing its size and totals in the same pass."""
    checkpointed, metrics = checkpoint_with_totals(
        df, size_in_bytes=F.sum(_estimate_row_bytes(df)), **totals
    )
    return Measured(checkpointed, metrics.size_in_bytes or 0, metrics)


def lookup(
    df: DataFrame, table: DataFrame | Measured, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``table`` with a null-safe inner, left, semi or anti join.

    The table is materialized first to estimate its size. A small table is broadcast to avoid
    shuffling ``df``. Otherwise both sides are shuffled, and each hot key is salted across as many
    tasks as its row count requires.
    """
    if isinstance(table, DataFrame):
        table = materialize(table)
    if table.fits_broadcast:
        return _join_null_safe(df, broadcast(table.rows), on, how)
    return salted_join(df, table.rows, on, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hint: str = "",
) -> DataFrame:
    """Run the shuffle join variant of ``lookup``, for tables known to grow with ``df``.

    ``df`` is scanned twice: once to sample its join keys and once for the join. ``hint`` is an
    optional join strategy hint for ``table``.
    """
    key_hash = xxhash64(*on).alias("_key_hash")
    hot_keys = _estimate_hot_key_salts(df.select(key_hash))

    def add_salt_count(frame: DataFrame) -> DataFrame:
        joined = frame.select("*", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        return joined.fillna({"_salts": 1}).drop("_key_hash")

    # Salting by input partition also distributes exact duplicates, which a row hash would not.
    salt = pmod(spark_partition_id(), "_salts")
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    salted = add_salt_count(df).withColumn("_salt", salt).drop("_salts")
    replicated = add_salt_count(table).withColumn("_salt", all_salts).drop("_salts")
    replicated = replicated.hint(hint) if hint else replicated
    return _join_null_safe(salted, replicated, [*on, "_salt"], how).drop("_salt")


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is hot and must be split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def _estimate_row_bytes(df: DataFrame) -> Column:
    size = lit(_BYTES_PER_VALUE * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += zeroifnull(octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            size += zeroifnull(octet_length(to_json(field.name)))
    return size


def _join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    aliases = {name: f"_right_{name}" for name in on}
    conditions = (col(name).eqNullSafe(col(alias)) for name, alias in aliases.items())
    joined = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


def _estimate_hot_key_salts(key_hashes: DataFrame) -> DataFrame:
    """Estimate the number of salts for each hot key from a sample.

    The salt count doesn't affect the join result, so sampling is safe and avoids shuffling all
    keys. There is at most about one hot key per full task, and keys are stored as 8-byte hashes,
    so a trillion input rows produce only a few megabytes.
    """
    rows_per_task = get_rows_per_task(key_hashes.sparkSession)
    fraction = min(_SAMPLES_PER_TASK / rows_per_task, 1.0)
    num_salts = ceil(count("*") / (fraction * rows_per_task)).alias("_salts")
    estimates = key_hashes.sample(fraction, seed=0).groupBy("_key_hash").agg(num_salts)
    return checkpoint(estimates.where(col("_salts") > 1))
