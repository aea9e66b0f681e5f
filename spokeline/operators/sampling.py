"""Deterministic stratified sampling with an exact sample size per stratum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
    zeroifnull,
)

from spokeline.functions.hashing import FINGERPRINT_COLUMNS, fingerprint
from spokeline.operators.lookup import lookup, materialize
from spokeline.operators.quantiles import order_statistics
from spokeline.storage import spill

# Initial histogram bucket width for the 64-bit sampling hashes.
_HASH_BUCKET_WIDTH = 2.0**56


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[str],
    one_in: int = 10,
    seed: int = 0,
    copies_per_task: int = 1_000_000,
) -> DataFrame:
    """Sample exactly ceil(n / ``one_in``) of each stratum's n rows, with ``weight`` summing to n.

    Each row, including each duplicate, is hashed on its content, copy number and the seed, so the
    sample doesn't depend on row order, partitioning or task retries. The lowest hashes are
    selected. Selection runs on fingerprints; a second scan then fetches the full rows.
    """

    def get_sample_size(count: Column) -> Column:
        return ceil(count / one_in)

    def hash_row(copy_number: Column) -> Column:
        return xxhash64(*FINGERPRINT_COLUMNS, copy_number.cast("bigint"), lit(seed))

    fingerprinted = rows.withColumns(fingerprint(rows.columns))
    counts = spill(
        fingerprinted.groupBy(*strata, *FINGERPRINT_COLUMNS).agg(
            F.count("*").alias("_copies")
        )
    )
    hashed = _explode_duplicates(counts, copies_per_task).withColumn(
        "_ticket", hash_row(col("_copy"))
    )
    stratum_size = col("value_count")
    hash_cutoff = col("_last_ticket")
    cutoffs = order_statistics(
        hashed, strata, "_ticket", {"_last_ticket": get_sample_size}, _HASH_BUCKET_WIDTH
    ).select(
        *strata,
        hash_cutoff,
        (stratum_size / get_sample_size(stratum_size)).alias("weight"),
    )
    cutoffs = materialize(cutoffs)

    # The first copy's hash can be computed from the row itself. Only duplicates need a lookup.
    duplicates = lookup(
        hashed.where((col("_copies") > 1) & (col("_copy") > 1)), cutoffs, strata
    )
    sampled_duplicates = (
        duplicates.where(col("_ticket") <= hash_cutoff)
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(F.count("*").alias("_further_wins"))
    )
    joined = lookup(
        lookup(fingerprinted, cutoffs, strata),
        sampled_duplicates,
        FINGERPRINT_COLUMNS,
        "left",
    )
    num_sampled = (hash_row(lit(1)) <= hash_cutoff).cast("int") + zeroifnull(
        "_further_wins"
    )
    selected = joined.where(num_sampled > 0).select(
        *fingerprinted.columns, "weight", num_sampled.alias("_copies")
    )
    sample = _explode_duplicates(spill(selected.distinct()), copies_per_task)
    return sample.select(*rows.columns, "weight")


def _explode_duplicates(counts: DataFrame, copies_per_task: int) -> DataFrame:
    """Repeat each row ``_copies`` times, numbered by ``_copy``. Split large counts across tasks."""
    copies = col("_copies")
    chunk_start = col("_first")
    single_chunk = counts.where(copies <= copies_per_task).withColumn("_first", lit(1))
    multi_chunk = (
        counts.where(copies > copies_per_task)
        .withColumn("_first", explode(sequence(lit(1), copies, lit(copies_per_task))))
        .repartition(
            counts.sparkSession.sparkContext.defaultParallelism,
            *FINGERPRINT_COLUMNS,
            chunk_start,
        )
    )
    copy_numbers = sequence(
        chunk_start, least(chunk_start + copies_per_task - 1, copies)
    )
    return single_chunk.unionByName(multi_chunk).withColumn(
        "_copy", explode(copy_numbers)
    )
