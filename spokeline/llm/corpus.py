"""Corpus table loading and shared helpers for document operators.

A documents table has at least an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, an operator returns one row per input row, including duplicates, with all input columns
plus its output columns. An output column replaces an input column of the same name. Null text is
treated as empty, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from spokeline.storage import escape_glob

_MIN_BYTES_PER_TASK = 512 << 10
_SMALL_BYTES_PER_CORE = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``conversations`` from ``NAME.parquet``."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a table of a few megabytes if it has too few files to use the available cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    if size_bytes > cores * _SMALL_BYTES_PER_CORE:
        return df
    n_partitions = min(size_bytes // _MIN_BYTES_PER_TASK, cores)
    return (
        df.repartition(n_partitions)
        if n_partitions > max(len(df.inputFiles()), 1)
        else df
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be trained on."""
    return crc32(doc_id.cast("string")) % 5 == 0


def sample_by_hash(
    df: DataFrame, column: str, sample_size: int, row_count: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct values of a column, independent of partitioning."""
    hash_fraction = pmod(xxhash64(column), 1 << 62) / (1 << 62)
    candidates = (
        df.select(column).where(hash_fraction * row_count <= 2 * sample_size).distinct()
    )
    return candidates.orderBy(hash_fraction, column).limit(sample_size)


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(array(value), lambda x: body(x))[0]


def transform_documents(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters documents or edits text, preserving the input columns.

    ``transform`` receives ``doc_id``, ``text`` and the remaining columns packed into an ``others``
    struct to avoid name collisions. It returns the rows to keep, with a ``clean_text`` column if it
    edits text. If present, ``n_chars`` is recomputed for edited rows.
    """
    names = [name.lower() for name in docs.columns]
    aliases = [f"_{idx}" for idx in range(len(names))]
    id_alias = aliases[names.index("doc_id")]
    text_alias = aliases[names.index("text")]
    passthrough = struct(*(alias for alias in aliases if alias != text_alias))
    packed = (
        repartition_small_table(docs)
        .toDF(*aliases)
        .select(id_alias, text_alias, passthrough)
    )
    transformed = transform(packed.toDF("doc_id", "text", "others"))

    clean_text = col("clean_text" if "clean_text" in transformed.columns else "text")
    is_edited = clean_text != col("text")
    columns = {alias: col("others")[alias] for alias in aliases}
    columns[text_alias] = when(is_edited, clean_text).otherwise(col("text"))
    if "n_chars" in names:
        alias = aliases[names.index("n_chars")]
        length = F.length(clean_text).cast(docs.schema[names.index("n_chars")].dataType)
        columns[alias] = when(is_edited, length).otherwise(columns[alias])
    return transformed.select(*columns.values()).toDF(*docs.columns)
