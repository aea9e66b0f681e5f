"""Read a folder of ZIP files as a DataFrame of ``archive_path``, ``modified_at`` and ``content``.

An archive too large for a single row has a ``location`` instead of its content and is accessed with
range reads. An archive larger than the folder's average bytes per core is flagged ``is_large``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from spokeline.sources.folders import read_files, read_hidden_files, with_file_metadata
from spokeline.sources.tables import batch_limit
from spokeline.sources.unzip import check_ranged_access
from spokeline.storage import list_files, escape_glob

MAX_CONTENT_BYTES = 256 << 20
# Below this size, rebalancing an archive costs more than parsing it in a single task.
MIN_LARGE_BYTES = 2 << 20
SUFFIX = ".zip"
# Spark packs the largest files into the same partition, causing skew unless every core gets several
# full partitions. Below this many bytes per core, archives are shuffled into small partitions.
_SHUFFLED_BYTES_PER_CORE = 256 << 20
_BYTES_PER_SMALL_TASK = 8 << 20


def read_archive_folder(
    spark: SparkSession,
    folder: str,
    large_bytes: int | None = None,
    content_bytes: int = MAX_CONTENT_BYTES,
) -> DataFrame:
    """Read a folder's ``*.zip`` files non-recursively, using the file name as ``archive_path``.

    Spark reads files of up to ``content_bytes``. If a larger file exists and PyArrow cannot access
    the storage, this fails fast with ``StorageError``.
    """
    listing = list_files(spark, folder, f"*{SUFFIX}")
    length = col("length")
    size_aggs = (
        zeroifnull(agg_func(length)) for agg_func in (count, F.sum, F.min, F.max)
    )
    file_count, total_bytes, min_bytes, max_bytes = (
        listing.coalesce(1).agg(*size_aggs).first()
    )
    cores = spark.sparkContext.defaultParallelism
    if large_bytes is None:
        large_bytes = max(total_bytes // cores, MIN_LARGE_BYTES)
    flag_columns = (
        [(length > large_bytes).alias("is_large")] if max_bytes > large_bytes else []
    )

    files = read_files(spark, folder, SUFFIX, "binaryFile")
    archives = _with_content(files, content_bytes, *flag_columns)
    if total_bytes < cores * _SHUFFLED_BYTES_PER_CORE:
        num_partitions = min(
            cores + total_bytes // _BYTES_PER_SMALL_TASK, max(file_count, 1)
        )
        archives = archives.coalesce(cores).repartition(num_partitions, "archive_path")
    if max_bytes > content_bytes:
        oversized = _with_location(files, content_bytes, *flag_columns)
        check_ranged_access(oversized.first().location)
        oversized = oversized.coalesce(max(cores, total_bytes // MAX_CONTENT_BYTES))
        archives = archives.unionByName(oversized, allowMissingColumns=True)
    if file_count and not min_bytes:
        archives = archives.unionByName(_empty_files(listing), allowMissingColumns=True)
    return archives


def stream_archive_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``*.zip`` files moved into a folder.

    Empty and hidden files are skipped; see ``read_unstreamable_archives``.
    """
    reader = spark.readStream.options(**batch_limit(spark, files_per_batch)).schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    files = with_file_metadata(
        reader.load(escape_glob(folder), "binaryFile", pathGlobFilter=f"*{SUFFIX}")
    )
    oversized = _with_location(files, MAX_CONTENT_BYTES, lit(True).alias("is_large"))
    return _with_content(files, MAX_CONTENT_BYTES).unionByName(
        oversized, allowMissingColumns=True
    )


def read_unstreamable_archives(
    spark: SparkSession, folder: str, known_paths: DataFrame
) -> DataFrame | None:
    """Read the empty and hidden ``*.zip`` files that streaming skips, excluding ``known_paths``.

    Return None if there are none. That check uses only the file listing.
    """
    listing = list_files(spark, folder, f"*{SUFFIX}").where(
        "length = 0 OR file_name RLIKE '^[_.]'"
    )
    if listing.join(
        known_paths, col("file_name") == col("archive_path"), "anti"
    ).isEmpty():
        return None
    archives = _empty_files(listing)
    if (
        hidden_files := read_hidden_files(spark, folder, SUFFIX, "binaryFile")
    ) is not None:
        for select_archives in (_with_content, _with_location):
            archives = archives.unionByName(
                select_archives(hidden_files, MAX_CONTENT_BYTES),
                allowMissingColumns=True,
            )
    return archives.join(known_paths, "archive_path", "anti")


def _with_content(files: DataFrame, limit: int, *marks: Column) -> DataFrame:
    # The length filter is pushed down to the file listing, so oversized files are never loaded.
    return files.where(col("length") <= limit).select(*_origin(), "content", *marks)


def _with_location(files: DataFrame, limit: int, *marks: Column) -> DataFrame:
    return files.where(col("length") > limit).select(*_origin(), "location", *marks)


def _empty_files(listing: DataFrame) -> DataFrame:
    """Return archive rows for zero-byte files, so they are handled like any corrupt archive."""
    empty_files = listing.where("length = 0").withColumnRenamed(
        "file_name", "archive_path"
    )
    return empty_files.select("archive_path", "modified_at", lit(b"").alias("content"))


def _origin() -> tuple[Column, Column]:
    return col("file_name").alias("archive_path"), col("modificationTime").alias(
        "modified_at"
    )
