"""Read the files in a folder, including those that Spark's readers skip.

The built-in readers return no rows for empty files and ignore names starting with ``_`` or ``.``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    lit,
    replace,
    unhex,
    url_decode,
    url_encode,
    xxhash64,
)

from spokeline.storage import list_files, escape_glob, list_uris


def read_files(
    spark: SparkSession, folder: str, suffix: str, kind: str, **options
) -> DataFrame:
    """Read a folder's files ending in ``suffix`` non-recursively, using Spark format ``kind``.

    Each row also includes ``file_name``, ``location`` (the file's URI) and ``split`` (the start
    offset of its input split).
    """
    reader = spark.read.format(kind).options(**options, pathGlobFilter=f"*{suffix}")
    visible = with_file_metadata(reader.load(escape_glob(folder)))
    hidden = read_hidden_files(spark, folder, suffix, kind, **options)
    return visible if hidden is None else visible.unionByName(hidden)


def read_hidden_files(
    spark: SparkSession, folder: str, suffix: str, kind: str, **options
) -> DataFrame | None:
    """Read only hidden files, with the same columns as ``read_files``. Return None if none exist.

    The files are mounted under non-hidden names in a Hadoop ViewFs defined only in the reader's
    options, so executors read them in place with the same access as any other file.
    """
    if not (uris := list_uris(spark, folder, f"[_.]*{suffix}")):
        return None
    mount_table = f"hidden{uuid.uuid4().hex}"
    links = {name.encode().hex(): uri for name, uri in uris.items()}
    options |= {
        f"fs.viewfs.mounttable.{mount_table}.link./{link}": uri
        for link, uri in links.items()
    }
    files = spark.read.load(
        [f"viewfs://{mount_table}/{link}" for link in links], kind, **options
    )
    name = unhex("file_name").cast("string")
    parent = next(iter(uris.values())).rpartition("/")[0]
    location = concat(
        lit(f"{parent}/"), replace(url_encode(name), lit("+"), lit("%20"))
    )
    return with_file_metadata(files).withColumns(
        {"file_name": name, "location": location}
    )


def with_file_metadata(files: DataFrame) -> DataFrame:
    return files.select(
        "*",
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("_metadata.file_path").alias("location"),
        col("_metadata.file_block_start").alias("split"),
    )


def folder_digest(spark: SparkSession, folder: str, suffix: str) -> str:
    """Return a fingerprint that changes when a matching file is added, removed or rewritten."""
    listing = list_files(spark, folder, f"*{suffix}")
    return str(listing.agg(bit_xor(xxhash64(*listing.columns))).first()[0])
