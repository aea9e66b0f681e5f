"""A merge-on-read Parquet table for upserts on clusters without a table format supporting MERGE.

Overwriting Parquet in place rewrites the whole table and loses data if the job fails midway.
Instead, each write goes to a new versioned subfolder (a *part*), visible once Spark commits it:
a *snapshot* holds the whole table, and *changes* replace all earlier rows with the same keys.
Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from spokeline.operators.lookup import lookup, materialize
from spokeline.storage import (
    ManagedFolders,
    is_committed,
    escape_glob,
    list_names,
    get_folder_size,
)

_SNAPSHOT, _CHANGES = "snapshot", "changes"
# Estimated cost of reading one extra part, expressed as bytes rewritten.
_COST_OF_A_PART = 128 << 20


@dataclass(frozen=True)
class UpsertTable:
    spark: SparkSession
    folder: str
    schema: StructType | str
    key: Sequence[str]
    # Compact once a read would scan more than this many parts. Very large tables defer compaction
    # until the cumulative read overhead reaches the cost of a full rewrite.
    max_parts: int = 16
    # If set, only this many recent versions are guaranteed to stay readable. Parts that this
    # instance wrote for older versions are deleted. Parts written by earlier runs are always
    # retained.
    kept_versions: int | None = None
    _own: ManagedFolders = field(
        default_factory=ManagedFolders, init=False, repr=False, compare=False
    )

    def version(self) -> int:
        """Return the latest committed version, or -1 for a new table."""
        return next(map(_number, self._newest_first()), -1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest)."""
        return self._overlay(self._live_parts(version))

    def changes_after(self, version: int) -> DataFrame:
        """Return the current rows for all keys upserted after ``version``."""
        newer_parts = takewhile(
            lambda part: _number(part) > version, self._newest_first()
        )
        return self._overlay(
            sorted(part for part in newer_parts if part.endswith(_CHANGES))
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents by writing ``rows`` as a snapshot."""
        self._write(rows, version, _SNAPSHOT)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace all existing rows whose key appears in ``rows`` and insert rows with new keys.

        Writes are idempotent per version, so a streaming query can pass its batch ID.
        """
        self._write(rows, version, _CHANGES)
        parts = self._live_parts()
        if len(parts) > self.max_parts:
            read_cost = len(parts) ** 2 * _COST_OF_A_PART
            if read_cost >= get_folder_size(self.spark, self._path(parts[0])):
                self.compact()

    def compact(self) -> None:
        """Compact all changes into a snapshot that any Parquet reader can read directly."""
        self.replace(self.read(), self.version())

    def superseded_folders(self, version: int | None = None) -> list[str]:
        """List subfolders needed only by versions older than ``version`` (default: latest)."""
        live = self._live_parts(version)
        return sorted(
            self._path(part) for part in self._newest_first() if live and part < live[0]
        )

    def _path(self, part: str) -> str:
        return f"{self.folder}/{part}"

    def _newest_first(self) -> Iterator[str]:
        """Iterate over committed parts, newest first, checking commit status lazily."""
        parts = list_names(self.spark, self.folder, f"*-{{{_CHANGES},{_SNAPSHOT}}}")
        return (
            part
            for part in reversed(parts)
            if is_committed(self.spark, self._path(part))
        )

    def _live_parts(self, version: int | None = None) -> list[str]:
        """List the latest snapshot and subsequent changes as of ``version``, oldest first."""
        parts = []
        for part in self._newest_first():
            if version is None or _number(part) <= version:
                parts.insert(0, part)
                if part.endswith(_SNAPSHOT):
                    break
        return parts

    def _write(self, rows: DataFrame, version: int | None, kind: str) -> None:
        version = self.version() + 1 if version is None else version
        path = self._path(f"{version:010d}-{kind}")
        if is_committed(self.spark, path):
            # A replayed micro-batch must still be evaluated, or the state store won't be updated.
            rows.write.format("noop").mode("append").save()
        else:
            self._own.write(rows, path)
        if self.kept_versions is not None and version >= self.kept_versions:
            min_retained_version = version + 1 - max(self.kept_versions, 1)
            self._own.remove_among(
                self.spark, self.superseded_folders(min_retained_version)
            )

    def _scan(self, *parts: str) -> DataFrame:
        paths = (escape_glob(self._path(part)) for part in parts)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _overlay(self, parts: list[str]) -> DataFrame:
        """Merge parts, taking each key's rows from the latest part that contains the key."""
        if len(parts) <= 1:
            return self._scan(*parts)
        base, *change_parts = parts
        version = regexp_extract("_metadata.file_path", rf"/(\d+)-{_CHANGES}/[^/]+$", 1)
        changes = self._scan(*change_parts).withColumn(
            "_number", version.cast("bigint")
        )
        latest_versions = materialize(
            changes.groupBy(*self.key).agg(F.max("_number").alias("_number"))
        )
        if len(change_parts) > 1:
            changes = lookup(changes, latest_versions, [*self.key, "_number"], "semi")
        return lookup(self._scan(base), latest_versions, self.key, "anti").unionByName(
            changes.drop("_number")
        )


def _number(part: str) -> int:
    return int(part.partition("-")[0])
