"""Streaming ingestion of ZIP archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from spokeline.schema import TRIP_SCHEMA
from spokeline.sources.archive_folders import (
    read_unstreamable_archives,
    stream_archive_folder,
)
from spokeline.sources.archives import is_skewed, rejects, stored_trips_and_inventory
from spokeline.sources.tables import stream_table
from spokeline.sources.unzip import BROKEN_ARCHIVE
from spokeline.storage import (
    checkpoint,
    exists,
    escape_glob,
    replace_table,
    create_scratch_folder,
)
from spokeline.streaming.job import StreamJob, await_all

_SCHEMAS = {
    "trips": f"archive_path string, entry_name string, record_no bigint, {TRIP_SCHEMA}",
    "rejects": "archive_path string, entry_name string, reason string, detail string",
    "load_log": (
        "archive_path string, status string, accepted_entries int, refused_entries int, "
        "trip_count bigint, first_start timestamp, last_start timestamp"
    ),
}


class ArchiveIngest(StreamJob):
    """Ingests each new archive exactly once into the trips, rejects and load log tables.

    All three are Parquet tables partitioned by micro-batch, so a replayed batch overwrites its own
    partition. The log is written last, so every archive it lists is fully loaded.
    """

    def source(self, data_dir: str) -> DataFrame:
        return stream_table(self.spark, data_dir, "trip_archives")

    def watch(self, folder: str, every: str | None = None) -> DataFrame:
        """Ingest new ZIP files from a folder, once or at an interval, and return the load log."""
        self._sweep(folder)
        queries = self.start(stream_archive_folder(self.spark, folder), every)
        if every:
            ticks = self.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1
            )
            poller = ticks.writeStream.trigger(processingTime=every)
            poller = poller.foreachBatch(lambda *_: self._sweep(folder))
            queries.append(
                poller.start(
                    checkpointLocation=create_scratch_folder(self.spark, "ticks")
                )
            )
        await_all(queries)
        return self.result()

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with stored_trips_and_inventory(batch, deal_out=is_skewed(batch)) as (
            trips,
            entries,
        ):
            self._write_batch(trips, entries, batch_id)

    def _write_batch(self, trips: DataFrame, entries: DataFrame, batch_id: int) -> None:
        def write_partition(df: DataFrame, table: str) -> DataFrame:
            return replace_table(df, f"{self.folder}/{table}/batch={batch_id}")

        write_partition(rejects(entries).hint("rebalance"), "rejects")
        trips = write_partition(trips, "trips")
        trip_stats = trips.groupBy("archive_path").agg(
            count("*").alias("trip_count"),
            F.min("started_at").alias("first_start"),
            F.max("started_at").alias("last_start"),
        )
        is_corrupt = bool_or(col("reason") == BROKEN_ARCHIVE)
        accepted_count = count_if("accepted")
        load_statuses = entries.groupBy("archive_path").agg(
            when(is_corrupt, "broken").otherwise("loaded").alias("status"),
            accepted_count.cast("int").alias("accepted_entries"),
            (count("entry_name") - accepted_count).cast("int").alias("refused_entries"),
        )
        write_partition(
            load_statuses.join(trip_stats, "archive_path", "left").fillna(
                {"trip_count": 0}
            ),
            "load_log",
        )

    def result(self) -> DataFrame:
        """Return the load log, with one row per archive."""
        return self._read("load_log").drop("batch")

    def trips(self) -> DataFrame:
        return self._read("trips").drop("batch")

    def rejects(self) -> DataFrame:
        return self._read("rejects").drop("batch")

    def _sweep(self, folder: str) -> None:
        """Ingest new files that the streaming source skips. Their batch IDs count down from -1."""
        sweep_log = self._read("load_log").where("batch < 0")
        processed = checkpoint(sweep_log.select("archive_path", "batch"))
        if (
            archives := read_unstreamable_archives(self.spark, folder, processed)
        ) is not None:
            self.store(archives, (processed.agg(F.min("batch")).first()[0] or 0) - 1)

    def _read(self, table: str) -> DataFrame:
        folder = f"{self.folder}/{table}"
        paths = [escape_glob(folder)] if exists(self.spark, folder) else []
        return self.spark.read.schema(f"{_SCHEMAS[table]}, batch bigint").parquet(
            *paths
        )
