"""Base class for streaming jobs, covering output folders, checkpoints and the query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokeline.sources.upsert_table import UpsertTable

RETAINED_VERSIONS_SETTING = "spark.spokeline.stream.keptVersions"
_DEFAULT_RETAINED_VERSIONS = 10
# State grows with the data, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job whose result is independent of batch boundaries, arrival order and restarts.

    When restarted with the same folder, the job resumes from its checkpoint. Spark may replay the
    last micro-batch, so ``store`` must be idempotent. If ``transform`` is stateful, ``store`` must
    evaluate each batch exactly once, because evaluation is what updates the state.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str, schema: str, key: Sequence[str]) -> UpsertTable:
        """Return the job's upsert table stored in the ``name`` subfolder."""
        retained_versions = int(
            self.spark.conf.get(
                RETAINED_VERSIONS_SETTING, str(_DEFAULT_RETAINED_VERSIONS)
            )
        )
        return UpsertTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            key,
            kept_versions=retained_versions,
        )

    @abstractmethod
    def source(self, data_dir: str) -> DataFrame:
        """Return the job's input stream, read from the raw tables in ``data_dir``."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream

    def set_aside(self, stream: DataFrame) -> dict[str, DataFrame]:
        """Return side outputs to append to Parquet tables, keyed by subfolder name."""
        return {}

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the transformed stream to the stored output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored output."""

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start processing available data, once or at the interval ``every`` (e.g. "1 minute")."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        main_writer = self.transform(stream).writeStream.outputMode(self.output_mode)
        writers = {"main": main_writer.foreachBatch(self.store)}
        for name, side_output in self.set_aside(stream).items():
            path = f"{self.folder}/{name}"
            writers[name] = side_output.writeStream.format("parquet").option(
                "path", path
            )
        checkpoint_root = f"{self.folder}/_progress"
        with _state_store_defaults(stream.sparkSession):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{checkpoint_root}/{name}"
                )
                for name, writer in writers.items()
            ]

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Start the job, block until it finishes or any query fails, and return the result."""
        await_all(self.start(stream, every))
        return self.result()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate or one fails, then stop any that are still running."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. Queries copy them at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
