"""Storage helpers for output tables and intermediate data that must survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import bit_xor, regexp_extract, timestamp_millis, xxhash64

# The _SUCCESS marker distinguishes committed writes from partial ones. Some clusters disable it.
WITH_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
_PARQUET_OPTIONS = {
    **WITH_SUCCESS_MARKER,
    # High-cardinality columns: attempting dictionary encoding costs a quarter of the write time.
    "parquet.enable.dictionary#ride_id": False,
    "parquet.enable.dictionary#started_at": False,
    "parquet.enable.dictionary#ended_at": False,
}
# Matches what Spark writes to a table folder: markers, checksums, data files and partition folders.
_TABLE_FILES_GLOB = "{_*,.*.crc,.spark-staging-*,part-*,*=*}"
# Extracts the file name, length and modification time from a Hadoop FileStatus string.
_FILE_STATUS_PATTERN = (
    r"(?s)path=.*/([^/]*); isDirectory=false; length=(\d+);.* modification_time=(-?\d+)"
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = _delete_on_exit(spark, "file:" + tempfile.mkdtemp(prefix="spokeline-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary subfolder of the shared folder that is deleted on application exit."""
    return _delete_on_exit(spark, unique_folder_path(get_shared_folder(spark), prefix))


def unique_folder_path(parent: str, prefix: str) -> str:
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    spark = frame.sparkSession
    get_shared_folder(spark)
    checkpointed = frame.checkpoint()
    # A checkpoint inherits its plan's size estimate, which every join multiplies. In a loop the
    # estimate would soon have millions of digits, so reset it once it no longer fits in a long.
    execution = checkpointed._jdf.queryExecution()
    if int(execution.analyzed().stats().sizeInBytes()) < 2**63:
        return checkpointed
    jdf = spark._jsparkSession.internalCreateDataFrame(
        execution.toRdd(), checkpointed._jdf.schema(), False
    )
    return DataFrame(jdf, spark)


def checkpoint_with_totals(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Checkpoint a DataFrame and compute the named global aggregates in the same pass."""
    observation = Observation()
    observed = frame.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return checkpoint(observed), Row(**observation.get)


def spill(frame: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to a scratch Parquet table and reading it back.

    This costs more than a checkpoint, but allows column pruning and gives accurate size statistics.
    """
    return replace_table(frame, create_scratch_folder(frame.sparkSession, "spill"))


@contextmanager
def spilled(frame: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of ``spill`` that deletes the scratch table on exit."""
    folder = create_scratch_folder(frame.sparkSession, "spill")
    try:
        yield replace_table(frame, folder)
    finally:
        file_system, path = _resolve_hadoop_path(frame.sparkSession, folder)
        file_system.delete(path, True)


@contextmanager
def scratch_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``spill`` function for disk-constrained jobs, and delete its tables on exit.

    Each table's upstream shuffle files are released as soon as the table is written.
    """
    with ExitStack() as stack:

        def spill_table(frame: DataFrame) -> DataFrame:
            table = stack.enter_context(spilled(frame))
            release_shuffles(frame.sparkSession)
            return table

        yield spill_table


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection, which Spark relies on to clean up unused shuffle files."""
    spark._jvm.System.gc()


def replace_table(
    rows: DataFrame, folder: str, split_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table with ``rows`` and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    check_replaceable(spark, folder)
    writer = rows.write.mode("overwrite").options(**_PARQUET_OPTIONS)
    writer.option("partitionOverwriteMode", "static").partitionBy(*split_by).parquet(
        folder
    )
    return read_with_schema_of(rows, folder)


def read_with_schema_of(rows: DataFrame, folder: str) -> DataFrame:
    """Read a Parquet table with the schema and column order of ``rows``, even if partitioned."""
    table = rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))
    return table.select([f"`{name.replace('`', '``')}`" for name in rows.columns])


def check_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise if the path holds non-table files, so that a swapped argument can't cause data loss."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    has_unrelated_files = len(_glob(spark, folder, "*")) > len(
        _glob(spark, folder, _TABLE_FILES_GLOB)
    )
    if has_unrelated_files or file_system.isFile(path):
        raise FileExistsError(f"{folder} holds files that are no part of a table")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of direct children matching a glob. For small listings only."""
    return sorted(
        status.getPath().getName() for status in _glob(spark, folder, pattern)
    )


def list_uris(spark: SparkSession, folder: str, pattern: str) -> dict[str, str]:
    """Map names to URIs for a folder's top-level files matching a glob. For small listings only."""
    paths = (
        status.getPath() for status in _glob(spark, folder, pattern) if status.isFile()
    )
    return {path.getName(): path.toUri().toString() for path in paths}


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return ``file_name``, ``length`` and ``modified_at`` for any number of matching files."""
    statuses = _java_array_to_df(spark, _glob(spark, folder, pattern))
    name, length, millis = (
        regexp_extract("value", _FILE_STATUS_PATTERN, group) for group in (1, 2, 3)
    )
    return statuses.where(name != "").select(
        name.alias("file_name"),
        length.try_cast("bigint").alias("length"),
        timestamp_millis(millis.try_cast("bigint")).alias("modified_at"),
    )


def input_digest(frame: DataFrame) -> str:
    """Return a fingerprint of the paths and total size of a DataFrame's input files."""
    paths = _java_array_to_df(frame.sparkSession, frame._jdf.inputFiles())
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        str(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    ]
    return f"{paths.agg(bit_xor(xxhash64('value'))).first()[0]} {sizes}"


def get_folder_size(spark: SparkSession, folder: str) -> int:
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, leaving an existing file unchanged."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


class ManagedFolders:
    """Tracks the tables it writes and restricts deletion to those tables."""

    def __init__(self):
        self._written: set[str] = set()

    def write(self, rows: DataFrame, folder: str) -> None:
        replace_table(rows, folder)
        self._written.add(folder)

    def remove_among(self, spark: SparkSession, folders: Iterable[str]) -> None:
        for folder in sorted(self._written.intersection(folders)):
            file_system, path = _resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)
            self._written.remove(folder)


def _delete_on_exit(spark: SparkSession, new_folder: str) -> str:
    file_system, path = _resolve_hadoop_path(spark, new_folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return file_system.makeQualified(path).toString()


def _java_array_to_df(spark: SparkSession, java_array) -> DataFrame:
    """Convert a Java array to a DataFrame with a string ``value`` column, entirely in the JVM."""
    jvm = spark._jvm
    wrap_array = spark._jvm.scala.Predef.genericWrapArray
    strings = jvm.java.util.ArrayList()
    if len(java_array):
        objects = jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(
            wrap_array(java_array)
        )
        string_array = jvm.org.apache.commons.lang3.ArrayUtils.toStringArray(
            objects.toArray()
        )
        strings = wrap_array(string_array).toSeq()
    dataset = spark._jsparkSession.createDataset(
        strings, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark)


def _glob(spark: SparkSession, folder: str, pattern: str):
    file_system, path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return file_system.globStatus(path) or []


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location in any URI scheme Spark supports."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
