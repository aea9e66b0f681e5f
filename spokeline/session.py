"""SparkSession configuration for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Memory, cores and shuffle partitions depend on the cluster and are left to spark-submit.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Trip data is expensive to parse, so even files of a few megabytes are worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def build_session(
    app_name: str = "spokeline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library's results don't depend on these settings."""
    config = {**SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None
    ):
        # In local mode, opening the default 200 state stores would dominate streaming run time.
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, 2 * sc.defaultParallelism)
    return spark
