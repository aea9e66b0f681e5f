from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from spokeline.llm.shards import BATCH_BYTES_SETTING, SHARD_SIZE, annotate


def measure_peak_buffered_bytes(spark):
    """Return the peak input buffer size in bytes when annotating a single 20 MB partition."""

    def get_buffer_sizes(texts):
        return ([texts.get_total_buffer_size()] * len(texts),)

    docs_df = spark.range(2000, numPartitions=1).select(lit("x" * 10_000).alias("text"))
    return (
        annotate(docs_df, ["text"], get_buffer_sizes, "held bigint")
        .agg(F.max("held"))
        .first()[0]
    )


def test_task_buffers_at_most_two_shards(spark):
    assert measure_peak_buffered_bytes(spark) <= 2 * SHARD_SIZE


def test_respects_session_batch_size(spark, settings):
    settings({BATCH_BYTES_SETTING: "100000"})
    assert measure_peak_buffered_bytes(spark) < 200_000
