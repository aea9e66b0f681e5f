"""Partition-local transformations that process rows in bounded chunks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    chunk_size: int,
) -> DataFrame:
    """Apply ``func`` to each chunk of up to ``chunk_size`` consecutive rows in a partition."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = (
                pa.table(batch)
                if buffer is None
                else pa.concat_tables([buffer, pa.table(batch)])
            )
            while buffer.num_rows >= chunk_size:
                yield from func(buffer.slice(0, chunk_size)).to_batches()
                buffer = buffer.slice(chunk_size)
        if buffer is not None and buffer.num_rows:
            yield from func(buffer).to_batches()

    return df.mapInArrow(process_partition, schema)


def drop_nearby_duplicates(
    df: DataFrame,
    key_cols: Sequence[str],
    chunk_size: int = 100_000,
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key within each chunk of ``chunk_size`` consecutive rows, without a shuffle.

    Keeps the row that sorts highest on the ``greatest`` columns, or the first if none are given.

    Streaming ``dropDuplicates`` has no map-side combine, so every copy of a heavily redelivered
    message would be shuffled to the same task. Run this first to limit that skew.
    """

    def deduplicate_chunk(chunk: pa.Table) -> pa.Table:
        chunk = (
            chunk.sort_by([(name, "descending") for name in greatest])
            if greatest
            else chunk
        )
        indexed = chunk.select(key_cols).append_column(
            "_row", pa.array(np.arange(chunk.num_rows))
        )
        first_rows = indexed.group_by(list(key_cols), use_threads=False).aggregate(
            [("_row", "min")]
        )
        return chunk.take(first_rows["_row_min"])

    return map_chunks(df, deduplicate_chunk, df.schema, chunk_size)
