"""Add columns to documents by processing one size-limited shard at a time.

A shard is a slice of consecutive rows in a partition. Rows are never split, so a text that exceeds
the size limit gets its own shard.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Step = Callable[..., Sequence]

SHARD_SIZE = 2 << 20
# Fixed per-row overhead, so that shards of empty texts are also bounded.
_ROW_SIZE = 32
# Each batch is held off-heap in the JVM and again in Python, so limit it to a few shards.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * SHARD_SIZE - (256 << 10)


def annotate(
    df: DataFrame,
    input_cols: Sequence[str],
    step: Step,
    output_schema: str,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Add or replace the columns declared in ``output_schema``, without a shuffle.

    ``step`` receives each input column of a shard as an Arrow array and returns one sequence of
    values per output column. ``shard_size`` is measured in bytes or elements of the first input
    column. Sets a small Arrow batch size on the session if none is configured.
    """
    _limit_arrow_batch_size(df)
    added_schema = StructType.fromDDL(output_schema)
    replaced_names = {name.lower() for name in added_schema.names}
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in replaced_names
    ]
    num_columns = len(df.columns)
    added_fields = to_arrow_schema(added_schema)
    input_indices = [
        [name.lower() for name in df.columns].index(name.lower()) for name in input_cols
    ]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, input_indices[0], shard_size):
            results = step(*(shard.column(i) for i in input_indices))
            columns = [shard.column(i) for i in passthrough_indices] + [
                _to_arrow_array(values, field.type)
                for values, field in zip(results, added_fields)
            ]
            yield pa.record_batch(
                columns, [f"_{i}" for i in passthrough_indices] + added_fields.names
            )
        # The Python worker is reused, and its next task may need this memory outside of Arrow.
        pa.default_memory_pool().release_unused()

    # Rename columns by position, since names may be duplicated or contain dots.
    positional_df = df.toDF(*(f"_{i}" for i in range(num_columns)))
    schema = StructType(
        [positional_df.schema[i] for i in passthrough_indices] + added_schema.fields
    )
    names = [df.columns[i] for i in passthrough_indices] + added_schema.names
    return positional_df.mapInArrow(process_batches, schema).toDF(*names)


def map_shards(
    df: DataFrame, step: Callable[..., pa.Table], schema: StructType | str
) -> DataFrame:
    """Like ``annotate``, but pass all columns to ``step`` and replace the shard with its result."""
    _limit_arrow_batch_size(df)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, 0, SHARD_SIZE):
            yield from step(*shard.columns).to_batches()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def flattened(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and list offsets, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _limit_arrow_batch_size(df: DataFrame) -> None:
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)


def _iter_shards(
    batches: Iterable[pa.RecordBatch], column_index: int, shard_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column(column_index)
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(column.type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(
            length_fn(column).fill_null(0).to_numpy() + _ROW_SIZE
        )
        start = 0
        while start < batch.num_rows:
            end = max(
                np.searchsorted(offsets, offsets[start] + shard_size, "right") - 1,
                start + 1,
            )
            yield batch.slice(start, end - start)
            start = end


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
