"""Helper for measuring a job's shuffle write size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession


@contextmanager
def shuffle_files(spark: SparkSession) -> Iterator[dict[Path, int]]:
    """Yield the sizes of new shuffle files, updated after each Parquet write in the context."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in block_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    original_write = DataFrameWriter.parquet
    existing_files = list_shuffle_files()
    sizes = {}

    def write_and_record_sizes(*args, **options):
        original_write(*args, **options)
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_record_sizes)
        yield sizes
