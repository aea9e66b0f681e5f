"""Fault injection for simulating a job crash at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

MESSAGE = "stopped by the test"


@contextmanager
def stopped_after_writing(part_of_path: str) -> Iterator[None]:
    """Raise right after the first Parquet write to a matching path and assert the job fails."""
    original_write = DataFrameWriter.parquet

    def write_and_fail(self, path, *args, **options):
        original_write(self, path, *args, **options)
        if part_of_path in path:
            raise RuntimeError(MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match=MESSAGE):
        patch.setattr(DataFrameWriter, "parquet", write_and_fail)
        yield
