"""Telling rows apart without carrying all of their columns around."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64

FINGERPRINT_COLUMNS = ("_long_hash", "_short_hash")


def fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Two hashes of some columns, 96 bits in all, which keeps trillions of different rows apart."""
    # The hashes skip nulls, so their pattern is hashed too.
    content = [*columns, *map(isnull, columns)]
    return dict(zip(FINGERPRINT_COLUMNS, (xxhash64(*content), F.hash(*content))))
