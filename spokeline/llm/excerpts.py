"""Co-locate document pairs with the words surrounding their shared passages.

Pairs are hash-partitioned into tiles. Each page of words is sent once to every tile that needs it,
regardless of how many pairs in the tile reference it. Each pair lists its document's ``pages`` and
its source's ``source_pages``.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from spokeline.llm.shards import as_bytes, flattened, map_shards
from spokeline.llm.words import TokenizedTexts
from spokeline.operators.lookup import lookup

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The version is a hash of the text, which distinguishes documents that share an id.
DOC = ["doc_id", "version"]
SOURCE = ["source_id", "source_version"]
# Words are fetched in pages of 32-bit hashes.
PAGE_WORDS = 64
_PAGES_PER_TILE = 200_000
_PAGES_SCHEMA = "n_words bigint, pages array<bigint>, content binary"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Excerpts:
    """A tile's pages, concatenated into one ``words`` array. Text indices are zero-based."""

    def __init__(self, page_table: pa.Table):
        row_by_key = {key: row for row, key in enumerate(_iter_keys(page_table, DOC))}
        page_table = page_table.take(np.fromiter(row_by_key.values(), np.int64))
        self._numbers = {key: text_idx for text_idx, key in enumerate(row_by_key)}
        self._lengths = page_table["n_words"].to_numpy()
        pages, offsets = flattened(page_table["pages"].combine_chunks())
        self._pages = np.arange(len(row_by_key)).repeat(np.diff(offsets)) << 32 | pages
        self.words = np.frombuffer(
            b"".join(page_table["content"].to_numpy()), np.uint32
        )
        self._held = None

    def numbers(self, table: pa.Table, key: list[str]) -> np.ndarray:
        return np.array(
            [self._numbers[doc_key] for doc_key in _iter_keys(table, key)], np.int64
        )

    def around(
        self,
        texts: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        context_pages: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand spans to whole pages plus ``context_pages`` per side, clipped to text bounds."""
        ends = np.minimum(
            (ends // PAGE_WORDS + context_pages + 1) * PAGE_WORDS, self._lengths[texts]
        )
        return np.maximum(starts // PAGE_WORDS - context_pages, 0) * PAGE_WORDS, ends

    def index(self, texts: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map word positions within the given texts to indices into ``words``."""
        pages, offsets = np.divmod(positions, PAGE_WORDS)
        return self._pages.searchsorted(texts << 32 | pages) * PAGE_WORDS + offsets

    def may_hold(self, texts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Test whether each word may occur in this tile's pages of the corresponding text.

        False positives are possible, but false negatives are not.
        """
        hash_bits = (4 * len(self.words)).bit_length()

        def hash_to_slots(texts: np.ndarray, words: np.ndarray) -> np.ndarray:
            return (
                (texts << 32 | words).view(np.uint64) * _HASH_MULTIPLIER
                >> 64 - hash_bits
            ).view(np.int64)

        if self._held is None:
            self._held = np.zeros(1 << hash_bits, bool)
            self._held[
                hash_to_slots((self._pages >> 32).repeat(PAGE_WORDS), self.words)
            ] = True
        return self._held[hash_to_slots(texts, words)]


def assign_tiles(
    pairs: DataFrame, context_pages: int, by_source: bool = False
) -> DataFrame:
    """Add a ``tile`` column by hashing the document key.

    Set ``by_source`` to also partition by source when documents have many sources.
    """
    page_count = size("pages") + size("source_pages") + 4 * context_pages
    num_tiles = math.ceil(
        (pairs.agg(F.sum(page_count)).first()[0] or 0) / _PAGES_PER_TILE
    )
    num_tiles = max(num_tiles, 4 * pairs.sparkSession.sparkContext.defaultParallelism)
    num_source_buckets = math.isqrt(num_tiles) if by_source else 1
    doc_bucket = pmod(xxhash64(*DOC), math.ceil(num_tiles / num_source_buckets))
    return pairs.withColumn(
        "tile",
        doc_bucket * num_source_buckets + pmod(xxhash64(*SOURCE), num_source_buckets),
    )


def build_page_requests(pairs: DataFrame, context_pages: int) -> DataFrame:
    """Return the ``pages`` needed per tile and document, plus ``context_pages`` on either side."""
    sides = (
        struct(*(col(old).alias(new) for old, new in zip(columns, [*DOC, "pages"])))
        for columns in ([*DOC, "pages"], [*SOURCE, "source_pages"])
    )
    page_refs = pairs.select("tile", inline(array(*sides)))
    page_refs = page_refs.select(
        "tile", *DOC, explode("pages").alias("page")
    ).distinct()
    page_range = sequence(
        greatest(col("page") - context_pages, lit(0)), col("page") + context_pages
    )
    pages = array_distinct(flatten(collect_list(page_range)))
    return page_refs.groupBy("tile", *DOC).agg(sort_array(pages).alias("pages"))


def map_tiles(
    texts: DataFrame,
    pairs: DataFrame,
    requests: DataFrame,
    tile_fn: Callable[[pa.Table, Excerpts], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``tile_fn`` to each tile's pairs and requested pages, and combine the results."""
    wanted = requests.groupBy(*DOC).agg(
        collect_list(struct("tile", "pages")).alias("wanted")
    )
    wanted = lookup(texts, wanted, DOC).select("text", "wanted", *DOC)
    fields = (
        requests.select("tile", *DOC).schema.fields
        + StructType.fromDDL(_PAGES_SCHEMA).fields
    )
    pages_df = map_shards(wanted, _read_pages, StructType(fields).toNullable())
    # An explicit partition count stops Spark from coalescing small, expensive rows into one task.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        df.repartition(num_partitions, "tile").groupBy("tile")
        for df in (pairs, pages_df)
    )
    return left.cogroup(right).applyInArrow(
        lambda tile_pairs, pages: tile_fn(tile_pairs, Excerpts(pages)), schema
    )


def _iter_keys(table: pa.Table, key: list[str]) -> zip:
    return zip(*(table[name].to_numpy().tolist() for name in key))


def _read_pages(texts: pa.Array, wanted: pa.Array, *key: pa.Array) -> pa.Table:
    """Return the requested pages, with one row per text and tile.

    The last page of a text is padded to full size, and out-of-range pages are dropped.
    """
    doc_keys = pa.table(list(key), DOC)
    distinct_rows = list(
        {doc_key: row for row, doc_key in enumerate(_iter_keys(doc_keys, DOC))}.values()
    )
    texts, wanted, doc_keys = (
        column.take(distinct_rows) for column in (texts, wanted, doc_keys)
    )
    tokens = TokenizedTexts(as_bytes(texts))
    parent_rows = wanted.value_parent_indices().to_numpy()
    hashes = np.pad(tokens.hashes().astype(np.uint32), (0, PAGE_WORDS))
    tiles, pages = wanted.flatten().flatten()
    pages, offsets = flattened(pages)
    text_indices = parent_rows.repeat(np.diff(offsets))
    valid_indices = np.flatnonzero(pages * PAGE_WORDS < tokens.counts[text_indices])
    pages, offsets = pages[valid_indices].astype(np.int64), valid_indices.searchsorted(
        offsets
    )
    page_starts = tokens.bounds[text_indices[valid_indices]] + pages * PAGE_WORDS
    content = np.lib.stride_tricks.sliding_window_view(hashes, PAGE_WORDS)[page_starts]
    page_cols = {
        "n_words": tokens.counts[parent_rows],
        "pages": pa.ListArray.from_arrays(offsets.astype(np.int32), pages),
        "content": pa.array(
            [part.tobytes() for part in np.split(content, offsets[1:-1])]
        ),
    }
    return pa.table(
        {"tile": tiles}
        | {name: doc_keys[name].take(parent_rows) for name in DOC}
        | page_cols
    )
