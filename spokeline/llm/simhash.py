"""Detect near duplicates with SimHash (Charikar, 2002) and an inverted index of positional bytes.

Two fingerprints that differ in ``d`` bits match in at least ``8 - d`` of their eight bytes. The
index maps each byte value and position to a posting list of fingerprints. Each list holds 1/256 of
the corpus, so lists are intersected before generating pairs: fingerprints are indexed by composite
keys of all but one of the bytes that must match. Within a composite key's list, pairs with too few
matching bytes are dropped, and the rest are verified by Hamming distance. Each task emits only
enough edges to connect the verified pairs.

With billions of fingerprints even these lists get long, so the last byte is added to the key too.
This affects only the cost, not which fingerprints are linked.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from spokeline.llm.shards import annotate, as_bytes
from spokeline.operators.components import connected_components, find_component_roots
from spokeline.operators.lookup import lookup, salted_join
from spokeline.storage import checkpoint_with_totals, spill

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FINGERPRINT_BYTES = 8
_SEED = 42
_TILE_KEY = ("positions", "shared", "tile")
# Limits on how much a task holds in memory at once.
_HASHES_PER_BATCH = 1 << 16
_LINKS_PER_BATCH = 1 << 20
# At this mean posting list size, comparing pairs costs about as much as shuffling a larger index.
_MAX_MEAN_LIST_SIZE = 256


def simhash_components(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Each
    connected component is identified by its smallest ``doc_id``. No link is missed.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Rows with a null
    id link other rows but never supply the component id, so a component of only such rows has a
    null id. Duplicate rows are preserved, other columns are ignored, and empty input gives an
    empty result.
    """
    fingerprints = spill(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    members = spill(link_fingerprints(fingerprints, max_distance))
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return salted_join(members, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per component of ``simhash_components``, with all columns unchanged.

    The row with the smallest id is kept, with nulls last. Ties are broken by the smaller text hash,
    then arbitrarily among rows with the same id and text.
    """
    join_keys = ["_id", "_text_hash"]
    keyed_docs = docs.select(struct("*"), "doc_id", xxhash64("text")).toDF(
        "_document", *join_keys
    )
    fingerprinted_docs = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    fingerprints = spill(
        fingerprinted_docs.select(
            "doc_id", xxhash64("text").alias("_text_hash"), "fingerprint"
        )
    )

    # Group by ``root`` so that components with only null ids stay distinct.
    members = (
        link_fingerprints(fingerprints, max_distance)
        .groupBy("root", "doc_id", "_text_hash")
        .count()
    )
    members = spill(members.withColumnRenamed("doc_id", "_id"))
    sort_key = struct(isnull("_id"), *join_keys)
    components = members.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.sum("count").alias("size")
    )
    duplicates = salted_join(members, components.where("size > 1"), ["root"])
    keep_flags = duplicates.select(
        *join_keys, (sort_key == col("first")).alias("_stays"), "count"
    )

    # Look up only rows to drop and duplicated representatives, so the rest skip deduplication.
    flagged_docs = lookup(
        keyed_docs,
        keep_flags.where("NOT _stays OR count > 1").drop("count"),
        join_keys,
        "left",
    )
    deduplicated_docs = flagged_docs.where("_stays").dropDuplicates(join_keys)
    return (
        flagged_docs.where("_stays IS NULL")
        .unionByName(deduplicated_docs)
        .select("_document.*")
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a 64-bit ``fingerprint`` of the bits set in more than half of a text's shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` words,
    or all the words of a shorter text, joined by spaces and hashed with XXH64 using seed 42.
    """

    def fingerprint_shard(texts: pa.Array) -> tuple:
        fingerprints = b"".join(
            _fingerprint(text, shingle_words) for text in as_bytes(texts)
        )
        return (np.frombuffer(fingerprints, np.int64),)

    return annotate(docs, ["text"], fingerprint_shard, "fingerprint bigint")


def link_fingerprints(
    df: DataFrame,
    max_distance: int,
    tile_size: int = 1024,
    key_bytes: int | None = None,
) -> DataFrame:
    """Add ``root``, the representative ``fingerprint`` of each row's connected component.

    ``df`` should already be materialized. Fingerprints are deduplicated before comparison. Posting
    lists longer than ``tile_size`` are split into blocks, and each pair of blocks forms a tile that
    any task can process. Fingerprints in a list share ``key_bytes`` bytes, which defaults to
    ``bytes_to_combine`` for the number of distinct fingerprints.
    """
    if not 0 <= max_distance <= _FINGERPRINT_BYTES - (key_bytes or 1):
        raise ValueError(
            f"Too few bytes are sure to agree at a distance of {max_distance} bits."
        )
    # The index is many times larger than the fingerprints, so Spark must not coalesce partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_fingerprints, totals = checkpoint_with_totals(
        df.select("fingerprint").distinct().repartition(num_partitions, "fingerprint"),
        size=count("*"),
    )
    key_bytes = key_bytes or bytes_to_combine(totals.size, max_distance)
    tiles = _assign_tiles(
        _build_index(distinct_fingerprints, max_distance, key_bytes), tile_size
    )
    sorted_tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)
    edges = sorted_tiles.mapInArrow(
        partial(_link_tiles, max_distance), "src bigint, dst bigint"
    )
    roots = connected_components(edges.distinct()).toDF("fingerprint", "root")
    joined = salted_join(df, roots, ["fingerprint"], "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def bytes_to_combine(num_fingerprints: int, max_distance: int) -> int:
    """Return the number of bytes in an index key.

    Use all but one of the bytes near duplicates must share, or all if posting lists would be long.
    """
    short_key_bytes = max(_FINGERPRINT_BYTES - max_distance - 1, 1)
    return (
        short_key_bytes
        if num_fingerprints <= _MAX_MEAN_LIST_SIZE * 256**short_key_bytes
        else _FINGERPRINT_BYTES - max_distance
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(8 * _FINGERPRINT_BYTES, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, len(bit_counts)).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _build_index(
    fingerprints: DataFrame, max_distance: int, key_bytes: int
) -> DataFrame:
    """Index each fingerprint by its ``shared`` bytes at several combinations of ``positions``.

    Near duplicates differ in at most ``max_distance`` bytes, so they match in at least
    ``key_bytes`` of any ``key_bytes + max_distance`` positions.
    """
    masks = [
        int.from_bytes(
            bytes(
                0xFF * (position in key_positions)
                for position in range(_FINGERPRINT_BYTES)
            ),
            signed=True,
        )
        for key_positions in combinations(range(key_bytes + max_distance), key_bytes)
    ]
    keys = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    return fingerprints.select(
        posexplode(keys).alias("positions", "shared"), "fingerprint"
    )


def _assign_tiles(index: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each entry to every ``tile`` pairing its block with a block of its posting list."""
    key_cols = ["positions", "shared"]
    block_counts = index.groupBy(*key_cols).agg(
        ceil(count("*") / tile_size).alias("blocks")
    )
    entries = lookup(index, block_counts.where("blocks > 1"), key_cols, "left").fillna(
        {"blocks": 1}
    )
    block = pmod(xxhash64("fingerprint"), "blocks")
    other_block = col("other")
    replicated = entries.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    tile = least(block, other_block) * col("blocks") + greatest(block, other_block)
    return replicated.select(*key_cols, tile.alias("tile"), "fingerprint")


def _link_tiles(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's edges, buffering a batch's last tile since it may continue in the next."""
    pending = np.empty((0, len(_TILE_KEY) + 1), np.int64)
    for batch in batches:
        entries = np.vstack([pending, np.column_stack(batch.columns)])
        tile_ids = np.cumsum(
            np.append(False, (entries[1:, :-1] != entries[:-1, :-1]).any(axis=1))
        )
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        yield _spanning_links(
            entries[:last_tile_start, -1], tile_ids[:last_tile_start], max_distance
        )
        pending = entries[last_tile_start:]
    yield _spanning_links(pending[:, -1], np.zeros(len(pending)), max_distance)


def _spanning_links(
    fingerprints: np.ndarray, tile_ids: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of near duplicates within tiles, with at most one edge per source."""
    nodes, entry_node_ids = np.unique(fingerprints, return_inverse=True)
    node_ids = np.arange(len(nodes))
    edges = [np.stack([node_ids, node_ids])]
    num_buffered = 0
    for pairs in _find_near_pairs(
        fingerprints.astype(np.uint64), tile_ids, max_distance
    ):
        edges.append(entry_node_ids[pairs])
        num_buffered += pairs.shape[1]
        if num_buffered > _LINKS_PER_BATCH:
            edges = [
                np.stack(
                    [node_ids, find_component_roots(len(nodes), *np.hstack(edges))]
                )
            ]
            num_buffered = 0
    roots = find_component_roots(len(nodes), *np.hstack(edges))
    is_non_root = roots != node_ids
    return pa.record_batch(
        {"src": nodes[is_non_root], "dst": nodes[roots[is_non_root]]}
    )


def _find_near_pairs(
    fingerprints: np.ndarray, tile_ids: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of near duplicates, comparing each tile's entries at increasing offsets."""
    tile_ends = np.searchsorted(tile_ids, tile_ids, "right")
    indices, offset = np.arange(len(fingerprints)), 1
    while len(indices := indices[indices + offset < tile_ends[indices]]):
        diff_bits = fingerprints[indices] ^ fingerprints[indices + offset]
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= _FINGERPRINT_BYTES - max_distance)
        matches = indices[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        yield np.stack([matches, matches + offset])
        offset += 1
