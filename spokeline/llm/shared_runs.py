"""Find regions with enough shared word n-grams to be a passage, and keys to pair them on.

A corpus has as many n-grams (runs) as words, so one row per n-gram would be many times its size.
Instead they are shuffled in compressed packs of a few bytes per n-gram: first by hash, to find
which are shared and how often, and then the shared ones by document.

A copied passage retains many n-grams of its source. In both texts, the rarest of these lies among
that many n-grams that are at least as frequent (the prefix filter of Chaudhuri et al., 2006). Such
n-grams add their signature (``mark``) to nearby pages, which are fixed-size blocks of words. Two
pages with no signature in common share no passage. N-grams that occur in the same documents have
the same signature, so a copied span needs only a few.
"""

from __future__ import annotations

import math
import sys
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, pmod, row_number, zeroifnull
from pyspark.sql.types import StructType

from spokeline.llm.seeds import SEED_COLUMNS, SeedThreshold, winnowed_seeds
from spokeline.llm.shards import (
    annotate,
    lengths_to_offsets,
    flattened,
    map_shards,
    ranges,
)
from spokeline.llm.words import merge_spans
from spokeline.operators.lookup import lookup, get_rows_per_task
from spokeline.storage import checkpoint

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Texts with the same id are numbered from 0, which compresses far better than their hashes.
_POSITION_FIELDS = [("doc_id", "<i8"), ("variant", "<i4"), ("start", "<i4")]
_RUN_DTYPE = np.dtype([*_POSITION_FIELDS, ("hash", "<u4")])
_SHARED_RUN_DTYPE = np.dtype(
    [*_POSITION_FIELDS, ("seed", "<i8"), ("mark", "<u4"), ("held", "u1")]
)
_EARLIER, _LATER = 1, 2
_PACKS_SCHEMA = "bucket bigint, pack binary"
_PAGES_SCHEMA = (
    "is_open boolean, page int, runs array<struct<seed: bigint, starts: array<int>>>, "
    "marks array<int>"
)
_PAGE_BITS = 6
# Number of low signature bits that hash an n-gram's document ids. The rest hold its log frequency.
_HOLDER_BITS = 24
_MIN_BYTES_PER_WORD = 2
# An n-gram frequent enough to fill one task appears about this many times in the hot-key sample.
_PROBES_PER_TASK = 2000
_PRIME, _MULTIPLIER = 2**31 - 1, 1_583_458_089


def find_dense_pages(
    threshold: SeedThreshold, texts: DataFrame, text_bytes: int, known_spans: DataFrame
) -> DataFrame:
    """Return the n-grams (``runs``) in densely shared regions by ``doc_id``, ``version``, ``page``.

    Rows with ``is_open`` set list n-grams that occur in an earlier document and are not covered by
    ``known_spans``. The other rows list n-grams that occur in a later document. Where a passage
    retains an n-gram of its source, the two rows have a signature in common in ``marks``.
    """
    spark = texts.sparkSession
    key_cols = ["doc_id", "version"]
    variant = row_number().over(Window.partitionBy("doc_id").orderBy("version")) - 1
    variants = checkpoint(
        texts.select(*key_cols).distinct().withColumn("variant", variant)
    )
    num_tasks = math.ceil(text_bytes / _MIN_BYTES_PER_WORD / get_rows_per_task(spark))
    buckets = max(num_tasks, spark.sparkContext.defaultParallelism)
    hot = _find_hot_hashes(texts, threshold.size)

    variant_texts = lookup(texts, variants.where("variant > 0"), key_cols, "left")
    variant_texts = variant_texts.select(
        "text", "doc_id", zeroifnull("variant").alias("variant")
    )
    run_packs = map_shards(
        variant_texts, partial(_pack_runs, threshold.size, buckets, hot), _PACKS_SCHEMA
    )
    shared_packs = run_packs.groupBy("bucket").applyInArrow(
        lambda packs: _pack_shared(buckets, hot, packs), _PACKS_SCHEMA
    )

    doc_bucket = _doc_bucket(pmod(col("doc_id").cast("bigint"), _PRIME), buckets)
    docs = variants.join(known_spans, key_cols, "left").withColumn("bucket", doc_bucket)
    schema = StructType(
        docs.select(*key_cols).schema.fields + StructType.fromDDL(_PAGES_SCHEMA).fields
    )
    cogrouped = shared_packs.groupBy("bucket").cogroup(docs.groupBy("bucket"))
    return cogrouped.applyInArrow(
        lambda packs, bucket_docs: _list_pages(threshold, packs, bucket_docs), schema
    )


def _doc_bucket(remainder, buckets: int):
    """Return a document's bucket from its id modulo ``_PRIME``, given as a column or an array."""
    return remainder * _MULTIPLIER % _PRIME % buckets


def _find_hot_hashes(texts: DataFrame, size: int) -> np.ndarray:
    """Estimate which n-grams are too frequent for one bucket.

    Sampling error does not affect which passages are found.
    """
    rows_per_task = get_rows_per_task(texts.sparkSession)
    fraction = min(_PROBES_PER_TASK / rows_per_task, 1.0)
    sample = texts.select("text").sample(fraction, seed=0)
    sample_seeds = annotate(
        sample, ["text"], partial(winnowed_seeds, size, 1), SEED_COLUMNS
    )
    counts = sample_seeds.select(explode("seeds").alias("seed")).groupBy("seed").count()
    hot_rows = counts.where(col("count") > fraction * rows_per_task / 2).collect()
    return (np.array([row.seed for row in hot_rows], np.int64) >> 32).astype(np.uint32)


def _pack_runs(
    size: int, buckets: int, hot: np.ndarray, texts: pa.Array, *keys: pa.Array
) -> pa.Table:
    (seeds, offsets), (starts, _) = map(flattened, winnowed_seeds(size, 1, texts))
    doc_keys = (np.repeat(key.to_numpy(), np.diff(offsets)) for key in keys)
    runs = np.rec.fromarrays([*doc_keys, starts, seeds >> 32], _RUN_DTYPE)
    bucket_ids = (seeds & 0xFFFFFFFF) * buckets >> 32
    is_hot = np.isin(runs["hash"], hot)
    bucket_ids[is_hot] = _doc_bucket(runs["doc_id"][is_hot] % _PRIME, buckets)
    return _pack_records(runs, bucket_ids)


def _pack_shared(buckets: int, hot: np.ndarray, packs: pa.Table) -> pa.Table:
    """Repack the n-grams that occur in multiple documents by document bucket.

    Hot n-grams are treated as occurring in every document.
    """
    runs = _unpack_records(packs, _RUN_DTYPE)
    sort_keys = np.sort(
        runs["hash"].astype(np.uint64) << 32 | np.arange(len(runs), dtype=np.uint64)
    )
    hashes = (sort_keys >> 32).astype(np.int64)
    group_starts = np.flatnonzero(np.diff(hashes, prepend=-1))
    group_sizes = np.diff(group_starts, append=len(runs))
    is_repeated = (group_sizes > 1) | np.isin(hashes[group_starts], hot)
    group_starts = group_starts[is_repeated]
    group_sizes = group_sizes[is_repeated]
    shifted_indices = (sort_keys[ranges(group_starts, group_sizes)] << 32).view(
        np.int64
    )
    sort_keys = np.sort(
        shifted_indices | np.arange(len(group_sizes)).repeat(group_sizes)
    )
    runs = runs.take(sort_keys >> 32)
    hashes = hashes[group_starts]
    group_ids = sort_keys & 0xFFFFFFFF

    doc_ids = runs["doc_id"].copy()
    min_doc_ids, max_doc_ids, doc_set_hashes = np.zeros((3, len(hashes)), np.int64)
    min_doc_ids[group_ids] = max_doc_ids[group_ids] = doc_ids
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    np.maximum.at(max_doc_ids, group_ids, doc_ids)
    np.add.at(
        doc_set_hashes,
        group_ids,
        (doc_ids % _PRIME * _MULTIPLIER % _PRIME + 1) ** 2 % _PRIME,
    )
    log_frequencies = np.minimum(8 * np.log2(group_sizes), 255).astype(np.int64)
    seeds = np.int64(packs["bucket"][0].as_py() + 1 << 32) + hashes

    is_hot = np.isin(hashes, hot)
    seeds[is_hot], doc_set_hashes[is_hot], log_frequencies[is_hot] = (
        hashes[is_hot],
        hashes[is_hot],
        255,
    )
    signatures = log_frequencies << _HOLDER_BITS | doc_set_hashes % (1 << _HOLDER_BITS)
    shared_indices = np.flatnonzero(((min_doc_ids < max_doc_ids) | is_hot)[group_ids])
    runs = runs.take(shared_indices)
    doc_ids = doc_ids[shared_indices]
    group_ids = group_ids[shared_indices]
    shared_flags = (doc_ids > min_doc_ids[group_ids]) * _EARLIER | (
        doc_ids < max_doc_ids[group_ids]
    ) * _LATER
    shared_flags[is_hot[group_ids]] = _EARLIER | _LATER
    columns = (
        doc_ids,
        runs["variant"],
        runs["start"],
        seeds[group_ids],
        signatures[group_ids],
        shared_flags,
    )
    return _pack_records(
        np.rec.fromarrays(columns, _SHARED_RUN_DTYPE),
        _doc_bucket(doc_ids % _PRIME, buckets),
    )


def _list_pages(threshold: SeedThreshold, packs: pa.Table, docs: pa.Table) -> pa.Table:
    """Build the dense page rows for one document bucket.

    Positions encode the document's row index in the upper 32 bits and a word offset in the lower.
    """
    docs = docs.sort_by([("doc_id", "ascending"), ("variant", "ascending")])
    runs = _unpack_records(packs, _SHARED_RUN_DTYPE)
    run_doc_indices = (
        np.searchsorted(docs["doc_id"].to_numpy(), runs["doc_id"]) + runs["variant"]
    )
    positions, first_indices = np.unique(
        run_doc_indices << 32 | runs["start"], return_index=True
    )
    runs = runs.take(first_indices)

    known_spans = docs["known"].combine_chunks()
    spans = flattened(known_spans.flatten())[0].reshape(-1, 2).T
    span_doc_indices = known_spans.value_parent_indices().to_numpy().astype(np.int64)
    starts, ends = merge_spans(*(span_doc_indices << 32 | spans))
    is_open = (
        positions + threshold.size
        > np.append(0, ends)[np.searchsorted(starts, positions, "right")]
    )

    copy_indices, source_indices = (
        np.flatnonzero(runs["held"] & flag) for flag in (_EARLIER, _LATER)
    )
    copy_indices = copy_indices[
        threshold.crowded(positions[copy_indices], is_open[copy_indices])
    ]
    source_indices = source_indices[threshold.crowded(positions[source_indices])]

    def build_pages(
        dense_indices: np.ndarray, output_indices: np.ndarray, are_open: bool
    ) -> pa.Table:
        page_ids, page_runs = _runs_by_page(
            positions[output_indices], runs["seed"][output_indices]
        )
        rare_indices = dense_indices[
            threshold.rarest(
                positions[dense_indices], runs["mark"][dense_indices] >> _HOLDER_BITS
            )
        ]
        signatures = _marks_around(
            page_ids,
            positions[rare_indices],
            runs["mark"][rare_indices],
            threshold.reach,
        )
        doc_indices, page_numbers = np.divmod(page_ids, 1 << 32 - _PAGE_BITS)
        key_columns = {
            name: docs[name].take(doc_indices) for name in ("doc_id", "version")
        }
        page_columns = {
            "is_open": np.full(len(doc_indices), are_open),
            "page": page_numbers.astype(np.int32),
        }
        return pa.table(
            key_columns | page_columns | {"runs": page_runs, "marks": signatures}
        )

    tables = build_pages(
        copy_indices, copy_indices[is_open[copy_indices]], True
    ), build_pages(source_indices, source_indices, False)
    return pa.concat_tables(tables)


def _runs_by_page(
    positions: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the page ids of the positions, and each page's distinct seeds with their starts."""
    order = np.lexsort((seeds, positions >> _PAGE_BITS))
    positions, seeds = positions[order], seeds[order]
    page_ids = positions >> _PAGE_BITS
    group_starts = np.flatnonzero(
        np.diff(page_ids, prepend=-1) | np.diff(seeds, prepend=-1)
    )
    starts = _to_list_array(group_starts, positions.astype(np.int32))
    runs = pa.StructArray.from_arrays([seeds[group_starts], starts], ["seed", "starts"])
    unique_page_ids, group_starts = np.unique(page_ids[group_starts], return_index=True)
    return unique_page_ids, _to_list_array(group_starts, runs)


def _marks_around(
    page_ids: np.ndarray, positions: np.ndarray, signatures: np.ndarray, radius: int
) -> pa.Array:
    """Return the distinct signatures within ``radius`` words of each page, rounded up to pages."""
    signature_pages, page_indices = np.unique(
        positions >> _PAGE_BITS, return_inverse=True
    )
    entries = _deduplicate_sorted(page_indices << 32 | signatures)
    entry_pages = signature_pages[entries >> 32]
    page_radius = math.ceil(radius / (1 << _PAGE_BITS))
    starts, ends = np.searchsorted(
        entry_pages, [page_ids - page_radius, page_ids + page_radius + 1]
    )
    row_indices = np.repeat(np.arange(len(page_ids)), ends - starts)
    entries = _deduplicate_sorted(
        row_indices << 32 | entries[ranges(starts, ends - starts)] & 0xFFFFFFFF
    )
    starts = np.searchsorted(entries >> 32, np.arange(len(page_ids)))
    return _to_list_array(starts, entries.astype(np.int32))


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _to_list_array(starts: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def _pack_records(records: np.ndarray, bucket_ids: np.ndarray) -> pa.Table:
    """Compress records into one pack per bucket, with bytes delta-encoded in column-major order."""
    sort_keys = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids)))
    bucket_starts = np.flatnonzero(np.diff(sort_keys >> 32, prepend=-1))
    record_bytes = np.frombuffer(
        records.take(sort_keys & 0xFFFFFFFF), np.uint8
    ).reshape(-1, records.itemsize)
    deltas = record_bytes - np.roll(record_bytes, 1, axis=0)
    deltas[bucket_starts] = record_bytes[bucket_starts]
    compress = zstandard.ZstdCompressor(level=1).compress
    chunks = (
        deltas[start:end]
        for start, end in pairwise([*bucket_starts.tolist(), len(deltas)])
    )
    packs = pa.array([compress(chunk.T.ravel()) for chunk in chunks], pa.binary())
    return pa.table({"bucket": sort_keys[bucket_starts] >> 32, "pack": packs})


def _unpack_records(packs: pa.Table, dtype: np.dtype) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = [
        np.frombuffer(decompress(pack), np.uint8) for pack in packs["pack"].to_pylist()
    ]
    offsets = lengths_to_offsets([len(chunk) // dtype.itemsize for chunk in chunks])
    record_bytes = np.empty((offsets[-1], dtype.itemsize), np.uint8)
    for chunk, (start, end) in zip(chunks, pairwise(offsets)):
        chunk.reshape(dtype.itemsize, -1).cumsum(
            axis=1, dtype=np.uint8, out=record_bytes[start:end].T
        )
    return record_bytes.ravel().view(dtype)
