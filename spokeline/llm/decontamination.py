"""Benchmark decontamination: detect and remove test set passages from training documents.

Each document shard is tokenized and FM-indexed on the executor that reads it, then searched for
benchmark phrases. The documents are never shuffled.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, octet_length, pmod, xxhash64, zeroifnull

from spokeline.llm.fm_index import PADDING, FmIndex
from spokeline.llm.shards import (
    SHARD_SIZE,
    annotate,
    as_bytes,
    lengths_to_offsets,
    ranges,
)
from spokeline.llm.words import TokenizedTexts, merge_spans
from spokeline.storage import ManagedFolders, read_with_schema_of, create_scratch_folder

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_OUTPUT_SCHEMA = f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}, clean_text string"


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    block_bytes: int = 4 << 20,
    shard_bytes: int = SHARD_SIZE,
) -> DataFrame:
    """Annotate and remove all phrases that match a ``benchmark`` item (``item_id``, ``text``).

    A phrase is ``ngram_size`` consecutive words of an item, or the whole item if it is shorter.
    Tokenization follows ``tokenize_words``, so ASCII case and punctuation are ignored. Adds:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings;
    - ``spans``: the matched words as merged, zero-based ranges from ``start`` to ``end``
      (exclusive);
    - ``clean_text``: the text with these spans removed.

    Null and empty texts in either input have no words, and a null text stays null. Items with a
    null id are matched but omitted from ``item_ids``. All documents are returned, including
    duplicates, and existing columns with the names above are overwritten. An empty benchmark
    produces no matches.

    The benchmark is split by size and broadcast in blocks of about ``block_bytes``, with one pass
    over the documents per block. At most two scratch copies of the documents exist at a time,
    regardless of the block count. Each index covers whole texts totalling about ``shard_bytes``.
    """
    spark = docs.sparkSession
    items = benchmark.select(col("item_id").cast("string"), "text")
    items = items.dropna(subset="text").distinct()
    item_bytes = octet_length("text") + zeroifnull(octet_length("item_id"))
    num_blocks = (items.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes + 1

    match_cols = {
        "item_ids": array().cast("array<string>"),
        "spans": array().cast(_SPANS_TYPE),
    }
    annotated_df = docs.drop(*match_cols).withColumns(match_cols)
    checkpoints, folder = ManagedFolders(), None
    for block_idx in range(num_blocks):
        if block_idx:
            checkpoint_df = annotated_df.drop("clean_text")
            previous_folder = folder
            folder = create_scratch_folder(spark, "marked")
            checkpoints.write(checkpoint_df, folder)
            checkpoints.remove_among(spark, [previous_folder])
            annotated_df = read_with_schema_of(checkpoint_df, folder)
        block = items.where(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_idx
        ).collect()
        phrase_index = spark.sparkContext.broadcast(
            _build_phrase_index(block, ngram_size)
        )
        search_fn = partial(_search_shard, phrase_index)
        annotated_df = annotate(
            annotated_df, ["text", *match_cols], search_fn, _OUTPUT_SCHEMA, shard_bytes
        )
    return annotated_df


def _build_phrase_index(
    items: Sequence[tuple[str | None, str]], ngram_size: int
) -> tuple:
    """Return the vocabulary, distinct phrases as rows of token codes, and item ids per phrase."""
    tokens = TokenizedTexts([text.encode() for _, text in items])
    phrase_counts = np.where(
        tokens.counts > 0, np.maximum(tokens.counts - ngram_size + 1, 1), 0
    )
    item_indices = np.repeat(np.arange(len(items)), phrase_counts)
    positions = ranges(tokens.bounds[1:] - phrase_counts, phrase_counts)[
        :, None
    ] + np.arange(1 - ngram_size, 1)
    in_bounds = positions >= tokens.bounds[item_indices, None]
    padded = np.where(in_bounds, tokens.codes[positions * in_bounds], PADDING)

    phrases, inverse, counts = np.unique(
        padded, axis=0, return_inverse=True, return_counts=True
    )
    ids = pa.array([item_id for item_id, _ in items], pa.string())
    ids_by_phrase = pa.LargeListArray.from_arrays(
        lengths_to_offsets(counts), ids.take(item_indices[np.argsort(inverse)])
    )
    return tokens.vocabulary, phrases, ids_by_phrase


def _search_shard(
    block: Broadcast, texts: pa.Array, known_ids: pa.Array, known: pa.Array
) -> tuple:
    """Search a shard for one block's phrases and merge the matches with those of earlier blocks."""
    vocabulary, phrases, ids_by_phrase = block.value
    tokens = TokenizedTexts(as_bytes(texts))
    matched_phrases, starts = _find_occurrences(tokens, vocabulary, phrases)
    ends = starts + (phrases[matched_phrases] != PADDING).sum(axis=1)

    new_ids = defaultdict(set)
    text_indices, phrase_indices = np.divmod(
        np.unique(tokens.text_of(starts) << 32 | matched_phrases), 1 << 32
    )
    for text_idx, ids in zip(text_indices.tolist(), ids_by_phrase.take(phrase_indices)):
        new_ids[text_idx].update(ids.as_py())
    item_ids = known_ids.to_pylist()
    for text_idx, ids in new_ids.items():
        item_ids[text_idx] = sorted(ids.union(item_ids[text_idx]) - {None})

    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    spans = [
        [(span["start"], span["end"]) for span in row] for row in known.to_pylist()
    ]
    for text_idx, (lo, hi) in enumerate(
        pairwise(np.searchsorted(starts, tokens.bounds))
    ):
        if lo < hi:
            new_spans = (
                np.column_stack([starts[lo:hi], ends[lo:hi]]) - tokens.bounds[text_idx]
            )
            spans[text_idx] = list(
                zip(*merge_spans(*np.vstack([new_spans, *spans[text_idx]]).T))
            )

    n_hit = [sum(end - start for start, end in row) for row in spans]
    return tokens.counts, n_hit, item_ids, spans, tokens.without(spans, texts.is_null())


def _find_occurrences(
    tokens: TokenizedTexts, vocabulary: pa.Array, phrases: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase index and starting word position of each match in a shard."""
    # Append a unique terminator to each text so that no phrase matches across text boundaries.
    unknown_code = len(tokens.vocabulary)
    terminators = unknown_code + 1 + np.arange(len(tokens.counts))
    index = FmIndex(
        np.insert(tokens.codes, tokens.bounds[1:], terminators),
        int(terminators[-1]) + 1,
    )

    codes = (
        pc.index_in(vocabulary, tokens.vocabulary).fill_null(unknown_code).to_numpy()
    )
    first_rows, counts = index.search(np.append(codes, PADDING)[phrases])
    positions = index.locate(ranges(first_rows, counts))
    terminator_positions = tokens.bounds[1:] + np.arange(len(terminators))
    starts = positions - np.searchsorted(terminator_positions, positions)
    return np.repeat(np.arange(len(phrases)), counts), starts
