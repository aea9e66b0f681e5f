"""Build candidate anchors for alignment from the short seeds shared by pairs of texts.

Most pairs share no passage, so every step is vectorized over arrays of pairs. A packed position
holds a pair's row index in the upper 32 bits and a start offset in one of its texts in the lower
32. Each pair has ``matches``, each listing a seed's start offsets on one page of the text and one
page of the source, and the ``known`` spans of the text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from spokeline.llm.excerpts import Excerpts
from spokeline.llm.seeds import SeedThreshold
from spokeline.llm.shards import lengths_to_offsets, flattened, ranges
from spokeline.llm.words import merge_spans

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_START_MASK = 0xFFFFFFFF
_SCREENED_AT_ONCE = 200_000
_PAIRED_AT_ONCE = 1_000_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def filter_candidate_pairs(
    threshold: SeedThreshold, pairs: pa.Table, excerpts: Excerpts, spare: int
) -> Iterator[pa.Table]:
    """Yield batches of pairs whose source contains enough of the text's words around some seed.

    The ``text`` and ``source`` columns hold each document's index in ``excerpts``.
    """
    rows, *_ = _flatten_matches(pairs)
    batches = _split_into_batches(
        pairs, np.bincount(rows) * 4 * threshold.min_words, _SCREENED_AT_ONCE
    )
    masks = [
        _has_enough_shared_words(threshold, batch, excerpts, spare) for batch in batches
    ]
    pairs = pairs.filter(np.concatenate(masks))
    if len(pairs):
        rows, (_, sizes), (_, source_sizes) = _flatten_matches(pairs)
        weights = np.bincount(rows, sizes * source_sizes) + 16 * threshold.min_words
        yield from _split_into_batches(pairs, weights, _PAIRED_AT_ONCE)


def bundle_anchors(
    threshold: SeedThreshold, pairs: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group anchors from seed-dense regions into bundles that are close in both texts.

    Returns each bundle's pair index, its size, and the anchors (one per column), sorted by bundle
    and then by position.
    """
    rows, (starts, sizes), (source_starts, source_sizes) = _flatten_matches(pairs)
    text_pos, source_pos = (
        rows.repeat(sizes) << 32 | starts,
        rows.repeat(source_sizes) << 32 | source_starts,
    )
    positions, inverse = np.unique(text_pos, return_inverse=True)
    # Seeds in known passages were excluded from the join, so assume the source contains them all.
    covered = _find_nearby_covered_seeds(
        threshold, pairs["known"].combine_chunks(), positions
    )
    positions, merged_inverse = np.unique(
        np.append(positions, covered), return_inverse=True
    )
    is_uncovered = np.ones(len(positions), bool)
    is_uncovered[merged_inverse[len(merged_inverse) - len(covered) :]] = False
    is_dense = threshold.crowded(positions, is_uncovered)
    text_idx = np.flatnonzero(is_dense[merged_inverse[inverse]])
    is_near_known = np.isin(source_pos >> 32, positions[is_dense & ~is_uncovered] >> 32)
    positions, inverse = np.unique(source_pos, return_inverse=True)
    source_idx = np.flatnonzero(threshold.crowded(positions)[inverse] | is_near_known)

    bounds = source_idx.searchsorted(lengths_to_offsets(source_sizes))
    match_idx = np.arange(len(rows)).repeat(sizes)[text_idx]
    counts = np.diff(bounds)[match_idx]
    source_starts = source_starts[source_idx][ranges(bounds[match_idx], counts)]
    text_pos, source_starts, lengths = _merge_into_anchors(
        text_pos[text_idx], counts, source_starts, threshold.size
    )
    span_ids = [
        merge_spans(pos, pos + lengths + threshold.reach)[1].searchsorted(pos)
        for pos in (text_pos, text_pos & ~_START_MASK | source_starts)
    ]
    bundle_keys = span_ids[0] << 32 | span_ids[1]
    order = np.lexsort((source_starts, text_pos, bundle_keys))
    bundle_starts = np.flatnonzero(np.diff(bundle_keys[order], prepend=-1))
    anchors = np.array([text_pos & _START_MASK, source_starts, lengths])[:, order]
    return (
        text_pos[order[bundle_starts]] >> 32,
        np.diff(bundle_starts, append=len(order)),
        anchors,
    )


def in_dense_shared_bigrams(
    threshold: SeedThreshold,
    words: np.ndarray,
    rows: np.ndarray,
    source: np.ndarray,
    source_rows: np.ndarray,
) -> np.ndarray:
    """Flag words that start a bigram in a dense cluster of bigrams shared with the row's source."""

    def hash_bigrams(
        words: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        idx = np.flatnonzero(rows[:-1] == rows[1:])
        bigrams = words[idx].astype(np.uint64) << 32 | words[idx + 1]
        return idx, bigrams + rows[idx].astype(np.uint64) * _HASH_MULTIPLIER

    (idx, keys), source_keys = hash_bigrams(words, rows), np.sort(
        hash_bigrams(source, source_rows)[1]
    )
    idx = (
        idx[source_keys.take(source_keys.searchsorted(keys), mode="clip") == keys]
        if len(source_keys)
        else idx[:0]
    )
    is_dense = np.zeros(len(words), bool)
    is_dense[idx] = threshold.crowded(rows[idx] << 32 | idx)
    return is_dense


def _flatten_matches(pairs: pa.Table) -> tuple:
    """Return each match's pair index and, per side, the flattened starts and counts per match."""
    matches = pairs["matches"].combine_chunks()
    rows = np.arange(len(pairs)).repeat(matches.value_lengths().to_numpy())
    sides = map(flattened, matches.flatten().flatten())
    return rows, *(
        (starts.astype(np.int64), np.diff(offsets)) for starts, offsets in sides
    )


def _split_into_batches(
    pairs: pa.Table, weights: np.ndarray, batch_weight: int
) -> Iterator[pa.Table]:
    batch_starts = np.flatnonzero(np.diff(weights.cumsum() // batch_weight, prepend=-1))
    return map(pairs.slice, batch_starts, np.diff(batch_starts, append=len(pairs)))


def _has_enough_shared_words(
    threshold: SeedThreshold, pairs: pa.Table, excerpts: Excerpts, spare: int
) -> np.ndarray:
    """Flag pairs that may share enough words around a seed to form a passage.

    A passage starts and ends on words found in its source, and each missing word costs one edit.
    """
    rows, (starts, sizes), _ = _flatten_matches(pairs)
    texts = pairs["text"].to_numpy()
    sources = pairs["source"].to_numpy()
    seed_words = threshold.size
    min_words = threshold.min_words
    first_idx = lengths_to_offsets(sizes)[:-1]
    ends = np.maximum.reduceat(starts, first_idx) + seed_words
    spans = excerpts.around(texts[rows], starts[first_idx], ends, spare)
    span_starts, span_ends = merge_spans(*(rows << 32 | bound for bound in spans))
    span_rows = span_starts >> 32
    lengths = span_ends - span_starts
    words = excerpts.words[
        ranges(excerpts.index(texts[span_rows], span_starts & _START_MASK), lengths)
    ]
    in_source = excerpts.may_hold(sources[span_rows].repeat(lengths), words)
    span_ids = span_starts.searchsorted(rows << 32 | starts[first_idx], "right") - 1
    seeds = starts + (lengths_to_offsets(lengths)[:-1] - (span_starts & _START_MASK))[
        span_ids
    ].repeat(sizes)
    for offset in range(seed_words):
        in_source[seeds + offset] = True

    # Track the remaining edit budget. A large drop between spans stops a window from crossing them.
    gains = in_source - threshold.min_similarity
    budget = gains.cumsum() - (np.arange(len(span_starts)) * (len(words) + 1.0)).repeat(
        lengths
    )
    prefix_min = np.minimum.accumulate(np.where(in_source, budget - gains, np.inf))
    suffix_max = np.maximum.accumulate(np.where(in_source, budget, -np.inf)[::-1])[
        ::-1
    ][min_words - 1 :]
    windows = np.flatnonzero(suffix_max > prefix_min[: len(suffix_max)] - 1e-3)
    in_window = windows.searchsorted(seeds + 1) > windows.searchsorted(
        seeds - min_words + 1
    )
    return np.bincount(rows.repeat(sizes)[in_window], minlength=len(pairs)) > 0


def _find_nearby_covered_seeds(
    threshold: SeedThreshold, known_spans: pa.Array, positions: np.ndarray
) -> np.ndarray:
    """Return packed positions of seeds near ``positions`` that are fully covered by known spans."""
    rows = np.arange(len(known_spans)).repeat(
        known_spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = merge_spans(
        *(rows << 32 | flattened(known_spans.flatten())[0].reshape(-1, 2).T)
    )
    window_starts, window_ends = merge_spans(
        positions - threshold.reach, positions + threshold.reach
    )
    nearby = ranges(window_starts, window_ends - window_starts)
    return nearby[
        nearby + threshold.size
        <= np.append(window_starts[0], ends)[starts.searchsorted(nearby, "right")]
    ]


def _merge_into_anchors(
    text_pos: np.ndarray, counts: np.ndarray, source_starts: np.ndarray, seed_words: int
) -> tuple:
    """Merge consecutive seeds into anchors and return their positions, source starts and lengths.

    ``counts`` gives the number of ``source_starts`` for each packed position in ``text_pos``.
    """
    positions, inverse = np.unique(text_pos, return_inverse=True)
    # Compress positions to ranks that preserve adjacency, leaving room to pack in the offsets.
    ranks = np.minimum(np.diff(positions, prepend=positions[:1]), 2).cumsum()
    starts = ranks[inverse].repeat(counts)
    keys = np.sort(source_starts - starts << 32 | starts)
    run_starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 2) > 1)
    offsets, starts = np.divmod(keys[run_starts], 1 << 32)
    lengths = np.diff(run_starts, append=len(keys)) + seed_words - 1
    return positions[ranks.searchsorted(starts)], starts + offsets, lengths
