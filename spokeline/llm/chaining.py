"""Align passages between two texts by collinear chaining and extension of their shared seeds."""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from operator import ne
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Chain penalty per skipped word in either text. Each anchor word scores 1.
GAP_COST = 0.125
# X-drop thresholds: extension stops once it falls this many edits below its best score. The limit
# is higher between two anchors, where the texts are known to match again.
_PATIENCE_AT_ENDS, _PATIENCE_IN_GAPS = 4, 12
# Batch size for prefiltering anchors, and the fixed-point scale for edits (counted in eighths).
_ANCHORS_AT_ONCE, _EDIT = 16_384, np.int16(8)
_HASH_BASE = 0x9E3779B97F4A7C15
# Repetitive text produces the same few alignment subproblems many times, so results are cached.
_ENDPOINT_CACHE_SIZE = 2048


class Anchor(NamedTuple):
    """An ungapped run of words at ``start`` in a text and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def similarity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class _MaxFenwickTree:
    """Fenwick tree for prefix maximum queries over entries that only increase (Fenwick, 1994)."""

    def __init__(self, size: int, default: tuple):
        self._tree = [default] * (size + 1)
        self._nothing = default

    def offer(self, place: int, entry: tuple) -> None:
        place += 1
        while place < len(self._tree):
            self._tree[place] = max(self._tree[place], entry)
            place += place & -place

    def best_of_first(self, prefix_len: int) -> tuple:
        best = self._nothing
        while prefix_len:
            best = max(best, self._tree[prefix_len])
            prefix_len -= prefix_len & -prefix_len
        return best


def build_anchors(
    matches: Iterable[tuple[int, int]], seed_words: int, spacing: int
) -> list[Anchor]:
    """Merge seeds on the same diagonal and at most ``spacing`` words apart into anchors."""
    runs: list[list[int]] = []
    for offset, start in sorted(
        (source_start - start, start) for start, source_start in matches
    ):
        if runs and runs[-1][0] == offset and start - runs[-1][2] <= spacing:
            runs[-1][2] = start
        else:
            runs.append([offset, start, start])
    return sorted(
        Anchor(first, first + offset, last - first + seed_words)
        for offset, first, last in runs
    )


def chain_anchors(anchors: Sequence[Anchor]) -> Iterator[list[Anchor]]:
    """Split sorted anchors into collinear chains, yielding the highest-scoring chain first.

    The gap cost is additive over the two texts, so an anchor's best predecessor is a maximum over
    the anchors that end before it in both. A sweep handles one text and a Fenwick tree the other.
    """
    if all(start + length > anchors[-1].start for start, _, length in anchors):
        yield from (
            [anchor] for anchor in sorted(anchors, key=lambda anchor: -anchor.length)
        )
        return
    source_ends = sorted({anchor.source_start + anchor.length for anchor in anchors})
    tree = _MaxFenwickTree(len(source_ends), (0.0, -1))
    pending = sorted(
        range(len(anchors)), key=lambda i: -(anchors[i].start + anchors[i].length)
    )
    scores, predecessors = [], []
    for anchor in anchors:
        while (prev := anchors[pending[-1]]).start + prev.length <= anchor.start:
            idx = pending.pop()
            source_end = prev.source_start + prev.length
            adjusted_score = scores[idx] + GAP_COST * (
                prev.start + prev.length + source_end
            )
            tree.offer(bisect_left(source_ends, source_end), (adjusted_score, idx))
        adjusted_score, idx = tree.best_of_first(
            bisect_right(source_ends, anchor.source_start)
        )
        gain = adjusted_score - GAP_COST * (anchor.start + anchor.source_start)
        scores.append(anchor.length + max(gain, 0))
        predecessors.append(idx if gain > 0 else -1)

    visited = {-1}
    for idx in sorted(range(len(anchors)), key=lambda i: -scores[i]):
        chain = []
        while idx not in visited:
            visited.add(idx)
            chain.append(anchors[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def align(
    words: Sequence[int],
    source: Sequence[int],
    chain: Iterable[Anchor],
    min_similarity: float,
) -> Iterator[Alignment]:
    """Align the gaps of a chain, splitting it where they differ too much, and extend both ends."""
    penalty = 1 / max(1 - min_similarity, 1e-9)
    segments = []
    for start, source_start, length in chain:
        end = start + length
        source_end = source_start + length
        text_words = words[start:end]
        source_words = source[source_start:source_end]
        edits = (
            0 if text_words == source_words else sum(map(ne, text_words, source_words))
        )
        if segments:
            prev = segments[-1]
            gaps = words[prev.end : start], source[prev.source_end : source_start]
            *aligned_lengths, gap_edits = _extend_alignment(*gaps, penalty, in_gap=True)
            if aligned_lengths == list(map(len, gaps)):
                start = prev.start
                source_start = prev.source_start
                edits += segments.pop().edits + gap_edits
        segments.append(Alignment(start, end, source_start, source_end, edits))

    for start, end, source_start, source_end, edits in segments:
        left = _extend_alignment(
            words[:start][::-1], source[:source_start][::-1], penalty
        )
        right = _extend_alignment(words[end:], source[source_end:], penalty)
        edits += left[2] + right[2]
        yield Alignment(
            start - left[0],
            end + right[0],
            source_start - left[1],
            source_end + right[1],
            edits,
        )


def align_through(
    words: Sequence[int],
    source: Sequence[int],
    anchor: Anchor,
    min_words: int,
    min_similarity: float,
    max_extension: int,
    max_edits: int,
    cache: dict | None = None,
) -> Iterator[Alignment]:
    """Yield the best sufficiently long and similar alignment through an exact anchor, if any.

    ``align`` stops where its score peaks, which may be just short of ``min_words``. This considers
    all endpoints on matching words within ``max_extension`` words and ``max_edits`` edits on either
    side. Calls with the same limits can share a ``cache`` to avoid repeated work.
    """
    start, source_start, length = anchor
    end = start + length
    source_end = source_start + length
    flanks = (words[:start][::-1], source[:source_start][::-1]), (
        words[end:],
        source[source_end:],
    )
    cache = {} if cache is None else cache
    left, right = (
        _find_endpoints(one[:max_extension], other[:max_extension], max_edits, cache)
        for one, other in flanks
    )
    text_lengths, source_lengths, edits = left[:, :, None] + right[:, None, :]
    max_lengths = np.maximum(text_lengths, source_lengths) + length
    is_valid = (text_lengths + length >= min_words) & (
        1 - edits / max_lengths >= min_similarity
    )
    if is_valid.any():
        scores = np.minimum(text_lengths, source_lengths) - edits / max(
            1 - min_similarity, 1e-9
        )
        left_idx, right_idx = np.unravel_index(
            np.where(is_valid, scores, -np.inf).argmax(), is_valid.shape
        )
        (i, j, left_edits), (k, m, right_edits) = (
            left[:, left_idx].tolist(),
            right[:, right_idx].tolist(),
        )
        yield Alignment(
            start - i,
            end + k,
            source_start - j,
            source_end + m,
            left_edits + right_edits,
        )


def may_align(
    words: np.ndarray,
    source: np.ndarray,
    anchors: np.ndarray,
    min_words: int,
    min_similarity: float,
    max_extension: int,
    max_edits: int,
) -> np.ndarray:
    """Prefilter anchors (one per column). False means ``align_through`` would find nothing."""
    slack = 1 - min_similarity
    offsets = np.arange(-max_edits, max_extension + max_edits)[:, None]
    words, source = words.astype(np.uint16), source.astype(np.uint16)
    text_hashes = _window_hashes(words, max_extension)
    source_hashes = _window_hashes(source, len(offsets))

    def compute_budgets(
        pos: np.ndarray, source_pos: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a column of edit budgets per distinct window pair, and each anchor's column."""
        keys = text_hashes[
            pos + max(direction * (max_extension - 1), 0) + 1
        ] * np.uint64(_HASH_BASE >> 1 | 1)
        keys += source_hashes[source_pos + (direction * offsets).max() + 1]
        _, first_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
        text_windows = words.take(
            pos[first_idx] + direction * offsets[max_edits:][:max_extension],
            mode="clip",
        )
        source_windows = source.take(
            source_pos[first_idx] + direction * offsets, mode="clip"
        )
        return _spare_edits(text_windows, source_windows, slack), inverse

    is_candidate = np.ones(anchors.shape[1], bool)
    if int(_EDIT) * (max_extension + 4 * max_edits + 4) > np.iinfo(np.int16).max:
        return is_candidate
    for batch_start in range(0, len(is_candidate), _ANCHORS_AT_ONCE):
        start, source_start, length = anchors[
            :, batch_start : batch_start + _ANCHORS_AT_ONCE
        ]
        left, left_idx = compute_budgets(start - 1, source_start - 1, -1)
        right, right_idx = compute_budgets(start + length, source_start + length, 1)
        left, right = (
            np.maximum.accumulate(side[::-1])[::-1][:min_words]
            for side in (left, right)
        )
        words_needed = np.maximum(min_words - length - np.arange(len(left))[:, None], 0)
        best_budget = (left[:, left_idx] + right[words_needed, right_idx]).max(
            0
        ) + slack * length
        is_candidate[batch_start : batch_start + _ANCHORS_AT_ONCE] = best_budget > -1e-3
    return is_candidate


def _window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Return rolling hashes of the edge-padded words, indexed by each window's exclusive end."""
    words = np.pad(words, width, "edge") * np.uint64(_HASH_BASE)
    powers, inverses = (
        np.full(len(words), pow(_HASH_BASE, sign, 2**64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    prefix_sums = np.pad((words ^ words >> 32) * powers, (1, 0)).cumsum()
    return (prefix_sums[width:] - prefix_sums[:-width]) * inverses[
        : len(prefix_sums) - width
    ]


def _spare_edits(one: np.ndarray, other: np.ndarray, slack: float) -> np.ndarray:
    """Return, by length, an upper bound on the edit budget left for prefixes ending in a match.

    Each column is a text. ``other`` has one extra row at each end per allowed edit.
    """
    band = (len(other) - len(one)) // 2
    diagonals = np.arange(-band, band + 1)[:, None]
    length_bonus = np.ceil(_EDIT * slack * np.maximum(diagonals, 0))
    # Each cell stores edits + band - diagonal, so skipping a word of ``other`` leaves it unchanged.
    # Use the smallest dtype that fits.
    dtype = np.min_scalar_type(5 * band + len(one) + 3)
    active_idx = np.arange(one.shape[1])
    edit_offsets = (_EDIT * (diagonals - band) - length_bonus).astype(np.int16)
    band_offsets = diagonals + band
    row = (
        np.where(diagonals < 0, 2 * band + 1 - diagonals, band)
        .astype(dtype)
        .repeat(len(active_idx), 1)
    )
    budgets = np.full((len(one) + 1, len(active_idx)), -np.inf, np.float32)
    budgets[0], mismatch_penalty, band_offsets = (
        0,
        dtype.type(band + 1),
        band_offsets.astype(dtype),
    )
    for length in range(1, len(budgets)):
        mismatches = (one[0] != other[: len(row)]).view(np.uint8)
        prev_row, row = row, row + mismatches
        np.minimum(row[:-1], prev_row[1:] + 2, out=row[:-1])
        for step in (1 << power for power in range((2 * band).bit_length())):
            prev_row[:step] = row[:step]
            np.minimum(row[step:], row[:-step], out=prev_row[step:])
            prev_row, row = row, prev_row
        min_cost = ((row + mismatches * mismatch_penalty) * _EDIT + edit_offsets).min(0)
        budgets[length, active_idx] = slack * length - min_cost / _EDIT
        one, other, is_active = (
            one[1:],
            other[1:],
            (row + band_offsets).min(0) <= 3 * band,
        )
        if not is_active.any():
            break
        if is_active.mean() < 0.7:
            one, other, row = (
                matrix.compress(is_active, 1) for matrix in (one, other, row)
            )
            active_idx = active_idx[is_active]
    return budgets


def _find_endpoints(
    one: Sequence[int], other: Sequence[int], max_edits: int, cache: dict
) -> np.ndarray:
    """Return both lengths and the edits of prefix pairs that are empty or end a run of matches."""
    if set(one[: max_edits + 1]).isdisjoint(other[: max_edits + 1]):
        return np.zeros((3, 1), np.int64)
    is_match = np.equal.outer(one, other)
    key = is_match.shape, np.packbits(is_match).tobytes()
    if key not in cache:
        if len(cache) >= _ENDPOINT_CACHE_SIZE:
            cache.clear()
        cache[key] = _compute_endpoints(np.pad(is_match, 1), max_edits)
    return cache[key]


def _compute_endpoints(is_match: np.ndarray, max_edits: int) -> np.ndarray:
    edits = np.full(is_match[1:, 1:].shape, max_edits + 1)
    row = edits[0] = offsets = np.arange(edits.shape[1])
    for i in range(1, len(edits)):
        edits[i, 0], edits[i, 1:] = (
            i,
            np.minimum(row[:-1] - is_match[i, 1:-1], row[1:]) + 1,
        )
        row = edits[i] = np.minimum.accumulate(edits[i] - offsets) + offsets
        if i > max_edits and row.min() > max_edits:
            break
    is_endpoint = is_match[:-1, :-1] & ~is_match[1:, 1:] & (edits <= max_edits)
    is_endpoint[0, 0] = True
    return np.array([*is_endpoint.nonzero(), edits[is_endpoint]])


def _extend_alignment(
    one: Sequence[int], other: Sequence[int], penalty: float, in_gap: bool = False
) -> tuple[int, int, int]:
    """Run X-drop extension from the sequence starts and return both aligned lengths and the edits.

    Tracks the furthest point on each diagonal for each edit count (Zhang, Schwartz, Wagner and
    Miller, 2000). In a gap, reaching both ends takes priority over the score.
    """
    x_drop = penalty * (_PATIENCE_IN_GAPS if in_gap else _PATIENCE_AT_ENDS)
    ends = one_end, other_end = len(one), len(other)
    best = (0, 0, 0)
    best_score = 0.0
    frontier = {0: 0}
    edits = 0
    # This many words without a match are enough to exceed the X-drop threshold.
    lookahead = int(x_drop / max(penalty - 1, 1e-3)) + 3
    while frontier:
        next_frontier: dict[int, int] = {}
        for diagonal, i in frontier.items():
            j = i + diagonal
            while i < one_end and j < other_end and one[i] == other[j]:
                i, j = i + 1, j + 1
            if in_gap and (i, j) == ends:
                return i, j, edits
            if (score := min(i, j) - penalty * edits) > best_score:
                best, best_score = (i, j, edits), score
            if not (edits or in_gap) and set(one[i : i + lookahead]).isdisjoint(
                other[j : j + lookahead]
            ):
                return best
            if score >= best_score - x_drop:
                for next_i, next_j in ((i + 1, j + 1), (i + 1, j), (i, j + 1)):
                    if (
                        next_frontier.get(next_j - next_i, -1) < next_i <= one_end
                        and next_j <= other_end
                    ):
                        next_frontier[next_j - next_i] = next_i
        frontier, edits = next_frontier, edits + 1
    return best
