"""Select seeds: word n-gram hashes chosen so that texts sharing a passage get the same ones."""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from spokeline.llm.shards import as_bytes, lengths_to_offsets, flattened, ranges
from spokeline.llm.words import TokenizedTexts, merge_spans

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED_COLUMNS = "seeds array<bigint>, starts array<int>"
_HASH_BASE = 0x9E3779B97F4A7C15


class SeedThreshold:
    """Minimum number of ``size``-word n-grams a passage must share with its source (Ukkonen, 1992).

    One edit changes at most ``size`` n-grams. The default size is the largest that guarantees one
    intact n-gram per three words, so a single frequent line isn't mistaken for a passage. Only
    passages of up to ``reach`` words are considered, since any longer one contains such a passage
    with an equal or lower edit rate.
    """

    def __init__(self, min_words: int, min_similarity: float, size: int | None = None):
        self.min_words = min_words
        self.min_similarity = min_similarity
        self.reach = math.ceil(2 * min_words / min_similarity)
        lengths = range(min_words, self.reach + 1)
        max_edits = {
            length: int(length * (1 - min_similarity) + 1e-9) for length in lengths
        }

        def get_max_length_by_count(size: int) -> dict[int, int]:
            return {
                length - size + 1 - size * max_edits[length]: length
                for length in lengths
            }

        valid_sizes = (
            n
            for n in range(1, min_words)
            if 3 * min(get_max_length_by_count(n)) >= min_words
        )
        self.size = size or max(valid_sizes, default=1)
        self._lengths = sorted(get_max_length_by_count(self.size).items())
        self.fewest, self.most_edits = self._lengths[0][0], max_edits[self.reach]

    def crowded(
        self, starts: np.ndarray, is_open: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a mask of the sorted starts that lie in a window dense enough for a passage.

        If ``is_open`` is given, the window must also contain at least one start that it flags.
        """
        indices = np.arange(len(starts))
        counts = np.zeros_like(indices)
        for count, length in self._lengths:
            if count > len(starts):
                break
            spans = starts[count - 1 :] - starts[: len(starts) - count + 1]
            counts[: len(spans)][spans <= length - self.size] = count
        if is_open is not None:
            open_prefix_sums = lengths_to_offsets(is_open)
            counts *= open_prefix_sums[indices + counts] > open_prefix_sums[:-1]
        return np.maximum.accumulate(indices + counts) > indices

    def rarest(self, starts: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Return a mask of the starts still in a dense window once rarer n-grams are removed."""
        is_rarest = np.zeros(len(starts), bool)
        remaining = np.arange(len(starts))
        while len(remaining):
            is_group_start = np.append(True, np.diff(starts[remaining]) > self.reach)
            min_frequencies = np.minimum.reduceat(
                frequencies[remaining], np.flatnonzero(is_group_start)
            )
            is_rarest[remaining] = (
                frequencies[remaining] == min_frequencies[is_group_start.cumsum() - 1]
            )
            remaining = remaining[~is_rarest[remaining]]
            remaining = remaining[self.crowded(starts[remaining])]
        return is_rarest


def winnowed_seeds(size: int, spacing: int, texts: pa.Array) -> tuple:
    """Select the minimum ``size``-gram hash per window of ``spacing`` (Schleimer et al., 2003)."""
    words = TokenizedTexts(as_bytes(texts))
    hashes = _run_hashes(words, size)
    minima = _sliding_reduce(np.minimum, np.pad(hashes, spacing - 1), spacing)
    seed_positions = np.flatnonzero(
        hashes == _sliding_reduce(np.maximum, minima, spacing)
    )
    return _collect_seeds(words, hashes, seed_positions, spacing)


def seeds_around(
    size: int, core_size: int, spacing: int, texts: pa.Array, cores: pa.Array
) -> tuple:
    """Select every ``size``-gram that contains one of the shorter n-grams starting at ``cores``."""
    words = TokenizedTexts(as_bytes(texts))
    core_starts, offsets = flattened(cores)
    text_starts = np.repeat(words.bounds[:-1], np.diff(offsets))
    span_starts, span_ends = merge_spans(
        text_starts + np.maximum(core_starts + core_size - size, 0),
        text_starts + core_starts + 1,
    )
    return _collect_seeds(
        words,
        _run_hashes(words, size),
        ranges(span_starts, span_ends - span_starts),
        spacing,
    )


def _run_hashes(words: TokenizedTexts, size: int) -> np.ndarray:
    """Return an odd polynomial hash of the n-gram at each word, or 0 if it overruns its text."""
    num_words = len(words.codes)
    powers, inverses = (
        np.full(num_words, pow(_HASH_BASE, sign, 2**64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    prefix_sums = np.pad(words.hashes() * powers, (1, size - 1)).cumsum()
    in_bounds = np.arange(num_words) + size <= np.repeat(words.bounds[1:], words.counts)
    return ((prefix_sums[size:] - prefix_sums[:num_words]) * inverses | 1) * in_bounds


def _sliding_reduce(
    combine: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _collect_seeds(
    words: TokenizedTexts, hashes: np.ndarray, positions: np.ndarray, spacing: int
) -> tuple:
    """Return each text's seeds and their start positions.

    Consecutive repeats of a seed are deduplicated within each block of ``spacing`` words.
    """
    positions = positions[hashes[positions] != 0]
    text_starts = words.bounds[words.text_of(positions)]
    block_starts = positions - (positions - text_starts) % spacing
    is_new = np.diff(hashes[positions], prepend=np.uint64(0)) != 0
    is_new |= np.diff(block_starts, prepend=-1) != 0
    positions, starts = positions[is_new], (positions - text_starts)[is_new]
    offsets = np.searchsorted(positions, words.bounds)
    columns = hashes[positions].view(np.int64), starts
    return tuple(pa.LargeListArray.from_arrays(offsets, column) for column in columns)
