"""A per-shard FM-index (Ferragina and Manzini, 2000) with vectorised batch search."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

from spokeline.llm.shards import lengths_to_offsets

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PADDING = -1


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[block_idx] + np.bitwise_count(
            self._blocks[block_idx] & mask
        )


class WaveletTree:
    """A wavelet tree in wavelet matrix layout, one bit vector per level (Claude and Navarro, 2012).

    Levels partition on the least significant bit first, so the leaves are sorted by symbol. A
    traversal therefore ends at a symbol's rank plus the total count of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in range(alphabet_size.bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the count of all smaller symbols plus equal symbols before each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for bit, level in enumerate(self._levels):
            is_set = (
                level.at(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            ones_before = level.rank(positions)
            positions = np.where(
                is_set, level.zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """A text's Burrows-Wheeler transform and a suffix array sampled every ``sample_rate`` symbols.

    All symbols must be less than ``alphabet_size``, and the text must end in a unique terminator.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int, sample_rate: int = 8):
        suffix_array = build_suffix_array(text)
        self._length = len(text)
        self._transform = WaveletTree(text[suffix_array - 1], alphabet_size)
        is_sampled = suffix_array % sample_rate == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each phrase.

        ``phrases`` has one row per phrase. Shorter phrases are left-padded with ``PADDING``.
        """
        intervals = np.tile([[0], [self._length]], len(phrases))
        active_phrases = np.arange(len(phrases))
        for symbols in phrases.T[::-1]:
            active_phrases = active_phrases[symbols[active_phrases] != PADDING]
            narrowed = self._transform.sorted_rank(
                intervals[:, active_phrases], symbols[active_phrases]
            )
            intervals[:, active_phrases] = narrowed
            active_phrases = active_phrases[narrowed[0] < narrowed[1]]
        return intervals[0], intervals[1] - intervals[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled suffix."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            starts[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps += 1
        return starts


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes in each round."""
    length = len(text)
    suffix_array = np.empty(length, np.int64)
    rank = np.empty(length, np.int64)
    rows = np.arange(length)
    suffixes = np.arange(length)
    prefix_length = 2
    keys = text.astype(np.int64) << 32 | np.roll(text, -1)
    while len(rows):
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        suffix_array[rows], rank[suffixes] = suffixes, np.maximum.accumulate(
            rows * is_group_start
        )
        ties = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[ties], suffixes[ties]
        keys = rank[suffixes] << 32 | rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array
