"""Tokenize a shard's texts into arrays and remove word spans from them."""

from __future__ import annotations

import string
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle

from spokeline.llm.shards import lengths_to_offsets

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text on non-alphanumeric ASCII characters and lowercase A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class TokenizedTexts:
    """The concatenated, dictionary-encoded ``tokenize_words`` output for a batch of UTF-8 texts.

    Word ``i`` is ``vocabulary[codes[i]]``. Text ``t`` spans word indices ``bounds[t]`` to
    ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes]):
        self._texts = texts
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        normalized = b" ".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE)
        in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.bounds = np.searchsorted(self._starts, self._text_starts)

        offsets = lengths_to_offsets(self._ends - self._starts)
        word_bytes = normalized.translate(None, b" ")
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self._starts), buffers)
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return the XXH64 hash of each word. Unlike codes, hashes are stable across shards."""
        digests = map(
            xxhash.xxh64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(self.vocabulary))[self.codes]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def without(
        self, spans: Iterable[Iterable[tuple[int, int]]], is_null: pa.Array
    ) -> pa.Array:
        """Remove word spans from each text. Spans must be sorted, disjoint and end-exclusive."""
        texts = [
            b"".join(self._pieces_around(*indexed_spans))
            for indexed_spans in enumerate(spans)
        ]
        mask = is_null.to_numpy(zero_copy_only=False)
        return pa.array(texts, pa.large_binary(), mask).view(pa.large_string())

    def _pieces_around(
        self, index: int, spans: Iterable[tuple[int, int]]
    ) -> Iterator[bytes]:
        text = self._texts[index]
        first_word = self.bounds[index]
        offset = self._text_starts[index]
        position = 0
        for start, end in spans:
            yield text[position : self._starts[first_word + start] - offset]
            position = self._ends[first_word + end - 1] - offset
        yield text[position:]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent end-exclusive spans and return them in sorted order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]
