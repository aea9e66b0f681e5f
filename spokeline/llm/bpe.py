"""Byte-pair encoding and decoding of documents with a ``tokenizer.json`` file.

Each shard is split into pieces at word boundaries, and only distinct pieces missing from the task's
cache are encoded. The file's normalizer and pre-tokenizer split these into words, ``TrieEncoder``
encodes the words, and the ids are reassembled into one array per document. No shuffle is needed.
"""

from __future__ import annotations

import gc
import hashlib
import json
import re
import sys
from array import array
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from spokeline.llm.bpe_trie import TrieEncoder
from spokeline.llm.shards import (
    SHARD_SIZE,
    annotate,
    as_bytes,
    lengths_to_offsets,
    ranges,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each task caches encoded pieces up to this memory limit. Frequent pieces tend to appear early.
_CACHE_BYTES = 32 << 20
_BYTES_PER_ENTRY = 140
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
# Latin, Greek and Cyrillic, whose letters are normalized independently of their context.
_PLAIN_CODE_POINTS = range(0x500)
_PUNCTUATION = b".,;:!?#$%&*"
# Covers every kind of boundary at which texts are split.
_PROBE_TEXT = "One twoTwo,  3 4.\n\nIt 's\t(é) \n É!\r\nx.y; z#$ Été "


class BpeTokenizer:
    """A pretrained byte-level BPE tokenizer, with or without an end-of-word suffix.

    Training is not supported. Loading any other kind of tokenizer raises a ``ValueError``.
    """

    def __init__(self, path: str):
        hf_tokenizer = Tokenizer.from_file(path)
        config = json.loads(hf_tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._decoder = (config["decoder"] or {}).get("type")
        self._check_supported(config)
        self._plain_letters = self._tabulate_letters()
        self._plain_piece = re.compile(
            f" [{''.join(map(chr, self._plain_letters)).strip()}]+"
        )
        self._check_pieces()

        self._ids = model["vocab"] | self._added
        end_of_word_suffix = model["end_of_word_suffix"] or ""
        self._encoder = TrieEncoder(model["vocab"], model["merges"], end_of_word_suffix)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each text, adding ``token_ids``, ``n_tokens`` and the checksum ``ids_sha256``.

        The ids match the tokenizers library without added special tokens, truncation or padding; a
        special token that appears literally in a text gets its id. ``ids_sha256`` is computed over
        the ids as little-endian 32-bit integers. Null and empty texts have no tokens. All rows are
        preserved, and existing columns with the same names as the outputs are replaced.
        """
        broadcast = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(self))
        cache = _EncodingCache(lambda: cloudpickle.loads(broadcast.value))
        output_schema = "token_ids array<int>, n_tokens bigint, ids_sha256 string"
        return annotate(
            docs, ["text"], cache.encode_shard, output_schema, SHARD_SIZE // 2
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add the ``decoded`` text of each row's ``token_ids``, including special tokens.

        If the file defines no decoder, tokens are joined with spaces. Null and unknown ids are
        skipped, a null array decodes to an empty string, and invalid UTF-8 bytes become U+FFFD.
        """
        is_byte_level = self._decoder == "ByteLevel"
        ids = pa.array(self._ids.values(), pa.int64())
        token_bytes = pa.array(map(self._bytes_of, self._ids), pa.large_binary())

        def decode_shard(token_ids: pa.Array) -> tuple:
            indices = pc.index_in(token_ids.flatten().cast(pa.int64()), ids)
            offsets = lengths_to_offsets(
                pc.list_value_length(token_ids).fill_null(0).to_numpy()
            )
            valid_offsets = lengths_to_offsets(
                indices.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = pa.LargeListArray.from_arrays(
                valid_offsets, token_bytes.take(indices.drop_null())
            )
            texts = pc.binary_join(
                tokens, pa.scalar(b"" if is_byte_level else b" ", token_bytes.type)
            )
            if is_byte_level:
                return ([text.decode(errors="replace") for text in texts.to_pylist()],)
            return (texts.view(pa.large_string()),)

        return annotate(
            df, ["token_ids"], decode_shard, "decoded string", SHARD_SIZE // 4
        )

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Return the token ids of each piece of text, packed as 32-bit integers."""
        piece_words = [
            self._words_of(piece.decode(errors="replace")) for piece in pieces
        ]
        packed = {
            token_id: array("i", [token_id]).tobytes()
            for token_id in self._added.values()
        }
        for word, ids in self._encoder.encode(
            set(chain.from_iterable(piece_words)) - packed.keys()
        ):
            packed[word] = array("i", ids).tobytes()
        return [b"".join(map(packed.__getitem__, words)) for words in piece_words]

    def _words_of(self, piece: str) -> Sequence[str | int]:
        """Pre-tokenize a piece, with a fast path for the common case: a space and plain letters."""
        if self._plain_piece.fullmatch(piece):
            return (piece.translate(self._plain_letters),)
        return self._split(piece)

    def _tabulate_letters(self) -> dict[int, str]:
        """Build a translation table from a leading space and letters to their pre-tokenized forms."""
        space = self._split(" a")[0].removesuffix("a")
        table = {ord(" "): space}
        for letter in filter(str.isalpha, map(chr, _PLAIN_CODE_POINTS)):
            word, *extra_words = self._split(f" a{letter}a")
            if not extra_words:
                table[ord(letter)] = word[len(space) + 1 : -1]
        return table

    def _split(self, text: str) -> list[str | int]:
        """Normalize and split a text into byte-level words, replacing added tokens with their ids."""
        words = []
        for i, part in enumerate(self._added_pattern.split(text)):
            if i % 2:
                words.append(self._added[part])
            else:
                if self._normalizer is not None:
                    part = self._normalizer.normalize_str(part)
                words += [
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(part)
                ]
        return words

    def _bytes_of(self, token: str) -> bytes:
        if self._decoder is None or token in self._added:
            return token.encode()
        return token.translate(_UNICODE_TO_BYTE).encode("latin-1")

    def _check_supported(self, config: dict) -> None:
        model = config["model"]
        unsupported_flags = ["single_word", "lstrip", "rstrip"]
        unsupported_flags += ["normalized"] if config["normalizer"] else []
        if (
            model["type"] != "BPE"
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or any(
                token[flag]
                for token in config["added_tokens"]
                for flag in unsupported_flags
            )
            or self._decoder not in (None, "ByteLevel")
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or len(set(map("".join, model["merges"]))) < len(model["merges"])
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")

    def _check_pieces(self) -> None:
        probe = " ".join([_PROBE_TEXT, *self._added])
        pieces = map(
            bytes.decode, _split_at_word_boundaries([probe.encode()])[0].to_pylist()
        )
        if list(chain.from_iterable(map(self._words_of, pieces))) != self._split(probe):
            raise ValueError(
                "The tokenizer's words reach across white space or punctuation."
            )


def _build_unicode_to_byte() -> dict[int, int]:
    """Map code points from U+0100 to the non-printable bytes in order. The rest need no mapping."""
    alphabet = set(map(ord, ByteLevel.alphabet()))
    return dict(enumerate(sorted(set(range(256)) - alphabet), start=256))


_UNICODE_TO_BYTE = _build_unicode_to_byte()


class _EncodingCache:
    """Per-task cache of encoded pieces."""

    def __init__(self, load_tokenizer):
        self._load_tokenizer = load_tokenizer
        self._tokenizer = None
        self._encodings: dict[bytes, bytes] = {}
        self._size = 0

    def encode_shard(self, texts: pa.Array) -> tuple:
        pieces, piece_offsets = _split_at_word_boundaries(as_bytes(texts))
        pieces = pieces.dictionary_encode()
        packed = self._recall(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        starts = lengths_to_offsets(list(map(len, packed))) // 4
        indices = pieces.indices.to_numpy()
        lengths = np.diff(starts)[indices]
        ids = np.frombuffer(b"".join(packed), np.int32)[
            ranges(starts[indices], lengths)
        ]

        offsets = lengths_to_offsets(lengths)[piece_offsets]
        little_endian_ids = ids.astype("<u4")
        checksums = [
            hashlib.sha256(little_endian_ids[a:b]).hexdigest()
            for a, b in pairwise(offsets)
        ]
        return pa.LargeListArray.from_arrays(offsets, ids), np.diff(offsets), checksums

    def _recall(self, pieces: list[bytes]) -> list[bytes]:
        self._tokenizer = self._tokenizer or self._load_tokenizer()
        cached = list(map(self._encodings.get, pieces))
        misses = [piece for piece, ids in zip(pieces, cached) if ids is None]
        with _pause_gc():
            encoded = dict(zip(misses, self._tokenizer.encode_pieces(misses)))
        if self._size < _CACHE_BYTES:
            self._encodings |= encoded
            self._size += _BYTES_PER_ENTRY * len(encoded) + sum(
                map(len, chain(encoded, encoded.values()))
            )
        return [
            encoded[piece] if ids is None else ids for piece, ids in zip(pieces, cached)
        ]


@contextmanager
def _pause_gc() -> Iterator[None]:
    """Pause cyclic GC. A trie has no cycles, but allocating its nodes triggers many collections."""
    was_enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_enabled:
            gc.enable()


def _split_at_word_boundaries(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed word boundaries; return the pieces and each text's offsets in them.

    A piece starts at a space or newline after a visible ASCII character, at certain punctuation
    after an ASCII letter, and at a space before an ASCII letter.
    """
    content = b"".join(texts)
    text_offsets = lengths_to_offsets(list(map(len, texts)))
    codes = np.frombuffer(content, np.uint8)
    is_visible = (codes > 0x20) & (codes < 0x7F)
    is_space = codes == 0x20
    is_letter = (codes | 0x20) - np.uint8(ord("a")) < 26
    starts_piece = np.zeros(len(codes) + 1, bool)
    starts_piece[1:-1] = is_visible[:-1] & (is_space | (codes == 0x0A))[1:]
    starts_piece[1:-1] |= is_letter[:-1] & np.isin(
        codes[1:], list(_PUNCTUATION), kind="sort"
    )
    starts_piece[:-2] |= is_space[:-1] & is_letter[1:]
    starts_piece[text_offsets] = True
    split_offsets = np.flatnonzero(starts_piece)
    buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(content)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(split_offsets) - 1, buffers)
    return pieces, np.searchsorted(split_offsets, text_offsets)
