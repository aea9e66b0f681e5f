"""Batch byte-pair encoding (BPE) using a trie of the input words.

Dropping the last token from a word's encoding gives the encoding of the remaining prefix, so it is
enough to track the last token of every prefix. That is the unique token ending there that is
compatible with the preceding token, meaning BPE would not merge across their boundary (Berglund and
van der Merwe, 2023). A trie traversal computes this once per prefix, however many words share it.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A symbol is one character. To mark a word end, its last symbol is shifted out of the alphabet.
_WORD_END_SHIFT = 0x1000
_NO_TOKEN = -1
_UNMERGED = (-1, None, None)
_MAX_CACHE_ENTRIES = 1 << 19


class TrieEncoder:
    """BPE encoder for vocabularies in which each token is a single merge of earlier tokens."""

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_end: str = "",
    ):
        self._shift = _WORD_END_SHIFT if word_end else 0
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        self._origin: dict[int, tuple[int, int, int]] = {}

        alphabet = [token for token in ids if len(token) == 1]
        token_symbols = {ids[char]: char for char in alphabet}
        token_symbols |= {
            ids[char + word_end]: self._symbols(char) for char in alphabet
        }
        for rank, (left_text, right_text) in enumerate(merges):
            left, right, token = (
                ids[left_text],
                ids[right_text],
                ids[left_text + right_text],
            )
            # A merge is unreachable if an earlier one crosses the boundary between its two parts.
            if (
                left in token_symbols
                and right in token_symbols
                and self._stay_apart(left, right)
            ):
                token_symbols[token] = token_symbols[left] + token_symbols[right]
                self._rank_of_pair[left, right] = rank
                self._origin[token] = (rank, left, right)
        self._token_of = {symbols: token for token, symbols in token_symbols.items()}
        self._length_of = {
            token: len(symbols) for token, symbols in token_symbols.items()
        }
        self._beginnings = {
            word[:end] for word in self._token_of for end in range(len(word) + 1)
        }
        self._known_endings: dict[str, tuple] = {}
        # Compatibility cache: token -> preceding token -> whether the pair stays unmerged.
        self._known_apart: dict[int, dict[int, bool]] = defaultdict(dict)

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each distinct word with its token ids. Words must be non-empty."""
        root: dict = {}
        # Insert in sorted order so the previous word's nodes are still in the CPU cache.
        for word in sorted(words):
            _insert(root, self._symbols(word))[None] = word
        if len(self._known_endings) > _MAX_CACHE_ENTRIES:
            self._known_endings.clear()
        if sum(map(len, self._known_apart.values())) > _MAX_CACHE_ENTRIES:
            for cache in self._known_apart.values():
                cache.clear()

        # The last token of each prefix on the current path, starting with the empty prefix.
        last_tokens = [_NO_TOKEN]
        stack = [(1, "", edge) for edge in root.values()]
        while stack:
            depth, suffix, (label, node) = stack.pop()
            del last_tokens[depth:]
            for symbol in label:
                suffix = self._advance(last_tokens, suffix + symbol)
            if word := node.pop(None, None):
                yield word, self._tokens_of(last_tokens)
            for edge in node.values():
                stack.append((len(last_tokens), suffix, edge))

    def _symbols(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self._shift)

    def _advance(self, last_tokens: list[int], suffix: str) -> str:
        """Append the last token of the prefix ending in ``suffix`` and return the next suffix."""
        suffix, candidates = self._known_endings.get(suffix) or self._endings(suffix)
        for token, length, cache in candidates:
            prev_token = last_tokens[-length]
            if (is_compatible := cache.get(prev_token)) is None:
                is_compatible = cache[prev_token] = self._stay_apart(prev_token, token)
            if is_compatible:
                last_tokens.append(token)
                return suffix
        raise ValueError("The vocabulary lacks a token for a single symbol.")

    def _endings(
        self, suffix: str
    ) -> tuple[str, tuple[tuple[int, int, dict[int, bool]], ...]]:
        """Return the longest suffix that is a token prefix, and the tokens it ends with."""
        longest = suffix
        while longest not in self._beginnings:
            longest = longest[1:]
        # Many inputs reduce to the same longest suffix and share one cache entry.
        if longest not in self._known_endings:
            suffixes = (longest[start:] for start in range(len(longest)))
            tokens = (
                self._token_of[symbols]
                for symbols in suffixes
                if symbols in self._token_of
            )
            candidates = (
                (token, self._length_of[token], self._known_apart[token])
                for token in tokens
            )
            self._known_endings[longest] = longest, tuple(candidates)
        return self._known_endings.setdefault(suffix, self._known_endings[longest])

    def _tokens_of(self, last_tokens: list[int]) -> list[int]:
        tokens, end = [], len(last_tokens) - 1
        while end:
            tokens.append(token := last_tokens[end])
            end -= self._length_of[token]
        return tokens[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the token boundary by undoing merges in reverse order."""
        rank_limit = sys.maxsize
        while self._rank_of_pair.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_edge = self._origin.get(left, _UNMERGED)
            right_rank, right_edge, _ = self._origin.get(right, _UNMERGED)
            # When two pairs have the same rank, the left one merges first.
            if left_rank > right_rank:
                left, rank_limit = left_edge, left_rank
            elif right_edge is not None:
                right, rank_limit = right_edge, right_rank + 1
            else:
                return True
        return False


def _insert(node: dict, symbols: str) -> dict:
    """Insert a word and return its trie node. Edges map a first symbol to ``(label, child)``."""
    start, end = 0, len(symbols)
    while start < end:
        first = symbols[start]
        label, child = node.get(first) or node.setdefault(first, (symbols[start:], {}))
        if not symbols.startswith(label, start):
            split = 1
            while symbols.startswith(label[split], start + split):
                split += 1
            label, child = node[first] = (
                label[:split],
                {label[split]: (label[split:], child)},
            )
        node, start = child, start + len(label)
    return node
