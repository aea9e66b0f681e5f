"""Detect credentials in documents using regex patterns and formats learned from examples.

A probabilistic automaton is fitted for each kind of labelled credential. Every long sequence of
credential characters is then a candidate, and is reported if it is far more likely under one of
the learned formats than as an ordinary word or number.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, digits
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    regexp_extract_all,
)

from spokeline.llm.automata import Automaton, infer_automaton
from spokeline.llm.corpus import sample_by_hash
from spokeline.llm.shards import annotate, as_strings
from spokeline.storage import checkpoint

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each kind to (regex, minimum value length). The value is the last group, or the whole match.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        12,
    ),
    "access": (re.compile("AKIA[A-Z0-9]{14,}"), 18),
    "hex": (re.compile("[0-9a-f]{16,}"), 16),
}
LEARNED = "learned"
PLACEHOLDER = "[SECRET]"

_CANDIDATE_PATTERN = re.compile(
    r"(?<![\w+/-])[\w+/-][\w+/.-]{10,}[\w+/-]={0,2}", re.ASCII
)
_LONG_WORD_PATTERN = r"\s([A-Za-z]{12,}+)(?![\w+/-])"
# Characters allowed in a candidate, plus a space as the start and end marker.
_ALPHABET = f"{ascii_letters}{digits}_+/.=- "
# Smoothing weight of the uniform distribution that is mixed into the corpus bigram model.
_SURPRISE_SHARE = 0.1
_OUTPUT_SCHEMA = "secrets array<struct<kind: string, start: int, end: int, bits: double>>, clean_text string"


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using a learned format per kind and a bigram model of long ordinary words."""

    formats: Mapping[str, Automaton]
    letter_pairs: Mapping[tuple[str, str], float]

    def scan(self, docs: DataFrame, min_bits: float = 16.0) -> DataFrame:
        """Add the detected ``secrets`` and a redacted ``clean_text``, without a shuffle.

        Each secret has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and its
        value's score in ``bits``, which is null if no format fits. Every match of ``PATTERNS`` is
        reported, with assignments starting at the keyword. A candidate not contained in such a
        match is reported as ``learned`` if it scores at least ``min_bits``. Secrets are sorted by
        start, then in the order the kinds are defined.

        Null and empty texts have no secrets and are left unchanged. All rows are preserved, and
        existing columns with the same names as the outputs are replaced.
        """

        def scan_shard(texts: pa.Array) -> tuple:
            secrets, clean_texts = [], []
            for text, is_null in zip(as_strings(texts), texts.is_null().to_pylist()):
                spans = self._spans(text, min_bits)
                secrets.append([self._described(text, span) for span in spans])
                clean_texts.append(None if is_null else _redact(text, spans))
            return secrets, clean_texts

        return annotate(docs, ["text"], scan_shard, _OUTPUT_SCHEMA)

    def bits(self, value: str) -> float:
        """Return the value's log2 likelihood ratio of the best format versus ordinary text."""
        log_likelihoods = [
            automaton.log_likelihood(value) for automaton in self.formats.values()
        ]
        if (best := max(log_likelihoods, default=-math.inf)) == -math.inf:
            return best
        if value.isdigit():
            return best + len(value) * math.log2(10)
        unseen_log_prob = math.log2(_SURPRISE_SHARE / len(_ALPHABET))
        return best - sum(
            self.letter_pairs.get(bigram, unseen_log_prob)
            for bigram in pairwise(f" {value} ")
        )

    def _spans(self, text: str, min_bits: float) -> list[_Span]:
        spans = _find_pattern_matches(text)
        learned_matches = [
            match
            for match in _CANDIDATE_PATTERN.finditer(text)
            if self.bits(match[0]) >= min_bits
        ]
        spans += [
            _Span(LEARNED, *match.span(), match.start()) for match in learned_matches
        ]
        selected_spans, max_end = [], 0
        for span in sorted(spans, key=lambda span: span.start):
            if span.kind != LEARNED or span.end > max_end:
                selected_spans.append(span)
                max_end = max(max_end, span.end)
        return selected_spans

    def _described(self, text: str, span: _Span) -> tuple:
        bits = self.bits(text[span.value_start : span.end])
        return span.kind, span.start, span.end, bits if math.isfinite(bits) else None


def train_secret_scanner(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    examples_per_kind: int = 1000,
    max_example_length: int = 256,
) -> SecretScanner:
    """Fit formats on ``credentials`` (``kind``, ``value``) and a bigram model on all documents.

    If no credentials are given, regex matches in the documents are used as labelled examples.
    Each format is fitted on at most ``examples_per_kind`` distinct values, sampled by hash from
    those of up to ``max_example_length`` characters. Rows with nulls are ignored. With no examples,
    the scanner uses only the regex patterns.
    """
    if credentials is None:
        credentials = _extract_matched_values(docs)
    examples = credentials.select("kind", "value").dropna()
    examples = checkpoint(
        examples.where(length("value") <= max_example_length).distinct()
    )
    formats = {}
    for kind, count in sorted(examples.groupBy("kind").count().collect()):
        sample = sample_by_hash(
            examples.where(col("kind") == kind), "value", examples_per_kind, count
        )
        formats[kind] = infer_automaton(row.value for row in sample.collect())
    return SecretScanner(formats, _fit_char_bigrams(docs))


def _find_pattern_matches(text: str) -> list[_Span]:
    return [
        _Span(kind, *match.span(), match.start(pattern.groups))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]


def _extract_matched_values(docs: DataFrame) -> DataFrame:
    def extract_values(text: str) -> list[tuple[str, str]]:
        return [
            (span.kind, text[span.value_start : span.end])
            for span in _find_pattern_matches(text)
        ]

    def extract_from_shard(texts: pa.Array) -> tuple:
        return (list(map(extract_values, as_strings(texts))),)

    output_schema = "found array<struct<kind: string, value: string>>"
    return annotate(
        docs.select("text"), ["text"], extract_from_shard, output_schema
    ).select(inline("found"))


def _fit_char_bigrams(docs: DataFrame) -> dict[tuple[str, str], float]:
    """Return log2 P(second | first) for each character bigram. A space marks word boundaries."""
    words = docs.select(
        explode(regexp_extract_all("text", lit(_LONG_WORD_PATTERN), 1)).alias("word")
    )
    padded_word = concat(lit(" "), "word", lit(" "))
    bigrams = words.select(
        explode(regexp_extract_all(padded_word, lit("(?=(..))"), 1)).alias("pair")
    )
    successor_counts = {
        first: Counter(_default_successors(first)) for first in _ALPHABET
    }
    for (first, second), count in bigrams.groupBy("pair").count().collect():
        successor_counts[first][second] += count
    smoothing = _SURPRISE_SHARE / len(_ALPHABET)
    return {
        (first, second): math.log2(
            (1 - _SURPRISE_SHARE) * counts[second] / counts.total() + smoothing
        )
        for first, counts in successor_counts.items()
        for second in _ALPHABET
    }


def _default_successors(character: str) -> str:
    """Return the characters that typically follow ``character``, as a prior for small corpora."""
    if character.isdigit():
        return f"{digits} "
    if character.isalpha():
        return f"{ascii_lowercase if character.islower() else ascii_letters} "
    return _ALPHABET


def _redact(text: str, spans: Iterable[_Span]) -> str:
    """Replace secret values with placeholders, merging overlaps and preserving keywords."""
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: span.value_start):
        if span.value_start >= position:
            parts += [text[position : span.value_start], PLACEHOLDER]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])
