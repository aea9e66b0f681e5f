"""Toxicity classification based on compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. A document window that
compresses better with the toxic dictionary is closer to toxic text, and logistic calibration
converts the bytes saved into a probability.

Toxic and non-toxic text share most of their vocabulary. Dictionaries of the most frequent
substrings would differ only by sampling noise, which would mask the few toxic words. Training
therefore selects discriminative words, and each word is encoded as two 8-byte hashes: one of the
word and one of its stem. This weights short and long words equally and prevents arbitrary
substring matches: a dictionary matches the full word, only the stem (half the bytes) for an unseen
inflection, or nothing. Training treats a stem like any other word.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    inline,
    log,
    pmod,
    when,
    zeroifnull,
)

from spokeline.llm.shards import annotate, as_strings, flattened
from spokeline.llm.words import TokenizedTexts
from spokeline.storage import spill

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Calibration uses out-of-fold distances. The final dictionaries are trained on all folds.
_FOLDS = 3
_NO_FOLD = _FOLDS
# A word is discriminative for a class if it is at least this many times as frequent in that class
# and a log-likelihood ratio test is significant at p = 0.001.
_MIN_CONTRAST = 30
_MIN_SIGNIFICANCE = 10.83
# Each example contributes only its top few words to its class dictionary, and none that score far
# below its best. This excludes the incidental vocabulary of a text with many near-duplicates.
_WORDS_PER_EXAMPLE = 10
_SHARE_OF_BEST = 0.3
# Truncating a word to a short prefix stems it in any language that inflects with suffixes.
_STEM_LETTERS = 5
_STEM_SEED = 1
_WORD_BYTES = 16
# Distances are binned to limit the number of rows that calibration collects to the driver.
_STEPS_PER_UNIT = 16
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw content of the two zstandard dictionaries and the compression window size."""

    ordinary: bytes
    toxic: bytes
    window_words: int

    def distances(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return each text's maximum and mean bytes saved per window by the toxic dictionary."""
        compress_ordinary = self._compressor(self.ordinary)
        compress_toxic = self._compressor(self.toxic)
        size = self.window_words * _WORD_BYTES
        result = np.zeros((len(texts), 2))
        for row, word_hashes in zip(result, texts):
            content = word_hashes.tobytes()
            windows = (
                content[start : start + size] for start in range(0, len(content), size)
            )
            if savings := [
                max(len(compress_ordinary(w)) - len(compress_toxic(w)), 0)
                for w in windows
            ]:
                row[:] = max(savings), sum(savings) / len(savings)
        return result

    def _compressor(self, content: bytes):
        # Pad both ends of the dictionary because zstandard doesn't search for matches there.
        padding = bytes(2 * _WORD_BYTES)
        dictionary = zstandard.ZstdCompressionDict(
            padding + content + padding, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        parameters = zstandard.ZstdCompressionParameters.from_level(
            5,
            source_size=self.window_words * _WORD_BYTES,
            dict_size=len(dictionary),
            min_match=6,
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressor = zstandard.ZstdCompressor(
            compression_params=parameters, dict_data=dictionary
        )
        # Blocks that would shrink by only a few bytes are stored uncompressed. A prefix of zeros
        # forces compression, so even a single matched word affects the output length.
        zero_prefix = bytes(self.window_words)
        return lambda window: compressor.compress(zero_prefix + window)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries with the intercept and coefficients of their calibration curve."""

    dictionaries: CompressionDictionaries
    curve: tuple[float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every window of every text, without a shuffle.

        Adds ``score`` (the toxicity probability), ``predicted`` (1 if the score is at least 0.5)
        and ``bytes_saved`` (in the most toxic window). Only ``text`` is used. Null or empty text
        scores the same as text with no toxic words. All rows are preserved, and existing columns
        with these names are overwritten.
        """

        def score_batch(texts: pa.Array) -> tuple:
            distances = self.dictionaries.distances(_hash_words(texts))
            scores = _sigmoid(
                _build_design_matrix(np.arcsinh(distances)) @ np.array(self.curve)
            )
            return (
                scores,
                (scores >= 0.5).astype(np.int32),
                distances[:, 0].astype(np.int32),
            )

        return annotate(
            docs, ["text"], score_batch, "score double, predicted int, bytes_saved int"
        )


def train_toxicity_model(
    examples: DataFrame, window_words: int = 64, dictionary_words: int = 8192
) -> ToxicityModel:
    """Train and calibrate a model on all rows, using ``text`` and the 0/1 label ``toxic``.

    Rows with a null in either column are dropped, as are duplicates. Each dictionary holds at most
    ``dictionary_words`` words and stems. Without toxic examples, the model predicts only non-toxic.
    """
    labelled = examples.select(
        "text", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    examples = spill(
        labelled.distinct().withColumn("fold", pmod(F.hash("text"), _FOLDS))
    )
    vocabularies = annotate(
        examples, ["text"], _distinct_words, "words array<bigint>"
    ).drop("text")
    contents = _build_dictionary_contents(
        examples, _select_discriminative_words(vocabularies, dictionary_words)
    )
    fold_dictionaries = [
        CompressionDictionaries(
            contents[holdout, False], contents[holdout, True], window_words
        )
        for holdout in range(_FOLDS + 1)
    ]
    return ToxicityModel(
        fold_dictionaries[_NO_FOLD], _calibrate(examples, fold_dictionaries)
    )


def _hash_vocabulary(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and a (word hash, stem hash) row for each distinct word."""
    tokens = TokenizedTexts([text.lower().encode() for text in as_strings(texts)])
    vocabulary_strings = tokens.vocabulary.view(pa.large_string())
    stems = pc.utf8_slice_codeunits(
        vocabulary_strings, 0, _STEM_LETTERS
    ).dictionary_encode()

    def hash_values(values: pa.Array, seed: int) -> np.ndarray:
        digests = map(
            xxhash.xxh64_intdigest, values.to_numpy(zero_copy_only=False), repeat(seed)
        )
        return np.fromiter(digests, np.uint64, len(values)).view(np.int64)

    stem_hashes = hash_values(stems.dictionary, _STEM_SEED)[stems.indices.to_numpy()]
    return tokens, np.column_stack([hash_values(tokens.vocabulary, 0), stem_hashes])


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    tokens, hashes = _hash_vocabulary(texts)
    token_hashes = hashes.take(tokens.codes, axis=0)
    return [token_hashes[start:end] for start, end in pairwise(tokens.bounds)]


def _distinct_words(texts: pa.Array) -> tuple:
    """Hash each text's distinct words and their stems. A stem appears once per word form."""
    tokens, hashes = _hash_vocabulary(texts)
    packed_keys = np.sort(
        np.repeat(np.arange(len(texts)), tokens.counts) << 32 | tokens.codes
    )
    text_indices, codes = np.divmod(
        packed_keys[np.diff(packed_keys, prepend=-1) > 0], 1 << 32
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)) * hashes.shape[1]
    return (pa.LargeListArray.from_arrays(offsets, hashes.take(codes, axis=0).ravel()),)


def _select_discriminative_words(
    vocabularies: DataFrame, max_words: int
) -> dict[tuple[int, bool], np.ndarray]:
    """Return up to ``max_words`` words per held-out fold and class, by descending ``contrast``."""
    count_cols = {
        (holdout, toxic): f"uses_{holdout}_{toxic}"
        for holdout in range(_FOLDS + 1)
        for toxic in (False, True)
    }
    count_exprs = (
        count_if((col("fold") != holdout) & (col("toxic") == toxic)).alias(name)
        for (holdout, toxic), name in count_cols.items()
    )
    words = vocabularies.select("fold", "toxic", explode("words").alias("word"))
    word_counts = spill(words.groupBy("word").agg(*count_exprs))
    totals = word_counts.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_cols.values())
    ).first()

    def get_top_words(holdout: int, toxic: bool) -> np.ndarray:
        class_col = count_cols[holdout, toxic]
        other_col = count_cols[holdout, not toxic]
        class_share = (totals[class_col] + 1) / (
            totals[class_col] + totals[other_col] + 2
        )
        scored = word_counts.select(
            "word",
            _class_frequency_ratio(col(class_col), col(other_col), class_share).alias(
                "contrast"
            ),
        )
        ranked = scored.dropna().orderBy(desc("contrast"), "word").take(max_words)
        return np.array(
            list(map(tuple, ranked)), [("word", np.int64), ("contrast", np.float64)]
        )

    return {key: get_top_words(*key) for key in count_cols}


def _class_frequency_ratio(
    class_count: Column, other_count: Column, class_share: float
) -> Column:
    """Return a word's smoothed in-class/out-of-class count ratio, or null if not discriminative."""

    def g_test_term(observed: Column, expected_share: float) -> Column:
        return when(
            observed > 0,
            observed * log(observed / (class_count + other_count) / expected_share),
        ).otherwise(0)

    g_statistic = 2 * (
        g_test_term(class_count, class_share)
        + g_test_term(other_count, 1 - class_share)
    )
    is_overrepresented = class_count / class_share >= _MIN_CONTRAST * other_count / (
        1 - class_share
    )
    return when(
        is_overrepresented & (g_statistic >= _MIN_SIGNIFICANCE),
        class_count / (other_count + 1),
    )


def _build_dictionary_contents(
    examples: DataFrame, discriminative_words: dict[tuple[int, bool], np.ndarray]
) -> dict[tuple[int, bool], bytes]:
    """Build each dictionary from the union of its examples' most discriminative words."""

    def select_top_words(texts: pa.Array, folds: pa.Array, labels: pa.Array) -> tuple:
        words, offsets = flattened(*_distinct_words(texts))
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        fold, label = (
            column.to_numpy(zero_copy_only=False)[text_indices]
            for column in (folds, labels)
        )
        selected_words = [[] for _ in texts]
        for (holdout, toxic), ranked in discriminative_words.items():
            eligible = np.flatnonzero((fold != holdout) & (label == toxic))
            ranks = (
                pc.index_in(words[eligible], pa.array(ranked["word"]))
                .fill_null(-1)
                .to_numpy()
            )
            packed_keys = np.unique((text_indices[eligible] << 32 | ranks)[ranks >= 0])
            match_rows, match_ranks = np.divmod(packed_keys, 1 << 32)
            matches = ranked[match_ranks]
            best_indices = np.searchsorted(match_rows, match_rows)
            is_top = np.arange(len(match_rows)) - best_indices < _WORDS_PER_EXAMPLE
            is_top &= (
                matches["contrast"]
                >= _SHARE_OF_BEST * matches["contrast"][best_indices]
            )
            for row, word in zip(
                match_rows[is_top].tolist(), matches["word"][is_top].tolist()
            ):
                selected_words[row].append((holdout, word))
        return (selected_words,)

    output_schema = "nominated array<struct<left_out: int, word: bigint>>"
    selections = annotate(
        examples, ["text", "fold", "toxic"], select_top_words, output_schema
    )
    contents = defaultdict(bytes)
    for row in sorted(
        selections.select("toxic", inline("nominated")).distinct().collect()
    ):
        contents[row.left_out, row.toxic] += np.int64(row.word).tobytes()
    return contents


def _calibrate(
    examples: DataFrame, fold_dictionaries: Sequence[CompressionDictionaries]
) -> tuple[float, ...]:
    """Fit a logistic regression of the labels on out-of-fold distances (Platt, 1999)."""

    def compute_distance_bins(texts: pa.Array, folds: pa.Array) -> np.ndarray:
        word_hashes = _hash_words(texts)
        distances = np.zeros((len(texts), 2))
        for fold in range(_FOLDS):
            rows = np.flatnonzero(folds.to_numpy() == fold)
            distances[rows] = fold_dictionaries[fold].distances(
                [word_hashes[row] for row in rows]
            )
        return np.rint(np.arcsinh(distances) * _STEPS_PER_UNIT).astype(np.int32).T

    binned = annotate(
        examples, ["text", "fold"], compute_distance_bins, "best int, mean int"
    )
    bin_counts = sorted(binned.groupBy("best", "mean", "toxic").count().collect())
    # Add one non-toxic example with zero savings so that lack of evidence never predicts toxic.
    bins = np.array([*bin_counts, (0, 0, False, 1)], float)
    design = _build_design_matrix(bins[:, :2] / _STEPS_PER_UNIT)
    labels = bins[:, 2]
    counts = bins[:, 3]

    def loss(weights: np.ndarray) -> float:
        margins = np.where(labels, 1, -1) * (design @ weights)
        return (
            counts @ np.logaddexp(0, -margins) + _L2_PENALTY * (weights @ weights) / 2
        )

    weights = np.zeros(design.shape[1])
    while True:
        fitted = _sigmoid(design @ weights)
        gradient = design.T @ (counts * (fitted - labels)) + _L2_PENALTY * weights
        hessian = (
            design.T * counts * fitted * (1 - fitted)
        ) @ design + _L2_PENALTY * np.eye(len(weights))
        newton_step = np.linalg.solve(hessian, gradient)
        next_weights = min(
            (weights - newton_step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(next_weights) > loss(weights) * (1 - 1e-9):
            return tuple(weights.tolist())
        weights = next_weights


def _build_design_matrix(distances: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(distances)), distances])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
