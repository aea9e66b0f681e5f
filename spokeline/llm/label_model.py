"""Weak supervision: estimate the accuracy of heuristic rules from their agreement alone.

A rule votes good, votes bad or abstains. Votes are assumed conditionally independent given a
document's latent class, and each rule has separate accuracies on good and bad documents (Dawid and
Skene, 1979). Expectation-maximisation estimates them from document counts per vote pattern, so the
corpus is scanned once and the cost of fitting doesn't grow with its size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr, lit, when

# There are at most 3 ** len(rules) vote patterns, which bounds the rows collected to the driver.
MAX_RULES = 12
# Priors: a rule passes nearly all good documents and flags half of the bad ones, and most documents
# are good. The prior weight is a pseudo-count of documents.
_BELIEF_ON_GOOD = 0.98
_BELIEF_ON_BAD = 0.5
_BELIEVED_GOOD_SHARE = 0.8
_PRIOR_WEIGHT = 10
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 5000


@dataclass(frozen=True)
class Rule:
    """A labelling rule defined by two SQL predicates.

    The rule abstains if neither is true. If both are true, ``bad`` takes precedence.
    """

    name: str
    good: str
    bad: str

    @classmethod
    def on(cls, name: str, metric: str, *, good: str, bad: str) -> Rule:
        """Create a rule that compares a metric with two thresholds and abstains if it is null."""
        return cls(name, f"({metric}) {good}", f"({metric}) {bad}")

    def vote(self) -> Column:
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents and the per-class accuracy of each rule."""

    rules: tuple[Rule, ...]
    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def posterior(self) -> Column:
        """Return the probability that a row is good: at least 0.5 unless a rule votes bad."""
        log_odds = lit(math.log(self.good_share / (1 - self.good_share)))
        weights = _vote_weights(
            np.array(self.accuracy_on_good), np.array(self.accuracy_on_bad)
        )
        for rule, pos_weight, neg_weight in zip(self.rules, *weights):
            log_odds += lit([float(neg_weight), 0.0, float(pos_weight)])[
                rule.vote() + 1
            ]
        return 1 / (1 + exp(-log_odds))


def fit_label_model(df: DataFrame, rules: Sequence[Rule]) -> LabelModel:
    """Fit a label model to the rules' votes on all rows. Empty input yields the priors."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"A label model takes 1 to {MAX_RULES} rules, not {len(rules)}."
        )
    votes = [rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules)]
    pattern_counts = np.array(sorted(df.groupBy(*votes).count().collect())).reshape(
        -1, len(rules) + 1
    )
    pos_votes = pattern_counts[:, :-1] > 0
    neg_votes = pattern_counts[:, :-1] < 0
    counts = pattern_counts[:, -1]

    good_share = _BELIEVED_GOOD_SHARE
    sensitivity = np.full(len(rules), _BELIEF_ON_GOOD)
    specificity = np.full(len(rules), _BELIEF_ON_BAD)
    for _ in range(_MAX_ITERATIONS):
        previous_params = np.hstack([good_share, sensitivity, specificity])
        pos_weights, neg_weights = _vote_weights(sensitivity, specificity)
        log_likelihood_ratio = pos_votes @ pos_weights + neg_votes @ neg_weights
        good_counts = counts / (
            1 + (1 - good_share) / good_share * np.exp(-log_likelihood_ratio)
        )
        bad_counts = counts - good_counts

        # Two lower bounds prevent label switching: no rule is worse than chance, and good
        # documents are the majority class.
        good_share = max(
            _smoothed_accuracy(
                good_counts.sum(), bad_counts.sum(), _BELIEVED_GOOD_SHARE
            ),
            0.5,
        )
        sensitivity = _smoothed_accuracy(
            good_counts @ pos_votes, good_counts @ neg_votes, _BELIEF_ON_GOOD
        )
        specificity = np.maximum(
            _smoothed_accuracy(
                bad_counts @ neg_votes, bad_counts @ pos_votes, _BELIEF_ON_BAD
            ),
            1 - sensitivity,
        )
        if (
            np.abs(
                np.hstack([good_share, sensitivity, specificity]) - previous_params
            ).max()
            < _TOLERANCE
        ):
            break
    return LabelModel(
        tuple(rules),
        float(good_share),
        tuple(sensitivity.tolist()),
        tuple(specificity.tolist()),
    )


def _vote_weights(
    sensitivity: np.ndarray, specificity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the contributions of positive and negative votes to the log odds of the good class."""
    return np.maximum(np.log(sensitivity / (1 - specificity)), 0), np.log(
        (1 - sensitivity) / specificity
    )


def _smoothed_accuracy(num_correct, num_incorrect, prior: float):
    return (num_correct + prior * _PRIOR_WEIGHT) / (
        num_correct + num_incorrect + _PRIOR_WEIGHT
    )
