"""Quality filtering that combines rules by weighted vote rather than as hard filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, expr, when

from spokeline.llm.label_model import Rule, fit_label_model
from spokeline.llm.signals import with_signals
from spokeline.storage import checkpoint

RULES = (
    Rule.on("length", "n_words", good=">= 50", bad="< 10"),
    Rule.on(
        "symbols", "try_divide(n_symbols, word_chars)", good="<= 0.01", bad=">= 0.05"
    ),
    Rule.on(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", good="<= 0.1", bad="> 0.3"
    ),
    Rule.on(
        "repeated_phrases",
        "try_divide(n_repeat_words, n_words)",
        good="<= 0.05",
        bad="> 0.2",
    ),
    # Unlike the plain type-token ratio, this log ratio barely decreases as a text gets longer.
    Rule.on(
        "variety",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        good=">= 0.85",
        bad="< 0.7",
    ),
    Rule.on(
        "capitals", "try_divide(n_capitals, n_letters)", good="<= 0.15", bad=">= 0.5"
    ),
    Rule.on(
        "plain_words", "try_divide(n_plain_words, n_words)", good=">= 0.9", bad="< 0.7"
    ),
    Rule(
        "function_words",
        good="n_function_words > 0.1 * n_words",
        bad="n_function_words < 0.03 * n_words AND n_words >= 30",
    ),
    Rule(
        "sentences",
        good="n_ended_lines > 0.7 * n_lines",
        bad="n_ended_lines < 0.2 * n_lines AND n_lines >= 3",
    ),
)


def judge_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Score each document by rule votes, weighted by accuracies estimated from all documents.

    Adds the counts from ``with_signals``, which rules can reference alongside the input columns,
    and:

    - ``objections``: the names of the rules that vote against the document;
    - ``quality``: the posterior probability that it is good;
    - ``base_failed``: it has fewer than 10 words, or over 20% of them are in repeated phrases;
    - ``kept``: ``base_failed`` is false and ``quality >= threshold``.

    Null and empty texts have no words, so they fail. Duplicate rows are all counted and returned.
    Other columns may be null, and existing columns with the output names are overwritten. Empty
    input gives an empty result. Signals are computed once over the full text, with built-in
    functions and no shuffle. ``text`` is dropped because the rows are checkpointed to fit the model.
    """
    signals = checkpoint(with_signals(docs).drop("text"))
    quality = fit_label_model(signals, rules).posterior()
    failed_rules = array(*(when(rule.vote() < 0, rule.name) for rule in rules))
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return signals.withColumns(
        {
            "objections": array_compact(failed_rules),
            "quality": quality,
            "base_failed": base_failed,
            "kept": ~base_failed & (quality >= threshold),
        }
    )
