import random
import re
from collections import Counter

import pytest

from spokeline.llm import queries
from spokeline.llm.label_model import MAX_RULES, Rule, fit_label_model
from spokeline.llm.quality_classifier import train_quality_classifier
from spokeline.llm.quality_rules import judge_quality
from spokeline.llm.signals import with_signals
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    junk,
    prose,
    read_column_by_key,
    write_corpus,
)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + k
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def compute_recall_by_label(verdicts, data_dir):
    """Return recall for the low-quality (0) and high-quality (1) labels, in that order."""
    labels = read_column_by_key(data_dir, "labels", "quality")
    correct_counts = Counter(
        label for doc_id, label in labels.items() if verdicts[doc_id]["kept"] == label
    )
    return [
        correct_counts[label] / list(labels.values()).count(label) for label in (0, 1)
    ]


def test_counts_match_reference_implementation(spark, small_tables, tmp_path):
    rng = random.Random(1)
    repetitive_texts = [" ".join(rng.choices("ab\n", k=length)) for length in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *read_column_by_key(small_tables, "documents", "text").values(),
    ]
    verdicts = collect_by_id(
        queries.quality_verdicts(spark, write_corpus(tmp_path, texts))
    )
    for doc_id, text in enumerate(texts):
        assert reference_counts(text or "").items() <= verdicts[doc_id].items()
        assert not (verdicts[doc_id]["base_failed"] and verdicts[doc_id]["kept"])


def test_repeated_word_ratio_at_threshold_passes(spark):
    repeated_phrase = "one two three four five"
    texts = [
        f"{repeated_phrase} {prose(1, length)} {repeated_phrase}" for length in (40, 39)
    ]
    verdicts = collect_by_id(judge_quality(documents(spark, texts)))
    assert [verdicts[doc_id]["base_failed"] for doc_id in (0, 1)] == [False, True]


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = random.Random(2)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.6)

    def simulate_votes(true_label):
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return [vote * (rng.random() < 0.7) for vote in votes]

    rows = [simulate_votes(1 if rng.random() < 0.7 else -1) for _ in range(20_000)]
    rules = [Rule.on(name, name, good="> 0", bad="< 0") for name in "abcde"]
    model = fit_label_model(spark.createDataFrame(rows, list("abcde")), rules)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="rules"):
        fit_label_model(
            spark.range(1), [Rule("any", "true", "false")] * (MAX_RULES + 1)
        )


def test_single_negative_vote_does_not_reject_document(spark):
    texts_without_periods = [prose(seed).replace(".", "\n") for seed in range(20)]
    texts = [
        *texts_without_periods,
        *map(junk, range(40)),
        *map(prose, range(100, 300)),
    ]
    verdicts = collect_by_id(judge_quality(documents(spark, texts)))
    assert all(verdicts[doc_id]["objections"] == ["sentences"] for doc_id in range(20))
    assert {doc_id for doc_id, row in verdicts.items() if not row["kept"]} == set(
        range(20, 60)
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    texts = [prose(length, length) for length in range(12, 200)]
    assert judge_quality(documents(spark, texts)).where("NOT kept").isEmpty()


def test_signals_plan_has_no_python_udfs_or_shuffles(spark, small_tables):
    signals_df = with_signals(spark.read.parquet(f"{small_tables}/documents.parquet"))
    plan = signals_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.quality_scores])
def test_verdicts_agree_with_held_out_labels(spark, medium_tables, query):
    recall_on_bad, recall_on_good = compute_recall_by_label(
        collect_by_id(query(spark, medium_tables)), medium_tables
    )
    assert recall_on_bad >= 0.9
    assert recall_on_good >= 0.98


def test_classifier_generalizes_to_unseen_texts(spark):
    train_df = documents(spark, [*map(junk, range(60)), *map(prose, range(100, 400))])
    classifier = train_quality_classifier(train_df, sample_size=200, buckets=1 << 12)
    test_df = documents(
        spark, [*map(junk, range(500, 520)), *map(prose, range(600, 640))]
    )
    predictions = collect_by_id(classifier.score(test_df))
    assert {doc_id for doc_id, row in predictions.items() if not row["kept"]} == set(
        range(20)
    )
