"""Test every operator on nulls, duplicates, very long texts, column collisions and empty tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from spokeline.llm.decontamination import decontaminate
from spokeline.llm.passages import PassageFinder
from spokeline.llm.pii import replace_personal_data
from spokeline.llm.quality_classifier import train_quality_classifier
from spokeline.llm.quality_rules import judge_quality
from spokeline.llm.queries import load_default_tokenizer
from spokeline.llm.secret_scan import train_secret_scanner
from spokeline.llm.simhash import simhash_components
from spokeline.llm.toxicity import train_toxicity_model
from spokeline.operators.lookup import BROADCAST_LIMIT_SETTING, ROWS_PER_TASK_SETTING
from tests.llm.texts import EDGE_CASE_TEXTS, prose
from tests.support.compare import collect_rows

# The email address and credential are fake test data.
LONG_TEXT = (
    f"{prose(1, 60_000)} {'x' * 100_000} write to a@example.com, token=abcdefghijklmnop"
)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, LONG_TEXT),
    (21, LONG_TEXT),
    (None, None),
    (None, prose(2)),
]
ROWS += [(22, prose(3))] * 30 + [(22, prose(4)), (23, prose(3))]
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "n_words kept Score predicted spans item_ids clean_text token_ids decoded fingerprint secrets "
    "entities passages version document row pattern features words root count _0 _words a.b"
).split()


def decontaminated(docs):
    return decontaminate(
        docs, docs.sparkSession.sql("SELECT 1 AS item_id, 'write to a' AS text")
    )


def toxicity_scored(docs):
    return train_toxicity_model(docs.withColumn("toxic", col("doc_id") == 3)).score(
        docs
    )


def round_tripped(docs):
    tokenizer = load_default_tokenizer()
    return tokenizer.decode(tokenizer.encode(docs))


# Each entry: (operator, SQL expression over its output, expected value for a null text, expected
# value for the second long text).
OPERATORS = {
    "quality rules": (judge_quality, "n_words", 0, 60_005),
    "toxicity": (toxicity_scored, "predicted", 0, 0),
    "decontamination": (decontaminated, "n_hit", 0, 3),
    "tokens": (
        round_tripped,
        "endswith(replace(decoded, ' '), 'mnop</w>')",
        False,
        True,
    ),
    "classifier": (
        lambda docs: train_quality_classifier(docs).score(docs),
        "score < 1",
        True,
        True,
    ),
    "simhash": (simhash_components, "component_id", 0, 20),
    "secrets": (
        lambda docs: train_secret_scanner(docs).scan(docs),
        "size(secrets)",
        0,
        1,
    ),
    "personal data": (
        lambda docs: replace_personal_data(docs, "key"),
        "size(entities)",
        0,
        1,
    ),
    "passages": (PassageFinder().remove_repeats, "n_repeated", 0, 60_008),
}


@pytest.fixture(scope="module")
def docs(spark):
    df = spark.createDataFrame(ROWS, "doc_id bigint, text string").coalesce(3)
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return df.select("*", *extra_columns, lit(None).cast("string").alias("lang"))


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_input_row(docs, settings, name):
    settings({BROADCAST_LIMIT_SETTING: "0", ROWS_PER_TASK_SETTING: "10"})
    operator, metric_expr, expected_for_null, expected_for_long = OPERATORS[name]
    result = operator(docs)
    assert max(Counter(map(str.lower, result.columns)).values()) == 1
    rows = collect_rows(result.selectExpr("doc_id", metric_expr))
    assert Counter(doc_id for doc_id, _ in rows) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    assert (dict(rows)[0], dict(rows)[21]) == (expected_for_null, expected_for_long)
    if name != "simhash":
        assert {"lang", "version", "document", "row", "_0", "a.b"} <= set(
            result.columns
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(docs, name):
    operator, metric_expr, *_ = OPERATORS[name]
    assert collect_rows(operator(docs.limit(0)).selectExpr(metric_expr)) == []
