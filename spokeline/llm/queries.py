"""Queries that run the corpus operators on a data directory's tables with default parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from spokeline.llm.bpe import BpeTokenizer
from spokeline.llm.corpus import is_held_out, repartition_small_table, read_corpus_table
from spokeline.llm.decontamination import decontaminate
from spokeline.llm.passages import PassageFinder
from spokeline.llm.pii import replace_personal_data
from spokeline.llm.quality_classifier import train_quality_classifier
from spokeline.llm.quality_rules import judge_quality
from spokeline.llm.secret_scan import LEARNED, PATTERNS, train_secret_scanner
from spokeline.llm.simhash import simhash_components
from spokeline.llm.toxicity import ToxicityModel, train_toxicity_model
from spokeline.operators.lookup import lookup

TOKENIZER_FILE = "word_bpe_49k.json"
# If unset, surrogates are derived from the public sample key below. Set it for real data.
PII_KEY_SETTING = "spark.spokeline.pii.secret"
_SAMPLE_KEY = "sample data only"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's basic counts, and whether the weighted votes of the quality rules keep it."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = judge_quality(_texts(spark, data_dir))
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "objections"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without held-out labels."""
    scored = train_corpus_toxicity_model(spark, data_dir).score(_texts(spark, data_dir))
    held_out = is_held_out(col("doc_id")).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "bytes_saved")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matched items."""
    annotated = decontaminate(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    tokenizer = load_default_tokenizer()
    decoded = tokenizer.decode(tokenizer.encode(_texts(spark, data_dir)).drop("text"))
    digest = sha2("decoded", 256).alias("decoded_sha256")
    return decoded.select("doc_id", "n_tokens", "ids_sha256", digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a weakly supervised classifier trained on the same corpus."""
    docs = _texts(spark, data_dir)
    return train_quality_classifier(docs).score(docs).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return simhash_components(_texts(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with a count per kind."""
    docs = _texts(spark, data_dir)

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        matching = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return size(matching).cast("bigint").alias(f"n_{kind}")

    pattern_secrets = F.filter("secrets", lambda secret: secret["kind"] != LEARNED)
    return (
        train_secret_scanner(docs)
        .scan(docs)
        .select(
            "doc_id",
            *map(count_secrets, PATTERNS),
            sha2(format_spans(pattern_secrets), 256).alias("base_sha256"),
            format_spans(col("secrets")).alias("spans"),
            count_secrets(LEARNED),
        )
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text with surrogates for its personal data, and the kinds that it held."""
    key = spark.conf.get(PII_KEY_SETTING, _SAMPLE_KEY)
    return replace_personal_data(_texts(spark, data_dir), key).select(
        "doc_id",
        col("clean_text").alias("text"),
        size("entities").cast("bigint").alias("n_entities"),
        col("entities.kind").alias("kinds"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that also occur in an earlier document, and list them with their sources."""
    return (
        PassageFinder()
        .remove_repeats(_texts(spark, data_dir))
        .select(
            "doc_id",
            "n_words",
            "n_repeated",
            "passages",
            col("clean_text").alias("text"),
        )
    )


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir`` that aren't held out."""
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "toxic")
    train_labels = labels.dropna().where(~is_held_out(col("doc_id"))).distinct()
    return train_toxicity_model(
        lookup(_texts(spark, data_dir), train_labels, ["doc_id"])
    )


def load_default_tokenizer(folder: str | None = None) -> BpeTokenizer:
    """Load the word-level tokenizer from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return BpeTokenizer(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_table(
        read_corpus_table(spark, data_dir, "documents")
    ).select("doc_id", "text")
