"""Corpus pipeline: toxicity filtering, deduplication, decontamination, redaction and tokenization.

Each stage takes a session, the output of the previous stage, and the data folder containing the
labelled documents and the ``benchmark``. All stages except the last preserve their input columns,
regardless of name, and update ``n_chars`` when the text changes. Any column may contain nulls, null
text is treated as empty, text is never truncated, and an empty input produces an empty output.
"""

from __future__ import annotations

import argparse
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from spokeline.llm.corpus import (
    repartition_small_table,
    read_corpus_table,
    transform_documents,
)
from spokeline.llm.decontamination import decontaminate
from spokeline.llm.queries import load_default_tokenizer, train_corpus_toxicity_model
from spokeline.llm.secret_scan import train_secret_scanner
from spokeline.llm.simhash import drop_near_duplicates
from spokeline.session import build_session
from spokeline.storage import (
    exists,
    input_digest,
    escape_glob,
    replace_table,
    create_scratch_folder,
    touch,
)

_INPUT_TABLES = "documents", "labels", "benchmark"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Empty texts and duplicate rows are preserved.
    """
    model = train_corpus_toxicity_model(spark, sf_dir)
    return transform_documents(docs, lambda df: model.score(df).where("predicted = 0"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the smallest id. Empty texts form one cluster."""
    return transform_documents(
        docs, lambda df: drop_near_duplicates(df, shingle_words=4, max_distance=4)
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark and drop fully contaminated documents."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return transform_documents(
        docs,
        lambda df: decontaminate(df, benchmark).where("n_hit = 0 OR n_hit < n_words"),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder. No rows are dropped."""
    return transform_documents(docs, lambda df: train_secret_scanner(df).scan(df))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``ids_sha256``.

    Existing columns with those names are overwritten.
    """
    return load_default_tokenizer().encode(repartition_small_table(docs)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    If ``work_folder`` is set, outputs persist there and an interrupted run resumes after the last
    completed stage. The run starts over if the names or size of the input files have changed.
    Otherwise, outputs are kept in the shared scratch folder until the application ends.
    """
    work_folder = work_folder or create_scratch_folder(spark, "corpus")
    inputs = {name: read_corpus_table(spark, sf_dir, name) for name in _INPUT_TABLES}
    digest = sha256(" ".join(map(input_digest, inputs.values())).encode()).hexdigest()
    docs = inputs["documents"]
    for name, stage in STAGES:
        table_path = f"{work_folder}/{name}"
        marker_path = f"{table_path}/_inputs-{digest}"
        if not exists(spark, marker_path):
            replace_table(stage(spark, docs, sf_dir), table_path)
            touch(spark, marker_path)
        docs = spark.read.parquet(escape_glob(table_path))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and encode a corpus.")
    parser.add_argument(
        "tables", help="folder of documents, labels and benchmark, as NAME.parquet"
    )
    parser.add_argument(
        "output", help="folder that gets one table per stage; the last is 'tokens'"
    )
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables, arguments.output)
