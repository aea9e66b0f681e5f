"""Generators for synthetic clean and low-quality text, and helpers for small document tables."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.compare import collect_records

_SYLLABLES = "ba ko ri ten mu sal do fi gan le wo pri ché ñu ös".split()
_FUNCTION_WORDS = "the of and to in a is it".split()

# Covers whitespace variants, scripts without spaces, non-BMP characters and letters whose
# length changes on case conversion.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Two WORDS",
    "one word here\x1c\x85",
    "İstanbul ǅ ſecret STRAẞE ΟΔΥΣΣΕΥΣ é K",
    "日本語のテキスト 😀😀 𝒳 \x00 nul",
    "line\r\nline\r\n\n \nline\nline",
    "$1 \\ {a} [b] <c> 100% #tag *x* a|b &amp;",
]


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no passages."""
    rng, sentences = random.Random(seed), []
    for start in range(0, words, 12):
        sentence = [_random_word(rng) for _ in range(min(12, words - start))]
        sentences.append(
            " ".join(sentence).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
    return "".join(sentences).strip()


def junk(seed: int) -> str:
    """Generate deliberately corrupted text: symbol noise, all caps, lists or repeated words."""
    words = prose(seed).split()
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 3),
        " ".join(word for word in words[:4] for _ in range(30)),
    ][seed % 4]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return spark.createDataFrame(_make_documents_table(texts)).repartition(3)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {record[key]: record for record in collect_records(df)}


def write_corpus(
    data_dir: Path, texts: Iterable[str | None], **tables: pa.Table
) -> str:
    for name, table in {"documents": _make_documents_table(texts), **tables}.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_column_by_key(
    data_dir: str, table: str, column: str, key: str = "doc_id"
) -> dict:
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns[key], columns[column]))


def _random_word(rng: random.Random) -> str:
    if rng.random() < 0.3:
        return rng.choice(_FUNCTION_WORDS)
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))


def _make_documents_table(texts: Iterable[str | None]) -> pa.Table:
    texts = pa.array(texts, pa.string())
    return pa.table({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts})
