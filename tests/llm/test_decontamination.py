import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokeline.llm import queries
from spokeline.llm.decontamination import decontaminate
from spokeline.llm.fm_index import PADDING, FmIndex, build_suffix_array
from spokeline.storage import list_names, get_shared_folder
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_column_by_key,
)

TOKEN_SEQUENCES = st.lists(st.integers(0, 3), max_size=150)


def words_of(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_overlap(texts, items, ngram_size=10):
    """Yield each text's word count, matched word positions and matching benchmark item IDs."""
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = words_of(item_text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    for words in map(words_of, texts):
        hit_positions, item_ids = set(), set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + ngram_size, len(words)) + 1):
                if words[start:end] in item_ids_by_ngram:
                    hit_positions.update(range(start, end))
                    item_ids |= item_ids_by_ngram[words[start:end]]
        yield len(words), hit_positions, sorted(map(str, item_ids - {None}))


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@given(TOKEN_SEQUENCES)
def test_suffix_array_is_sorted(symbols):
    text = [*symbols, 4]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@given(
    TOKEN_SEQUENCES,
    st.lists(st.integers(0, 4), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_fm_index_locates_every_occurrence(symbols, phrase, sample_rate):
    index = FmIndex(np.array([*symbols, 5]), 6, sample_rate)
    (first,), (count,) = index.search(np.array([[PADDING, *phrase]]))
    starts = [
        pos for pos in range(len(symbols)) if symbols[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == starts


def test_overlap_query_matches_reference_implementation(spark, small_tables):
    texts = read_column_by_key(small_tables, "documents", "text")
    items = read_column_by_key(small_tables, "benchmark", "text", key="item_id").items()
    actual = collect_by_id(queries.benchmark_overlap(spark, small_tables).drop("spans"))
    for doc_id, (n_words, hit_positions, item_ids) in zip(
        texts, reference_overlap(texts.values(), items)
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected = [
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        ]
        assert list(actual[doc_id].values()) == expected
    assert any(row["contaminated"] for row in actual.values())


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 120, "shard_bytes": 300}])
def test_results_are_independent_of_block_and_shard_size(spark, sizes):
    rng = random.Random(3)

    def make_random_text(length_limit):
        return " ".join(
            rng.choices(
                ["a", "B,", "b", "é", "É", "c-d"], k=rng.randrange(length_limit)
            )
        )

    texts = [*EDGE_CASE_TEXTS, *(make_random_text(60) for _ in range(80))]
    items = [(rng.randrange(5, 15), make_random_text(8) + " a a") for _ in range(14)]
    items += [(None, "two words"), (1, None), (2, "..."), (3, "😀😀"), *items[:2]]
    actual = collect_by_id(
        decontaminate(documents(spark, texts), benchmark(spark, items), 4, **sizes)
    )
    for doc_id, (n_words, hit_positions, item_ids) in enumerate(
        reference_overlap(texts, items, 4)
    ):
        row, words = actual[doc_id], words_of(texts[doc_id])
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert {
            pos for span in row["spans"] for pos in range(*span.values())
        } == hit_positions
        assert words_of(row["clean_text"]) == tuple(
            word for pos, word in enumerate(words) if pos not in hit_positions
        )


def test_multiple_blocks_leave_one_scratch_copy(spark):
    def list_scratch_copies():
        return set(list_names(spark, get_shared_folder(spark), "marked-*"))

    texts = [prose(seed, 20) for seed in range(4)]
    existing_copies = list_scratch_copies()
    benchmark_df = benchmark(spark, list(enumerate(texts)))
    actual = collect_by_id(
        decontaminate(documents(spark, texts), benchmark_df, block_bytes=150)
    )
    assert [row["n_hit"] for row in actual.values()] == [20] * 4
    assert len(list_scratch_copies() - existing_copies) == 1


def test_removes_overlapping_matches_as_one_span(spark):
    texts = ["Über: One, two; THREE four. Rest", "the end is one", "two three"]
    actual = collect_by_id(
        decontaminate(
            documents(spark, texts), benchmark(spark, [(7, "one two three four")]), 3
        )
    )
    assert actual[0]["spans"] == [{"start": 1, "end": 5}]
    assert [actual[doc_id]["clean_text"] for doc_id in range(3)] == [
        "Über: . Rest",
        *texts[1:],
    ]


def test_empty_benchmark_leaves_texts_unchanged(spark):
    actual = collect_by_id(
        decontaminate(documents(spark, EDGE_CASE_TEXTS), benchmark(spark, []))
    )
    assert [
        actual[doc_id]["clean_text"] for doc_id in sorted(actual)
    ] == EDGE_CASE_TEXTS
