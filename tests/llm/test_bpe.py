import hashlib
import json
import os
import random
import struct
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from spokeline.llm import queries
from spokeline.llm.bpe import BpeTokenizer
from spokeline.llm.bpe_trie import TrieEncoder
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_column_by_key,
)

WORD_LEVEL = queries.TOKENIZER_FILE
BYTE_LEVEL = "byte_bpe_50k.json"


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


def expected(name, text):
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return ids, library(name).decode(ids, skip_special_tokens=False)


def edge_case_texts():
    rng = random.Random(4)
    fragments = [
        *" \n\t ́aeé'sÄΣ1.<",
        "  ",
        "'ll",
        "</w>",
        "<|endoftext|>",
        "<|STARTOFTEXT|>",
    ]
    mixed_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    unicode_texts = [
        "".join(chr(rng.randrange(1, 0xD800)) for _ in range(40)) for _ in range(100)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *mixed_texts,
        *unicode_texts,
        "a" * 30_000,
        "ha" * 5_000,
        "-" * 999,
    ]


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    tokenizer = BpeTokenizer(tokenizer_path(name))
    texts = edge_case_texts()
    rows = collect_by_id(tokenizer.decode(tokenizer.encode(documents(spark, texts))))
    for doc_id, text in enumerate(texts):
        assert (rows[doc_id]["token_ids"], rows[doc_id]["decoded"]) == expected(
            name, text
        )
        assert name != BYTE_LEVEL or rows[doc_id]["decoded"] == (text or "")


def test_digests_match_reference_tokenizer(spark, small_tables):
    rows = collect_by_id(queries.token_digests(spark, small_tables))
    for doc_id, text in read_column_by_key(small_tables, "documents", "text").items():
        ids, decoded = expected(WORD_LEVEL, text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        assert list(rows[doc_id].values()) == [doc_id, len(ids), *digests]


@settings(deadline=None, max_examples=300)
@given(
    st.randoms(use_true_random=False), st.sets(st.text("abc", min_size=1), max_size=30)
)
def test_trie_matches_reference_bpe_for_random_merges(rng, words):
    tokens, merges = list("abc"), []
    for _ in range(25):
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 8:
            tokens.append("".join(pair))
            merges.append(pair)
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    expected_ids = {
        word: [token.id for token in BPE(vocab, merges).tokenize(word)]
        for word in words
    }
    assert dict(TrieEncoder(vocab, merges).encode(words)) == expected_ids


def test_shared_prefix_is_encoded_once():
    class CountingEncoder(TrieEncoder):
        prefixes = 0

        def _advance(self, last_tokens, tail):
            self.prefixes += 1
            return super()._advance(last_tokens, tail)

    words = ["abab", "ababa", "abb", "ab", "b"]
    encoder = CountingEncoder({"a": 0, "b": 1, "ab": 2}, [("a", "b")])
    assert dict(encoder.encode(words))["ababa"] == [2, 2, 0]
    assert encoder.prefixes == len(
        {word[:end] for word in words for end in range(1, 6)}
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    ids, text = expected(BYTE_LEVEL, "Hello world")
    rows = [(0, [ids[0], None, 999_999, -1, ids[1]]), (1, None), (2, [127])]
    df = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    decoded = collect_by_id(BpeTokenizer(tokenizer_path(BYTE_LEVEL)).decode(df))
    assert [decoded[doc_id]["decoded"] for doc_id in range(3)] == [text, "", "�"]


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE_LEVEL)).read_text())
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="white space"):
        BpeTokenizer(str(tmp_path / "unsplit.json"))
