import random
import re
from itertools import combinations

import pytest
import xxhash

from spokeline.llm import queries
from spokeline.llm.simhash import (
    bytes_to_combine,
    drop_near_duplicates,
    link_fingerprints,
    simhash_components,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    prose,
    read_column_by_key,
    write_corpus,
)
from tests.support.compare import assert_same_rows


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[pos : pos + 4]).encode(), 42)
        for pos in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=4):
    labels = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance and labels[
            i
        ] != labels[j]:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def test_query_matches_all_pairs_reference(spark, small_tables, tmp_path):
    near_duplicates = [f"{prose(1, 900)} ending {i}" for i in range(20)]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        "a b c d e",
        *read_column_by_key(small_tables, "documents", "text").values(),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    assert_same_rows(
        queries.near_duplicate_groups(spark, write_corpus(tmp_path, texts)),
        zip(
            range(len(texts)),
            (f"{value:016x}" for value in fingerprints),
            reference_components(fingerprints),
        ),
    )


@pytest.mark.parametrize(
    ("distance", "tile_size", "combined"),
    [(4, 1024, None), (4, 8, None), (1, 4, None), (7, 50, None), (4, 8, 4)],
)
def test_components_match_reference_for_dense_clusters_and_chains(
    spark, distance, tile_size, combined
):
    rng = random.Random(distance)

    def flip_bits(value, count):
        # Flip each bit in a different byte, which is the worst case for a byte-based index.
        return value ^ sum(
            1 << 8 * byte + rng.randrange(8) for byte in rng.sample(range(8), count)
        )

    fingerprints = [rng.getrandbits(64)]
    for _ in range(200):
        fingerprints.append(
            flip_bits(fingerprints[-1], distance + (rng.random() < 0.1))
        )
    fingerprints += [
        flip_bits(fingerprints[0], rng.randrange(2, 6)) for _ in range(200)
    ]
    rng.shuffle(fingerprints)
    signed_rows = [
        (doc_id, value - (value >> 63 << 64))
        for doc_id, value in enumerate(fingerprints)
    ]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id bigint, fingerprint bigint"
    )
    linked = collect_by_id(
        link_fingerprints(fingerprints_df, distance, tile_size, combined)
    )
    roots = [linked[doc_id]["root"] for doc_id in range(len(fingerprints))]
    assert list(map(roots.index, roots)) == reference_components(fingerprints, distance)


@pytest.mark.parametrize("fingerprints", [10**3, 10**9, 10**10, 10**12])
def test_expected_bucket_size_is_bounded_as_corpus_grows(fingerprints):
    assert fingerprints / 256 ** bytes_to_combine(fingerprints, 4) <= 256


def test_rejects_hamming_distance_too_large_for_byte_index(spark):
    with pytest.raises(ValueError, match="8 bits"):
        link_fingerprints(spark.range(1).toDF("fingerprint"), 8)


def test_keeps_one_row_per_near_duplicate_group(spark):
    text_a, text_b, text_c, text_d = map(prose, range(4))
    rows = [
        (5, text_a),
        (3, text_a.replace(" ", "  ")),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
    ]
    rows += [(None, text_d), (None, text_d), (8, None), (9, "")]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert_same_rows(
        drop_near_duplicates(docs_df),
        [rows[1], (7, text_b), (7, text_c), rows[6], (8, None)],
    )
    assert_same_rows(
        simhash_components(docs_df).drop("fingerprint"),
        [(5, 3), (3, 3), (None, 3), *[(7, 7)] * 3, *[(None, None)] * 2, (8, 8), (9, 8)],
    )
