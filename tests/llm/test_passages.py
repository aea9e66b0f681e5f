import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokeline.llm import chaining, queries
from spokeline.llm.bundles import filter_candidate_pairs
from spokeline.llm.chaining import (
    GAP_COST,
    Anchor,
    align,
    align_through,
    build_anchors,
    chain_anchors,
    may_align,
)
from spokeline.llm.excerpts import PAGE_WORDS, Excerpts
from spokeline.llm.passages import PassageFinder
from spokeline.llm.seeds import SeedThreshold
from spokeline.llm.words import tokenize_words
from spokeline.operators.lookup import ROWS_PER_TASK_SETTING
from spokeline.storage import spill
from tests.llm.texts import collect_by_id, documents, prose, read_column_by_key
from tests.support.compare import collect_rows
from tests.support.shuffles import shuffle_files

PASSAGE = prose(0, 200).split()
MIN_LENGTH_PASSAGE = prose(1, 50).split()


def amid(seed, words):
    """Return the words as text, padded on each side with 30 filler words unique to the seed."""
    filler = [f"only{seed}x{i}" for i in range(60)]
    return " ".join([*filler[:30], *words, *filler[30:]])


TEXTS = {
    "first scrap": amid(10, MIN_LENGTH_PASSAGE[:40]),
    "second scrap": amid(11, MIN_LENGTH_PASSAGE[10:]),
    "original": amid(12, PASSAGE),
    "copy": amid(
        13, [word.upper() + "," if word.isascii() else word for word in PASSAGE]
    ),
    "edited": amid(
        14,
        [
            *PASSAGE[:40],
            "new",
            *PASSAGE[41:90],
            "x",
            "y",
            *PASSAGE[90:150],
            *PASSAGE[153:],
        ],
    ),
    "reordered": amid(15, [*PASSAGE[120:], *PASSAGE[:70]]),
    "too short": amid(16, PASSAGE[:49]),
    "behind scraps": amid(17, MIN_LENGTH_PASSAGE),
    "behind scraps again": amid(18, MIN_LENGTH_PASSAGE),
    "stammer": "la " * 300,
    "stammer again": "la " * 300,
}


@pytest.fixture(scope="module")
def found(spark):
    rows = collect_by_id(
        PassageFinder().remove_repeats(documents(spark, TEXTS.values()))
    )
    return {name: rows[doc_id] for doc_id, name in enumerate(TEXTS)}


def get_passage_tuples(row):
    return [tuple(passage.values()) for passage in row["passages"]]


def test_removes_later_duplicate_and_keeps_original(found):
    assert get_passage_tuples(found["copy"]) == [(30, 230, 2, 30, 230, 1.0)]
    assert (
        tokenize_words(found["copy"]["clean_text"].encode())
        == amid(13, []).encode().split()
    )
    for name in ("original", "too short", "first scrap", "second scrap", "stammer"):
        assert (found[name]["n_repeated"], found[name]["clean_text"]) == (
            0,
            TEXTS[name],
        )


def test_edited_passage_yields_one_alignment(found):
    assert get_passage_tuples(found["edited"]) == [(30, 229, 2, 30, 230, 1 - 6 / 200)]


def test_reordered_segments_yield_two_passages(found):
    assert get_passage_tuples(found["reordered"]) == [
        (30, 110, 2, 150, 230, 1.0),
        (110, 180, 2, 30, 100, 1.0),
    ]


def test_earlier_fragments_do_not_mask_exact_duplicate(found):
    assert get_passage_tuples(found["behind scraps"]) == []
    assert get_passage_tuples(found["behind scraps again"]) == [
        (30, 80, 7, 30, 80, 1.0)
    ]


def test_earlier_fragments_do_not_mask_near_duplicate(spark):
    # The synthetic substitution prevents an exact match of 50 consecutive words.
    edited = [*MIN_LENGTH_PASSAGE[:25], "changed", *MIN_LENGTH_PASSAGE[26:]]
    texts = map(
        amid,
        range(8),
        [
            *[MIN_LENGTH_PASSAGE[:40], MIN_LENGTH_PASSAGE[10:]] * 3,
            MIN_LENGTH_PASSAGE,
            edited,
        ],
    )
    assert collect_rows(PassageFinder().find(documents(spark, texts))) == [
        (7, 30, 80, 6, 30, 80, 0.98)
    ]


def test_matches_periodic_text_in_full(found):
    assert found["stammer again"]["n_repeated"] == 300


def test_finds_randomly_edited_passages_with_high_recall(spark):
    rng = random.Random(1)
    originals = [prose(seed, 100).split() for seed in range(200)]

    def apply_random_edits(words):
        for _ in range(5):
            pos = rng.randrange(len(words))
            words = [
                *words[:pos],
                *rng.choice([[], ["x"], ["x", words[pos]]]),
                *words[pos + 1 :],
            ]
        return words

    texts = map(amid, range(400), [*originals, *map(apply_random_edits, originals)])
    rows = collect_by_id(PassageFinder().find(documents(spark, texts)))
    assert all(row["source_id"] == doc_id - 200 for doc_id, row in rows.items())
    assert sum(row["end"] - row["start"] >= 80 for row in rows.values()) >= 0.95 * len(
        originals
    )


def test_finds_all_short_passages_with_evenly_spaced_edits(spark):
    # Synthetic copies, deliberately corrupted by word substitutions, insertions or deletions.
    originals, copies = [], []
    for length, step, offset in product((50, 55, 60), (5, 8, 10), (1, 2, 3)):
        for edit_type in ("changed", "added", "left out"):
            original = []
            copy = prose(len(copies), length).split()
            for pos, word in enumerate(copy):
                is_edit = pos % step == offset and pos < length - 1
                edit = {"changed": ["x"], "added": [], "left out": [word, "x"]}[
                    edit_type
                ]
                original += edit if is_edit else [word]
            originals.append(original)
            copies.append(copy)
    texts = [amid(*indexed_words) for indexed_words in enumerate(originals + copies)]
    rows = sorted(collect_rows(PassageFinder().find(documents(spark, texts))))
    assert [row[0] for row in rows] == list(range(len(copies), len(texts)))
    for doc_id, start, end, source_id, *_, similarity in rows:
        assert (
            source_id == doc_id - len(copies)
            and end - start >= 50
            and similarity >= 0.8
        )
        # Extending the alignment past an edit isn't worth it for only one or two more words.
        assert 0 <= start - 30 <= 3 and 0 <= 30 + len(copies[source_id]) - end <= 3


def test_finds_heavily_edited_passage_overlapping_exact_match(spark):
    # The substituted words are synthetic.
    edited = ["x" if pos % 5 == 2 else word for pos, word in enumerate(PASSAGE[60:110])]
    texts = map(amid, range(3), [PASSAGE[:100], edited, PASSAGE[:110]])
    assert sorted(collect_rows(PassageFinder().find(documents(spark, texts)))) == [
        (2, 30, 130, 0, 30, 130, 1.0),
        (2, 90, 140, 1, 30, 80, 0.8),
    ]


@given(st.sampled_from([0.6, 0.8, 0.9, 1.0]), st.integers(50, 100), st.randoms())
def test_density_filter_keeps_all_passage_seeds(similarity, length, rng):
    threshold = SeedThreshold(50, similarity)
    edit_positions = set(
        rng.sample(range(length), length * round(10 - 10 * similarity) // 10)
    )
    windows = (
        range(pos, pos + threshold.size) for pos in range(length - threshold.size + 1)
    )
    starts = np.array(
        [window.start for window in windows if edit_positions.isdisjoint(window)]
    )
    assert len(starts) >= threshold.fewest > 0
    assert threshold.crowded(starts).all()


@given(st.integers(50, 125), st.randoms())
def test_marks_rarest_passage_seed_regardless_of_surrounding_seeds(length, rng):
    threshold = SeedThreshold(50, 0.8)
    edit_positions = set(rng.sample(range(length), length // 5))
    intact_starts = [
        40 + pos
        for pos in range(length - 2)
        if edit_positions.isdisjoint(range(pos, pos + 3))
    ]
    starts = np.union1d(intact_starts, rng.sample(range(200), 30))
    starts = starts[threshold.crowded(starts)]
    frequencies = np.array([rng.randrange(30) for _ in starts])
    in_passage = np.isin(starts, intact_starts)
    is_rarest = in_passage & (frequencies == frequencies[in_passage].min())
    assert threshold.rarest(starts, frequencies)[is_rarest].all()


def test_shuffle_bytes_per_word_are_bounded(spark):
    rng = random.Random(2)
    texts = [" ".join(map(str, rng.choices(range(5000), k=1000))) for _ in range(300)]
    # Materialize the input first; otherwise building it adds a shuffle to every read.
    docs_df = spill(documents(spark, [*texts, texts[0]]))
    with shuffle_files(spark) as shuffle_sizes:
        passages_df = PassageFinder().find(docs_df)
    assert collect_rows(passages_df) == [(300, 0, 1000, 0, 0, 1000, 1.0)]
    assert 0 < sum(shuffle_sizes.values()) < 15 * 300_000


def test_finds_all_passages_with_small_steps_and_frequent_ngrams(spark, settings):
    settings({ROWS_PER_TASK_SETTING: 40})
    # Synthetic, deliberately corrupted copies of passages that all share a 25-word prefix.
    originals = [
        [*MIN_LENGTH_PASSAGE[:25], *(f"own{n}x{pos}" for pos in range(25))]
        for n in range(12)
    ]
    copies = [
        [
            f"x{n}" if pos % 5 == 3 and pos < 45 else word
            for pos, word in enumerate(words)
        ]
        for n, words in enumerate(originals)
    ]
    texts = [amid(*indexed_words) for indexed_words in enumerate(originals + copies)]
    passages_df = PassageFinder(step_bytes=80_000).find(documents(spark, texts))
    assert sorted(collect_rows(passages_df)) == [
        (n + 12, 30, 80, n, 30, 80, 1 - 9 / 50) for n in range(12)
    ]


def test_words_are_not_reshuffled_per_candidate_pair(spark):
    # Synthetic texts repeat one word, so all pairs share seeds. Only the two documents
    # appended below share a passage.
    texts = [amid(n, ["la"] * (25 + n % 20)) for n in range(250)]
    edited = [
        "x" if pos % 5 == 2 else word for pos, word in enumerate(MIN_LENGTH_PASSAGE)
    ]
    docs_df = spill(
        documents(spark, [*texts, amid(250, MIN_LENGTH_PASSAGE), amid(251, edited)])
    )
    with shuffle_files(spark) as shuffle_sizes:
        passages_df = PassageFinder().find(docs_df)
    assert collect_rows(passages_df) == [(251, 30, 80, 250, 30, 80, 0.8)]
    assert 0 < sum(shuffle_sizes.values()) < 400 * (250 * 249 // 2)


def test_per_mark_join_matches_per_seed_join(spark, monkeypatch):
    # Synthetic copies, deliberately corrupted so that only short seeds can match them.
    copies = [
        [
            f"x{n}" if pos % 7 == n else word
            for pos, word in enumerate(PASSAGE[10 * n :])
        ]
        for n in range(7)
    ]
    docs_df = documents(spark, map(amid, range(8), [PASSAGE, *copies]))
    seed_join_rows = sorted(collect_rows(PassageFinder().find(docs_df)))
    monkeypatch.setattr("spokeline.llm.passages._PROBED", 1.0)
    monkeypatch.setattr("spokeline.llm.passages._PAIRS_PER_MARK", 0)
    assert sorted(collect_rows(PassageFinder().find(docs_df))) == seed_join_rows
    assert {row[0] for row in seed_join_rows} == set(range(1, 8))


def test_candidate_pair_filter_has_no_false_negatives():
    rng = random.Random(4)
    threshold = SeedThreshold(50, 0.8)
    outcomes = set()
    for _ in range(200):
        words = list(range(1, rng.randint(50, PAGE_WORDS) + 1))
        changed_words = set(rng.sample(words[:20] + words[23:], rng.randint(8, 14)))
        source = [word + 100 * (word in changed_words) for word in words]
        pages = np.pad(
            np.array([words, source], np.uint32), [(0, 0), (0, PAGE_WORDS - len(words))]
        )
        excerpt_rows = [
            dict(
                doc_id=n,
                version=0,
                n_words=len(words),
                pages=[0],
                content=page.tobytes(),
            )
            for n, page in enumerate(pages)
        ]
        pair = dict(text=0, source=1, matches=[dict(starts=[20], source_starts=[20])])
        pairs = pa.Table.from_pylist([pair])
        excerpts = Excerpts(pa.Table.from_pylist(excerpt_rows))
        aligns = any(align_through(words, source, Anchor(20, 20, 3), 50, 0.8, 125, 25))
        outcomes.add(
            (
                aligns,
                bool(list(filter_candidate_pairs(threshold, pairs, excerpts, spare=2))),
            )
        )
    assert outcomes - {(False, True)} == {(True, True), (False, False)}


def test_query_covers_all_brute_force_ngram_matches(spark, medium_tables):
    rows = collect_by_id(queries.deduplicated_passages(spark, medium_tables))
    texts = read_column_by_key(medium_tables, "documents", "text")
    seen = set()
    words_by_id = {
        doc_id: tuple(tokenize_words(text.encode()))
        for doc_id, text in sorted(texts.items())
    }
    for doc_id, doc_words in words_by_id.items():
        ngrams = [doc_words[start : start + 50] for start in range(len(doc_words) - 49)]
        repeated_positions = {
            pos + k
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(50)
        }
        seen.update(ngrams)
        passages = get_passage_tuples(rows[doc_id])
        assert repeated_positions <= {
            pos for start, end, *_ in passages for pos in range(start, end)
        }
        for start, end, source_id, source_start, source_end, _ in passages:
            source_words = set(words_by_id[source_id][source_start:source_end])
            assert source_id < doc_id
            assert (
                sum(word in source_words for word in doc_words[start:end])
                >= 0.8 * (end - start)
                >= 40
            )
    assert any(row["passages"] for row in rows.values())


def chain_score(chain):
    total_gap = sum(
        b.start + b.source_start - a.start - a.source_start - 2 * a.length
        for a, b in pairwise(chain)
    )
    return sum(anchor.length for anchor in chain) - GAP_COST * total_gap


def precedes(left, right):
    return left.length <= min(
        right.start - left.start, right.source_start - left.source_start
    )


@given(
    st.sets(
        st.builds(Anchor, *[st.integers(0, 90)] * 2, st.integers(1, 12)), min_size=1
    )
)
def test_best_chain_score_matches_quadratic_reference(anchors):
    best_chains = []
    for anchor in sorted(anchors):
        prefixes = [
            [],
            *(chain for chain in best_chains if precedes(chain[-1], anchor)),
        ]
        best_chains.append(
            max(([*chain, anchor] for chain in prefixes), key=chain_score)
        )
    chains = list(chain_anchors(sorted(anchors)))
    assert chain_score(chains[0]) == max(map(chain_score, best_chains))
    assert sorted(anchor for chain in chains for anchor in chain) == sorted(anchors)
    assert all(precedes(*pair) for chain in chains for pair in pairwise(chain))


def test_anchor_prefilter_has_no_false_negatives():
    rng = random.Random(3)
    limits = (50, 0.8, 125, 25)
    outcomes = set()
    for _ in range(60):
        words = rng.choices(range(9), k=60)
        edits = ([[word]] * 13 + [[], [9], [9, word]] for word in words)
        source = [word for options in edits for word in rng.choice(options)]
        pairs = product(range(len(words) - 2), range(len(source) - 2))
        anchors = [
            Anchor(i, j, 3) for i, j in pairs if words[i : i + 3] == source[j : j + 3]
        ]
        candidate_mask = may_align(
            np.array(words), np.array(source), np.array(anchors).T, *limits
        )
        aligns = (
            any(align_through(words, source, anchor, *limits)) for anchor in anchors
        )
        outcomes.update(zip(aligns, candidate_mask.tolist()))
    assert outcomes - {(False, True)} == {(True, True), (False, False)}


def test_prefilter_deduplicates_anchors_with_identical_context(monkeypatch):
    column_counts = []
    original_spare_edits = chaining._spare_edits

    def spy_spare_edits(contexts, *args):
        column_counts.append(contexts.shape[1])
        return original_spare_edits(contexts, *args)

    monkeypatch.setattr(chaining, "_spare_edits", spy_spare_edits)
    words = np.arange(2000) % 2
    anchors = [Anchor(pos, pos + 2, 3) for pos in range(500, 1500)]
    assert may_align(words, words, np.array(anchors).T, 50, 0.8, 125, 25).all()
    assert sum(column_counts) == 4


def test_merges_seeds_only_on_same_diagonal():
    anchors = build_anchors(
        [(0, 10), (6, 16), (9, 20), (40, 50)], seed_words=4, spacing=8
    )
    assert anchors == [(0, 10, 10), (9, 20, 4), (40, 50, 4)]


def test_splits_chain_at_mismatched_gap():
    words = [*range(60), *[-1] * 40, *range(60, 120)]
    source = [*range(60), *[-2] * 40, *range(60, 120)]
    alignments = align(words, source, [Anchor(20, 20, 8), Anchor(130, 130, 8)], 0.8)
    assert list(alignments) == [(0, 60, 0, 60, 0), (100, 160, 100, 160, 0)]


def test_rejects_seeds_too_sparse_for_min_passage_length():
    with pytest.raises(ValueError, match="miss"):
        PassageFinder(min_words=20)
