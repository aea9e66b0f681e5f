import random
import zlib

import pyarrow as pa
import pytest

from spokeline.llm import queries
from spokeline.llm.toxicity import train_toxicity_model
from tests.llm.texts import (
    collect_by_id,
    documents,
    prose,
    read_column_by_key,
    write_corpus,
)

# Synthetic insults used as toxic tokens in the tests.
INSULTS = "grubnik zarp flonk snerdly vux".split()


def insulting(seed, words=120, insults=INSULTS):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for index in rng.sample(range(words), 3):
        tokens[index] = rng.choice(insults)
    return " ".join(tokens)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    examples = [(insulting(seed), 1) for seed in range(60)]
    examples += [(prose(seed), 0) for seed in range(100, 400)]
    examples += [(insulting(0), 1)] * 200 + [(None, 1), (insulting(1), None)]
    return train_toxicity_model(
        spark.createDataFrame(examples, "text string, toxic int")
    )


def test_classifies_unseen_texts(spark, model):
    texts = [*map(insulting, range(500, 540)), *map(prose, range(600, 700))]
    scored = collect_by_id(model.score(documents(spark, texts)))
    assert {doc_id for doc_id, row in scored.items() if row["predicted"]} == set(
        range(40)
    )


def test_detects_unseen_inflections_by_stem(spark):
    def make_inflected_text(seed):
        # Synthetic insults with suffixes unique to this text.
        stems = "grubnik", "жлобрик"
        return insulting(
            seed,
            insults=[f"{stem}{seed}{suffix}" for stem in stems for suffix in "aou"],
        )

    examples = [(make_inflected_text(seed), 1) for seed in range(30)]
    examples += [(prose(seed), 0) for seed in range(100, 300)]
    model = train_toxicity_model(
        spark.createDataFrame(examples, "text string, toxic int")
    )
    texts = [*map(make_inflected_text, range(500, 520)), *map(prose, range(600, 660))]
    scored = collect_by_id(model.score(documents(spark, texts)))
    assert {doc_id for doc_id, row in scored.items() if row["predicted"]} == set(
        range(20)
    )


def test_detects_toxicity_regardless_of_case_and_punctuation(spark, model):
    noisy_text = insulting(700).upper().replace(" ", "!! ")
    assert model.score(documents(spark, [noisy_text])).first().predicted == 1


def test_scores_last_window_of_long_text(spark, model):
    texts = [prose(1, 20_000), prose(1, 20_000) + " zarp, flonk", None, ""]
    scored = collect_by_id(model.score(documents(spark, texts)))
    assert scored[1]["bytes_saved"] > 4 >= scored[0]["bytes_saved"]
    assert scored[1]["score"] > scored[0]["score"]
    assert 0 < scored[2]["score"] == scored[3]["score"] < 0.5


def test_held_out_recall_and_false_positive_rate(spark, medium_tables):
    scored = collect_by_id(queries.toxicity_scores(spark, medium_tables))
    labels = read_column_by_key(medium_tables, "labels", "toxic")
    assert all(row["held_out"] == is_held_out(doc_id) for doc_id, row in scored.items())
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in scored.values())
    outcomes = [
        (labels[key], scored[key]["predicted"]) for key in labels if is_held_out(key)
    ]
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.02 * outcomes.count((0, 0))


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    def compute_scores(flip):
        toxic = [
            int((doc_id < 30) != (flip and is_held_out(doc_id)))
            for doc_id in range(120)
        ]
        labels = pa.table({"doc_id": range(120), "toxic": toxic})
        texts = [*map(insulting, range(30)), *map(prose, range(30, 120))]
        data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), texts, labels=labels)
        return collect_by_id(queries.toxicity_scores(spark, data_dir))

    assert compute_scores(flip=True) == compute_scores(flip=False)
