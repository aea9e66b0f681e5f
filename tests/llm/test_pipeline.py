import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from spokeline.llm.queries import load_default_tokenizer
from tests.llm.test_awkward_tables import CONFLICTING_COLUMNS, LONG_TEXT, ROWS
from tests.llm.test_toxicity import insulting
from tests.llm.texts import collect_by_id, documents, prose, write_corpus
from tests.support.compare import collect_records, collect_rows

BENCHMARK_ITEM = prose(1000, 30)
# The password below is a dummy test credential.
TEXTS = [
    *map(insulting, range(40)),
    *map(prose, range(40, 200)),
    prose(40),
    f"{prose(201)} {BENCHMARK_ITEM}",
    BENCHMARK_ITEM,
    f"{prose(203)} password=made-up-for-the-test",
]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    labels = pa.table(
        {
            "doc_id": range(5, 200),
            "toxic": [int(doc_id < 40) for doc_id in range(5, 200)],
        }
    )
    benchmark = pa.table({"item_id": [1, 2], "text": [BENCHMARK_ITEM, "write to a"]})
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), TEXTS, labels=labels, benchmark=benchmark
    )


def test_applies_all_stages_and_skips_completed_stages_on_rerun(
    spark, corpus, tmp_path, monkeypatch
):
    encoded = collect_by_id(corpus_pipeline.run(spark, corpus, str(tmp_path)))
    assert set(encoded) == {*range(40, 200), 201, 203}
    cleaned_texts = [prose(40), f"{prose(201)} .", f"{prose(203)} password=[SECRET]"]
    expected = collect_by_id(
        load_default_tokenizer().encode(documents(spark, cleaned_texts))
    )
    for index, doc_id in enumerate((40, 201, 203)):
        assert encoded[doc_id]["token_ids"] == expected[index]["token_ids"]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert collect_by_id(corpus_pipeline.run(spark, corpus, str(tmp_path))) == encoded


def test_recomputes_stage_output_when_inputs_change(spark, tmp_path, monkeypatch):
    stage = "decontamination", corpus_pipeline.cut_benchmark_passages
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage])

    def run_and_collect_ids(texts, benchmark_text):
        labels = pa.table({"doc_id": [0], "toxic": [0]})
        benchmark = pa.table({"item_id": [1], "text": [benchmark_text]})
        data_dir = write_corpus(tmp_path, texts, labels=labels, benchmark=benchmark)
        return set(
            collect_by_id(
                corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages"))
            )
        )

    assert run_and_collect_ids([BENCHMARK_ITEM, prose(1)], BENCHMARK_ITEM) == {1}
    assert run_and_collect_ids(
        [BENCHMARK_ITEM, prose(1), prose(2)], BENCHMARK_ITEM
    ) == {1, 2}
    assert run_and_collect_ids([BENCHMARK_ITEM, prose(1), prose(2)], prose(1)) == {0, 2}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus, name, stage):
    rows = [(None if doc_id is None else doc_id + 1000, text) for doc_id, text in ROWS]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    extra_columns = [
        lit(column).alias(column) for column in [*CONFLICTING_COLUMNS, "others"]
    ]
    docs_df = docs_df.select(
        "*", length("text").cast("bigint").alias("n_chars"), *extra_columns
    )
    assert collect_rows(stage(spark, docs_df.limit(0), corpus)) == []

    result_df = stage(spark, docs_df, corpus)
    output_rows = collect_records(result_df)
    assert len(output_rows) == (12 if name == "near_duplicates" else len(ROWS))
    if name != "tokens":
        assert result_df.dtypes == docs_df.dtypes
        assert all(
            row[column] == column
            for row in output_rows
            for column in CONFLICTING_COLUMNS
        )
        assert all(
            row["n_chars"] == (row["text"] and len(row["text"]))
            for row in output_rows
            if row["text"] != ""
        )
        modifies_text = name in ("decontamination", "secrets")
        assert any(row["text"] == LONG_TEXT for row in output_rows) != modifies_text
