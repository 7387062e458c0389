"""Test the pipeline on a small corpus with one synthetic case per stage. The password is fake."""

import random

import pytest

import corpus_pipeline
from quantloom.llm.queries import TABLE_SCHEMAS, read_table
from quantloom.sources.tables import table_path
from tests.helpers import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_classifiers import clean, junk

SECRET = "made-up-password-1"


def write_tables(spark, output_dir, **tables) -> str:
    for name, rows in tables.items():
        create_dataframe(spark, TABLE_SCHEMAS[name], rows).write.parquet(
            table_path(output_dir, name)
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    labeled_texts = {
        doc_id: (junk if doc_id % 2 else clean)(rng) for doc_id in range(200)
    }
    long_text = generate_text(rng, 3000)
    benchmark_text = generate_text(rng, 25)
    return labeled_texts | {
        200: long_text,
        201: f"{long_text} ta",
        202: labeled_texts[0],
        203: f"{clean(rng)} {benchmark_text} {clean(rng)}",
        204: f"{generate_text(rng, 200)} password: {SECRET} {generate_text(rng, 200)}",
        "item": benchmark_text,
    }


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, texts[doc_id], "en", None, len(texts[doc_id]))
            for doc_id in range(205)
        ],
        labels=[(doc_id, 1 - doc_id % 2, None) for doc_id in range(200)],
        benchmark=[(1, texts["item"])],
    )


def test_pipeline_applies_every_stage(spark, data_dir, texts, vocabulary):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    decoded = {
        row.doc_id: b"".join(
            vocabulary.tokens[token] for token in row.token_ids
        ).decode()
        for row in rows
    }
    expected = {doc_id: texts[doc_id] for doc_id in range(0, 201, 2)} | {
        204: texts[204].replace(SECRET, "[REDACTED]")
    }
    assert decoded == expected and all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in rows
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_cases_and_preserves_schema(spark, data_dir, texts, stage):
    duplicates = [(1, texts[204])] * 2
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in [*EDGE_CASE_ROWS, *duplicates]
    ]
    docs = with_clashing_columns(
        create_dataframe(spark, TABLE_SCHEMAS["documents"], rows)
    )
    result = stage(spark, docs, data_dir).checkpoint()
    assert (
        result.dtypes == docs.dtypes
        and result.where("n_chars != length(text)").isEmpty()
    )
    assert_clashing_columns_preserved(result)
    assert result.where("doc_id = 1").count() == (
        1 if stage is corpus_pipeline.keep_one_of_each else 2
    )


@pytest.mark.usefixtures("vocabulary")
def test_tokenization_round_trips_edge_case_rows(spark, data_dir):
    docs = create_dataframe(
        spark,
        TABLE_SCHEMAS["documents"],
        [(*row, None, None, None) for row in EDGE_CASE_ROWS],
    )
    tokenized = corpus_pipeline.tokenize(spark, with_clashing_columns(docs), data_dir)
    assert [row.round_trip for row in tokenized.select("round_trip").collect()] == [
        True
    ] * len(EDGE_CASE_ROWS)


@pytest.mark.usefixtures("vocabulary")
def test_empty_input_produces_empty_output(spark, tmp_path):
    empty_dir = write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert (
        read_table(spark, empty_dir, "documents").isEmpty()
        and corpus_pipeline.run(spark, empty_dir).isEmpty()
    )


def test_restart_skips_completed_stages_unless_input_changes(
    spark, tmp_path, monkeypatch
):
    def run_filter_stages(**filters: str) -> list[int]:
        stages = [
            (name, lambda spark, docs, data_dir, expr=expr: docs.where(expr))
            for name, expr in filters.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run_restartable(
                spark, input_dir, work_dir
            ).collect()
        )

    rows = [(doc_id, "text", None, None, 4) for doc_id in range(4)]
    input_dir = write_tables(
        spark, tmp_path / "data", documents=rows, labels=[], benchmark=[]
    )
    work_dir = str(tmp_path / "work")
    failing_expr = "boolean(string(raise_error('stopped on purpose')))"
    with pytest.raises(Exception, match="stopped on purpose"):
        run_filter_stages(first="doc_id > 0", second=failing_expr)
    assert run_filter_stages(first=failing_expr, second="doc_id < 3") == [1, 2]

    create_dataframe(spark, TABLE_SCHEMAS["benchmark"], [(1, "new")]).write.parquet(
        table_path(input_dir, "benchmark"), "append"
    )
    assert run_filter_stages(first="true", second="true") == [0, 1, 2, 3]
