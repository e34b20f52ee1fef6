"""Test the pipeline from raw documents to token IDs. The low-quality text and email address are synthetic."""

import random

import pytest

import corpus_pipeline
from keytally.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from keytally.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    apply_random_edits,
    generate_text,
)
from tests.support import create_df, sorted_rows, write_tables


def to_document_rows(rows):
    return [(doc_id, text, None, None, len(text or "")) for doc_id, text in rows]


def test_output_reflects_every_stage(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 150) for _ in range(60)]
    benchmark_text = generate_text(rng, 25)
    low_quality_texts = [generate_text(rng, 150).upper() for _ in range(30)]
    pii_prefix = generate_text(rng, 150)
    retained_text = generate_text(rng, 150)
    rows = [
        *enumerate(clean_texts + low_quality_texts),
        (100, apply_random_edits(rng, clean_texts[0], 2)),
        (
            101,
            f"{generate_text(rng, 120)} {apply_random_edits(rng, benchmark_text, 2)}",
        ),
        (102, f"{pii_prefix} someone@example.com"),
        (103, retained_text.upper()),
        (104, retained_text),
    ]
    labels = [(doc_id, int(doc_id < 60), 0) for doc_id in range(90)]
    tables = {
        DOCUMENTS: to_document_rows(rows),
        LABELS: labels,
        BENCHMARK: [(0, benchmark_text)],
    }
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path, tables))
    assert result_df.columns == ["doc_id", "n_tokens", "ids", "decoded"]
    expected = [
        *enumerate(clean_texts),
        (102, f"{pii_prefix} <EMAIL>"),
        (104, retained_text),
    ]
    assert sorted_rows(result_df, "doc_id", "decoded") == expected


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (None, "no id"),
        (9, generate_text(random.Random(0), 10**5)),
    ]
    tables = {
        DOCUMENTS: to_document_rows(rows),
        LABELS: [(n, 1, 0) for n in range(10)],
        BENCHMARK: [],
    }
    data_dir = write_tables(tmp_path, tables)
    docs_df = input_df = add_conflicting_columns(
        create_df(spark, to_document_rows(rows), DOCUMENTS.schema)
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), f"{tmp_path}/{name}")
    assert [row[0] for row in sorted_rows(docs_df, "doc_id")] == [
        None,
        0,
        *range(4, 10),
    ]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def failing_stage(*_):
        raise OSError("made-up outage")

    def run_stages(first_stage, second_stage, data_dir):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        return corpus_pipeline.run_with_checkpoints(spark, data_dir, f"{tmp_path}/work")

    data_dir = write_tables(
        tmp_path, {DOCUMENTS: to_document_rows([(1, "to someone@example.com")])}
    )
    with pytest.raises(OSError):
        run_stages(corpus_pipeline.redact, failing_stage, data_dir)
    resumed_df = run_stages(failing_stage, corpus_pipeline.encode, data_dir)
    assert sorted_rows(resumed_df, "doc_id", "decoded") == [(1, "to <EMAIL>")]
    with pytest.raises(ValueError):
        run_stages(failing_stage, failing_stage, f"{tmp_path}/other")


def test_empty_tables_produce_empty_result(spark, tmp_path):
    data_dir = write_tables(tmp_path, {DOCUMENTS: [], LABELS: [], BENCHMARK: []})
    assert corpus_pipeline.run(spark, data_dir).collect() == []
