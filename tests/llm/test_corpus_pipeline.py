"""Tests for the corpus pipeline, using a synthetic corpus with one injected case per stage."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from creditloom.sources.storage import shared_folder
from creditloom.sources.tables import local_table, write_table
from tests.llm.corpora import (
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_tuples

CLEAN_DOCS = {doc_id: generate_text(60 + doc_id, doc_id) for doc_id in range(100, 160)}
CLEAN_DOCS[160] = generate_text(200, 160, words_per_line=100)
LOW_QUALITY_DOCS = {
    doc_id: generate_text(80, doc_id).upper().replace(" ", "$$$ ")
    for doc_id in range(200, 230)
}
INJECTED_DOCS = {
    300: CLEAN_DOCS[100],
    301: generate_text(60, 301) + "\n" + CLEAN_DOCS[101],
    302: CLEAN_DOCS[160] + " Mi.",
    303: generate_text(100, 303) + " Write to someone@mail.example.com now.",
}
EXTRA_COLUMNS = (
    "length(text) AS n_chars",
    "'own' AS spans",
    "'own' AS n_removed_lines",
)


def write_tables(spark, data_dir, rows) -> str:
    labels = [(doc_id, 1) for doc_id in CLEAN_DOCS] + [
        (doc_id, 0) for doc_id in LOW_QUALITY_DOCS
    ]
    write_table(
        local_table(spark, labels, "doc_id long, quality int"), str(data_dir), "labels"
    )
    write_table(
        documents(spark, rows).selectExpr("*", *EXTRA_COLUMNS),
        str(data_dir),
        "documents",
    )
    return str(data_dir)


def test_applies_all_stages_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        spark, tmp_path, list((CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items())
    )
    output_dir = str(tmp_path / "out")
    stages = corpus_pipeline.STAGES

    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:3], ("personal_data", interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, output_dir)
    completed_stages = [(name, interrupt) for name, _ in stages[:3]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages + stages[3:])
    sequences_df = corpus_pipeline.run(spark, data_dir, output_dir)

    expected = CLEAN_DOCS | {
        301: generate_text(60, 301),
        303: generate_text(100, 303) + " Write to [EMAIL] now.",
    }
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    packed_ids = dict.fromkeys(expected, b"")
    for row in sequences_df.orderBy("start").collect():
        packed_ids[row.doc_id] += row.ids
    assert packed_ids == {
        doc_id: reference_token_ids(tokenizer, text, 0)
        for doc_id, text in expected.items()
    }
    for prefix in ("line-windows", "links", "personal-data"):
        assert not list(
            Path(shared_folder(spark).removeprefix("file:")).glob(f"{prefix}-*")
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, tmp_path, name, stage
):
    data_dir = write_tables(spark, tmp_path, edge_case_rows())
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.columns == docs_df.columns
    assert Counter(collect_tuples(result_df)) == Counter(collect_tuples(docs_df))


def test_final_stage_packs_all_edge_case_rows(spark):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    sequences = corpus_pipeline.pack_sequences(
        spark, documents(spark, edge_case_rows()), ""
    ).collect()
    n_bytes = sum(
        len(reference_token_ids(tokenizer, text, 0)) for _, text in edge_case_rows()
    )
    assert sum(len(row.ids) for row in sequences) == n_bytes


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
