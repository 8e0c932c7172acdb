"""Tests for the pipeline stages from documents to packed sequences. The toxic term and email address are synthetic."""

import pytest

import corpus_pipeline
from rowtide.core.scratch import materialize
from rowtide.llm.corpus import read_table
from tests.helpers import assert_rows
from tests.llm.texts import make_documents_df, make_text

BANNER = "subscribe to our newsletter today"
DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, score string, n_lines string"


def write(spark, output_dir, texts, labels):
    rows = [
        (doc_id, text, None, None if text is None else len(text), "own", "own")
        for doc_id, text in texts
    ]
    make_documents_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    make_documents_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    labelled_texts = [
        (100 + i, make_text(i, 30) + " zorblat zorblat" * (i % 4 == 0))
        for i in range(60)
    ]
    texts = [(i, f"{BANNER}\n{make_text(70 + i, 20)}") for i in (1, 2, 3)]
    texts += [
        (4, make_text(80, 100)),
        (5, f"{make_text(80, 100)} again"),
        (6, "write to a@example.org"),
        (7, None),
        (8, ""),
    ]
    texts += [(9, "twice"), (9, "twice"), (None, "no id")]
    return write(
        spark,
        tmp_path,
        texts + labelled_texts,
        [(doc_id, int("zorblat" in text)) for doc_id, text in labelled_texts],
    )


def test_each_stage_is_applied_and_preserves_schema(spark, corpus_dir):
    docs_df = original_df = read_table(spark, corpus_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == original_df.dtypes
    expected = [
        (1, make_text(71, 20)),
        (2, make_text(72, 20)),
        (3, f"{BANNER}\n{make_text(73, 20)}"),
        (4, make_text(80, 100)),
    ]
    expected += [
        (6, "write to [EMAIL]"),
        (7, None),
        (8, ""),
        (9, "twice"),
        (None, "no id"),
    ]
    expected += [(100 + i, make_text(i, 30)) for i in range(60) if i % 4]
    assert_rows(docs_df.select("doc_id", "text"), expected)
    assert docs_df.where(
        "NOT (n_chars <=> length(text) AND score = 'own' AND n_lines = 'own')"
    ).isEmpty()
    sequences_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir)
    assert_rows(
        sequences_df.where("start = 0").select("doc_id"), docs_df.select("doc_id")
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [])).count() == 0
