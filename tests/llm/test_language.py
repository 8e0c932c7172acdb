"""Tests for language identification with word-first backoff, using two synthetic languages."""

import pytest

from rowtide.llm.language import WORD, identify_language, train_language_model
from tests.helpers import assert_rows
from tests.llm.texts import make_documents_df, make_edge_case_rows

TRAINING_SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    (1, "kala kalo laka loka Kala kala same", "ka"),
    (2, "miri muri rimu rumi miri kalaka same same same", "mi"),
    (3, "muri muri muri", None),
    (4, None, "xx"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents_df(spark, TRAINING_ROWS, TRAINING_SCHEMA)
    )


def test_prefers_known_words_and_backs_off_for_unseen_words(spark, model):
    expected = {
        "KALA, loka!": "ka",
        "kalaka": "mi",
        "same": "mi",
        "lokalo": "ka",
        "zzrzz": "mi",
        "世界": "ka",
        "12 + 34 ²": "und",
        "": "und",
        None: "und",
    }
    predictions_df = identify_language(
        make_documents_df(spark, enumerate(expected)), model
    )
    assert_rows(predictions_df.select("text", "lang_pred"), expected.items())


def test_scores_are_in_range_for_edge_case_rows(spark, model):
    predictions = identify_language(
        make_documents_df(spark, make_edge_case_rows()).withColumnRenamed(
            "run", "score"
        ),
        model,
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )


def test_model_keeps_most_frequent_features_up_to_max_features(spark):
    small_model = train_language_model(
        make_documents_df(spark, TRAINING_ROWS, TRAINING_SCHEMA), max_features=10
    )
    assert sum(len(table.gain) for table in small_model.tables.values()) <= 10
    assert small_model.tables[WORD].features.to_pylist() == ["kala", "same"]


def test_empty_model_predicts_undetermined(spark):
    empty_model = train_language_model(make_documents_df(spark, [], TRAINING_SCHEMA))
    assert_rows(
        identify_language(make_documents_df(spark, [(1, "kala")]), empty_model).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)],
    )
    assert identify_language(make_documents_df(spark, []), empty_model).count() == 0
