"""Tests for text normalization, term matching and lexicon training. The insults and obfuscations are synthetic."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from rowtide.llm.toxicity import (
    STEM_LENGTHS,
    THRESHOLD,
    Lexicon,
    count_terms,
    normalize_words,
    train_lexicon,
    score_toxicity,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    make_text,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
LEXICON = Lexicon({"idiot": 3, "loser": 3, "trash": 2, "moron*": 3, "shut up": 1})


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT!!",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "10$3r",
        "morons",
    ],
)
def test_obfuscated_words_score_same_as_plain_word(disguise):
    assert LEXICON.score(f"you {disguise}") == LEXICON.score("you idiot") > THRESHOLD


def test_numbers_and_substrings_do_not_match():
    assert normalize_words("Room 101, at 5!") == ["room", "101", "at", "5"]
    assert LEXICON.score("a closer look at an oxymoron in the trashcan") == 0


def test_normalize_words_extracts_alphanumeric_runs_in_any_script():
    text = "Straße—ÉTÉ «mot»_suivant\x1c你好。世界 🙂 26 İz"
    assert normalize_words(text) == re.findall(r"[^\W_]+", text.lower())


def test_count_terms_returns_document_frequency_per_label():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        f"{make_text(seed % 4, 50)} {make_text(seed % 3, 50)}" for seed in range(12)
    ]
    examples = [{"text": text, "toxic": i % 3 == 0} for i, text in enumerate(texts)]
    expected, actual = Counter(), Counter()
    for example in examples:
        words = set(normalize_words(example["text"]))
        stems = {
            f"{word[:length]}*"
            for length in STEM_LENGTHS
            for word in words
            if len(word) >= length
        }
        expected.update((term, example["toxic"]) for term in words | stems)
    batches = count_terms(map(pa.RecordBatch.from_pylist, (examples[:2], examples[2:])))
    for row in pa.Table.from_batches(batches).to_pylist():
        actual.update(
            {
                (row["term"], True): row["in_toxic"],
                (row["term"], False): row["in_clean"],
            }
        )
    assert actual == expected


def test_allowlisted_phrase_suppresses_only_the_match_it_contains():
    assert LEXICON.score("empty the Trash-can") == 0
    assert (
        LEXICON.score("trash trash can trash")
        == LEXICON.score("trash tin can trash")
        > 0
    )


def test_score_normalizes_term_weights_by_text_length():
    assert LEXICON.score(f"Shut  up, idiot {'word ' * 97}") == pytest.approx(
        1 - math.exp(-2)
    )
    assert LEXICON.score(f"idiot {'word ' * 5000}") < 0.1


def test_training_learns_toxic_terms_without_overfitting_to_near_duplicates(spark):
    toxic_words = ["zorblat", "quexnik", "vrimgox"]
    texts = [
        make_text(seed, 40)
        + f" {toxic_words[seed % 3]} {toxic_words[seed % 2]}" * (seed % 5 == 0)
        for seed in range(300)
    ]
    texts += [f"{texts[0]} copy{i}" for i in range(8)]
    labels = [
        (100 + i, int("zorblat" in text or "quexnik" in text))
        for i, text in enumerate(texts)
    ]
    docs_df = make_documents_df(spark, [*make_edge_case_rows(), *enumerate(texts, 100)])
    lexicon = train_lexicon(
        docs_df,
        make_documents_df(
            spark, [*labels, labels[0], (0, 0), (4, None), (None, 1)], LABEL_SCHEMA
        ),
    )
    assert all(
        lexicon.score(f"{make_text(999, 30)} {word} {word}") >= THRESHOLD
        for word in toxic_words
    )
    assert lexicon.score(make_text(0, 40)) < THRESHOLD


def test_training_without_labels_yields_empty_lexicon_and_low_scores(spark):
    lexicon = train_lexicon(
        make_documents_df(spark, []), make_documents_df(spark, [], LABEL_SCHEMA)
    )
    assert lexicon.terms == [] and lexicon.score("anything") < 0.05
    assert score_toxicity(make_documents_df(spark, []), lexicon).count() == 0


def test_scores_all_edge_case_rows(spark):
    scored_df = score_toxicity(
        make_documents_df(
            spark, [*make_edge_case_rows(), (99, "idiot")]
        ).withColumnRenamed("run", "score"),
        LEXICON,
    )
    assert sorted(row.score > 0 for row in scored_df.collect()) == [False] * len(
        make_edge_case_rows()
    ) + [True]
