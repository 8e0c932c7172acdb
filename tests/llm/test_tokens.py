"""Tests for token counts, sequence packing and byte-level BPE, compared with reference tokenizer libraries."""

import unicodedata
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowtide.llm import byte_bpe
from rowtide.llm.packing import power_of_two_chunks, pack_sequences
from rowtide.llm.token_counts import TokenCountCache
from rowtide.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    JsonTokenizer,
    load_tokenizer,
    resolve_tokenizer_path,
)
from tests.helpers import assert_rows, get_executed_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    make_text,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [" ", " ", "  ", "\n", "\t", "\x1c", "\u00a0", "\u0301", "'s", "'"]
FRAGMENTS += ["aa", "The", "İ", "Σ", "12", "<|endoftext|>"]
ASSIGNED_CHARS = st.characters(exclude_categories=["Cs", "Cn"])
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(ASSIGNED_CHARS, max_size=3), max_size=25
).map("".join)


def ids_of(tokenizer, texts):
    sliced = pa.array(["left out", *texts])[1:]
    return [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for ids in tokenizer.encode(sliced).to_pylist()
    ]


@cache
def ours(name):
    return load_tokenizer(resolve_tokenizer_path(name))


@cache
def theirs(name):
    if name == PIECES:
        return sentencepiece.SentencePieceProcessor(
            model_file=str(resolve_tokenizer_path(name))
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def vocabulary():
    return byte_bpe.Vocabulary.from_file(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )


@cache
def ranked():
    pattern = vocabulary().pattern
    ranks = vocabulary().ranks
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL, PIECES])
@settings(max_examples=500, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=3))
def test_word_cache_preserves_token_ids(name, texts):
    assert ids_of(ours(name), texts) == list(map(theirs(name), texts))


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_full_word_cache_preserves_token_ids(name):
    tokenizer = load_tokenizer(resolve_tokenizer_path(name))
    tokenizer.memory.max_bytes = 100
    assert tokenizer.word_by_word
    for text in [make_text(seed % 3, 30) for seed in range(9)]:
        assert ids_of(tokenizer, [text]) == [theirs(name)(text)]


def test_encodes_whole_text_when_tokens_span_spaces():
    model = tokenizers.models.BPE(
        {"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")]
    )
    tokenizer = JsonTokenizer(tokenizers.Tokenizer(model).to_str().encode())
    assert not tokenizer.word_by_word and ids_of(tokenizer, ["a a"]) == [[3]]


def test_count_cache_encodes_each_text_once_per_tokenizer(spark, folder):
    def check_counts_and_get_cache_size(rows, name):
        expected = [
            (doc_id, len((text or "").encode()), len(theirs(name)(text or "")))
            for doc_id, text in rows
        ]
        assert_rows(
            TokenCountCache(folder).count(make_documents_df(spark, rows), ours(name)),
            expected,
        )
        return TokenCountCache(folder).table.read().count()

    rows = [*make_edge_case_rows(), (70, "one")]
    distinct_count = len({text or "" for _, text in rows})
    assert check_counts_and_get_cache_size([], BYTE_LEVEL) == 0
    assert check_counts_and_get_cache_size(rows, BYTE_LEVEL) == distinct_count
    assert (
        check_counts_and_get_cache_size(
            [*rows, (71, "a new text"), (72, "a new text")], BYTE_LEVEL
        )
        == distinct_count + 1
    )
    assert check_counts_and_get_cache_size(rows, PIECES) == 2 * distinct_count + 1


def test_count_cache_is_keyed_by_normalised_text(spark, folder):
    count_cache = TokenCountCache(folder)
    seed_sql = f"SELECT unhex(sha2('same', 256)) content_digest, '{ours(PIECES).digest}' tokenizer_digest, 99L n_tokens"
    count_cache.table.append(spark.sql(seed_sql), "planted")
    counts_df = count_cache.count(
        make_documents_df(spark, [(1, " same"), (2, "same ")]),
        ours(PIECES),
        normalise=F.trim,
    )
    assert_rows(counts_df, [(1, 4, 99), (2, 4, 99)])


def test_chunks_follow_binary_decomposition_of_length():
    assert list(power_of_two_chunks(21, 8)) == [(0, 8), (8, 8), (16, 4), (20, 1)]
    assert list(power_of_two_chunks(8, 8)) == [(0, 8)]


def test_packing_round_trips_and_fills_batches(spark):
    rows = make_edge_case_rows()
    chunks = sorted(
        pack_sequences(
            make_documents_df(spark, rows),
            ours(WORD_LEVEL),
            2,
            max_length=64,
            batch_tokens=256,
        ).collect()
    )
    expected = []
    for doc_id, text in rows:
        ids = [*theirs(WORD_LEVEL)(text or ""), 2]
        expected += [
            (doc_id, start, len(ids), *ids[start : start + n])
            for start, n in power_of_two_chunks(len(ids), 64)
        ]
    assert_rows(
        [
            (
                c.doc_id,
                c.start,
                c.doc_tokens,
                *np.frombuffer(c.token_ids, TOKEN_ID_DTYPE).tolist(),
            )
            for c in chunks
        ],
        expected,
    )
    assert [chunk.sequence_id for chunk in chunks] == list(range(len(chunks)))
    assert [chunk.length for chunk in chunks] == sorted(
        (len(chunk.token_ids) // 4 for chunk in chunks), reverse=True
    )
    batch_tokens_by_length = defaultdict(Counter)
    for chunk in chunks:
        batch_tokens_by_length[chunk.length][chunk.batch_no] += chunk.length
    assert all(
        batches[batch_no] == 256
        for batches in batch_tokens_by_length.values()
        for batch_no in range(max(batches))
    )


def test_packing_accepts_empty_input_and_requires_power_of_two_max_length(spark):
    assert (
        pack_sequences(make_documents_df(spark, []), ours(WORD_LEVEL), 2).count() == 0
    )
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(
            make_documents_df(spark, []), ours(WORD_LEVEL), 2, max_length=1000
        )


@settings(max_examples=500, deadline=None, database=None)
@given(text=TEXTS | st.text("ab .", max_size=200))
def test_bpe_merge_matches_tiktoken(text):
    assert [
        token
        for word in vocabulary().split(text)
        for token in vocabulary().merge(word.encode())
    ] == ranked()(text)


def test_pretokenization_matches_tiktoken_across_unicode_categories():
    chars = [
        chr(code) for code in range(0x3100) if unicodedata.category(chr(code)) != "Cn"
    ]
    text = "".join(f"a{char}'s  {char} 1{char}{char}." for char in chars)
    assert [
        token
        for word in vocabulary().split(text)
        for token in vocabulary().merge(word.encode())
    ] == ranked()(text)


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), list(enumerate(EDGE_CASE_TEXTS[:2])), []],
    ids=["odd", "wordless", "empty"],
)
def test_encode_matches_tiktoken_and_round_trips(spark, rows):
    encoded_df = byte_bpe.encode(
        make_documents_df(spark, rows), vocabulary(), block_bytes=40
    )
    expected = [
        (doc_id, (text or "").encode(), *ranked()(text or "")) for doc_id, text in rows
    ]
    decoded_rows = byte_bpe.decode(encoded_df, vocabulary()).collect()
    assert_rows(
        [(row.doc_id, bytes(row.content), *row.token_ids) for row in decoded_rows],
        expected,
    )


def test_only_words_and_their_ids_are_shuffled(spark):
    encoded_df = byte_bpe.encode(
        make_documents_df(spark, [(1, "some words"), (2, "more words")]), vocabulary()
    )
    plan = get_executed_plan(byte_bpe.decode(encoded_df, vocabulary()))
    assert plan.count("Exchange hashpartitioning") == 2 and "Bucketed: true" in plan


def test_decode_returns_null_for_unknown_token_ids(spark):
    rows = [
        (1, ranked()("fine")),
        (2, [0, 999_999]),
        (3, [0, None]),
        (4, None),
        (5, []),
    ]
    decoded_df = byte_bpe.decode(
        make_documents_df(spark, rows, "doc_id bigint, token_ids array<int>"),
        vocabulary(),
    )
    assert_rows(
        decoded_df.selectExpr("doc_id", "string(content)"),
        [(1, "fine"), (2, None), (3, None), (4, ""), (5, "")],
    )
