"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from rowtide.llm.minhash import MinHash
from rowtide.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.helpers import assert_rows
from tests.llm.texts import make_documents_df, make_edge_case_rows, make_text, words


def shingles(text, width):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width, 0) + 1)
    } - {()}


def brute_force(rows, width):
    shingle_sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and labels[a] != labels[b]
            and 100 * overlap
            >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for i, (doc_id, _) in enumerate(rows):
        doc_ids = [
            other_id
            for (other_id, _), label in zip(rows, labels)
            if label == labels[i] and other_id is not None
        ]
        yield doc_id, len(shingle_sets[i]), min(doc_ids, default=None), doc_id == min(
            doc_ids, default=None
        )


def make_edge_case_texts():
    """Yield edge-case texts for near-duplicate detection.

    Covers random edits near the Jaccard threshold, a long transitive chain, near-duplicate pairs
    among texts that share a passage, and pairs at the threshold boundary.
    """
    rng = random.Random(5)
    base_words = words(2, 120)
    chain_words = words(3, 600)
    shared_passage = make_text(4, 90)
    for i in range(80):
        edit_positions = set(rng.sample(range(120), rng.randint(1, 7)))
        yield " ".join(
            f"edit{i % 20}" if pos in edit_positions else word
            for pos, word in enumerate(base_words)
        )
    yield from (
        " ".join(chain_words[start : start + 100]) for start in range(0, 500, 10)
    )
    for i in range(40):
        yield f"{shared_passage} {make_text(100 + i // 2, 30)} {make_text(200 + i, i // 2)}"
    yield from (" ".join(words(6, 103)[:length]) for length in (103, 83))
    yield from (" ".join(words(7, 103)[:length]) for length in (103, 82))
    yield from [
        "Two Words",
        "two\twords\n",
        "words two",
        "É É",
        "é é",
        "a a a a a a",
        "a a a a a a a",
    ]


@pytest.mark.parametrize("width", [4, 5])
def test_matches_brute_force(spark, width):
    texts = list(make_edge_case_texts())
    random.Random(1).shuffle(texts)
    rows = [*make_edge_case_rows(), *enumerate(texts, 100), (None, "two words")]
    assert_rows(
        find_near_duplicates(make_documents_df(spark, rows), MinHash(width)),
        brute_force(rows, width),
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    long_text = make_text(8, 100)
    rows = [
        (1, long_text),
        (1, f"{long_text} more"),
        (2, long_text),
        (3, "again"),
        (3, "again"),
        (4, None),
        (5, ""),
        (None, "no id"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "choice"),
        [(doc_id, "extra") for doc_id in (1, 3, 4, 5, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_signature_match_rate_approximates_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    signature_matches = []
    for seed in range(200):
        texts = (
            " ".join(f"{seed}-{word}" for word in range(start, start + 90))
            for start in (0, 10)
        )
        signature_matches.append(
            np.equal(
                *(minhash.signature(minhash.shingle_hashes(text)) for text in texts)
            )
        )
    band_matches = np.reshape(
        signature_matches, (200, minhash.bands, minhash.band_rows)
    ).all(axis=2)
    assert np.mean(signature_matches) == pytest.approx(0.8, abs=0.01)
    assert (
        band_matches.mean() == pytest.approx(0.8**minhash.band_rows, abs=0.02)
        and band_matches.any(axis=1).all()
    )
