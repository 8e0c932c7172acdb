"""Tests for top-k vector search, compared with a brute-force reference."""

import math
import tracemalloc

import numpy as np
import pytest

from rowtide.llm.cover_tree import (
    NO_SCORE,
    CoverTree,
    DualTreeSearch,
    euclidean_distances,
)
from rowtide.llm.search import quantise, top_k
from tests.helpers import assert_rows
from tests.llm.texts import make_documents_df

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def make_clustered_vectors(count, dim=4, scale=1):
    rng = np.random.default_rng(count)
    centres = rng.integers(-500, 500, (12, dim))
    return (
        centres[rng.integers(0, 12, count)] + rng.integers(-9, 9, (count, dim))
    ) * scale + 1


def brute_force(queries, data, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = make_clustered_vectors(2000).astype(float)
    tree = CoverTree(points, leaf_size=8)
    for node, children in enumerate(tree.children):
        assert (
            euclidean_distances(points[tree.members[node]], tree.centres[node]).max()
            == tree.radii[node]
        )
        if len(children):
            assert sorted(
                np.concatenate([tree.members[child] for child in children])
            ) == list(tree.members[node])
            assert (tree.centres[children[0]] == tree.centres[node]).all()
            sibling_distances = [
                np.sort(
                    euclidean_distances(tree.centres[children], tree.centres[child])
                )[1]
                for child in children
            ]
            assert min(sibling_distances) > tree.radii[node] / tree.BASE


@pytest.mark.parametrize("scale", [1, 1_000_003], ids=["small", "beyond 53 bits"])
def test_dual_tree_search_is_exact_and_prunes_most_pairs(scale):
    vectors = make_clustered_vectors(3000, scale=scale)
    ids = np.arange(3000)
    search = DualTreeSearch(
        ids[:100], vectors[:100], [NO_SCORE] * 100, ids, vectors, k=5, leaf_size=16
    )
    rows = list(enumerate(vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force(rows[:100], rows, 5)
    ]
    assert_rows(zip(*(column.tolist() for column in search.run())), expected)
    assert search.scored < 0.2 * 100 * 3000


@pytest.mark.parametrize(
    "offset", [0, 1_400, 3_000, 2**25 - 9, 2**29], ids="near {}".format
)
@pytest.mark.parametrize("k", [1, 6])
def test_search_handles_ties_min_scores_and_self_matches_at_every_precision(offset, k):
    rng = np.random.default_rng(k)
    vectors = rng.integers(-2, 3, (400, 4)) + offset
    ids = rng.permutation(400)
    vectors[0], vectors[1], vectors[-80:] = 0, -vectors[1], vectors[2]
    rows = list(zip(ids.tolist(), vectors.tolist()))
    neighbours = list(brute_force(rows[:60], rows, k))
    top_scores = {
        query_id: score for query_id, rank, _, score in neighbours if rank == 1
    }
    min_scores = {
        query_id: (NO_SCORE, score, score + 1, 2**62, -(2**62))[query_id % 5]
        for query_id, score in top_scores.items()
    }
    search = DualTreeSearch(
        ids[:60], vectors[:60], list(min_scores.values()), ids, vectors, k, leaf_size=16
    )
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in neighbours
        if score >= min_scores[query_id]
    ]
    assert_rows(zip(*(column.tolist() for column in search.run())), expected)


def test_peak_memory_per_scored_pair_is_bounded():
    vectors = np.random.default_rng(0).integers(-20, 20, (4000, 64))
    ids = np.arange(4000)
    search = DualTreeSearch(
        ids[:100], vectors[:100], [NO_SCORE] * 100, ids, vectors, k=5, leaf_size=4000
    )
    tracemalloc.start()
    try:
        search.run()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert search.scored == 100 * 4000
    assert peak_bytes < 16 * search.scored


def test_top_k_matches_brute_force_across_blocks_with_duplicate_vectors(spark):
    vectors = [
        *make_clustered_vectors(400).tolist(),
        *[[400, 400, 400, 400]] * 200,
        *[[0, 0, 0, 0]] * 5,
        [7],
        [],
    ]
    rows = list(
        zip(np.random.default_rng(0).permutation(len(vectors)).tolist(), vectors)
    )
    queries = [*rows[::3], *rows[-2:]]
    edge_cases = [(None, [9, 9]), (900, None), (901, [1, None]), rows[0]]
    result_df = top_k(
        make_documents_df(spark, queries + edge_cases, VECTOR_SCHEMA),
        make_documents_df(spark, rows + edge_cases, VECTOR_SCHEMA),
        k=7,
        block_rows=50,
    )
    assert_rows(result_df, brute_force(dict(queries).items(), rows, 7))


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [2])], [(1, [2]), (2, [-3]), (3, [0])]],
    ids=["empty", "alone", "few"],
)
def test_fewer_candidates_than_k(spark, rows):
    vectors_df = make_documents_df(spark, rows, VECTOR_SCHEMA)
    assert_rows(top_k(vectors_df, vectors_df), brute_force(rows, rows, 20))


def test_top_k_drops_rows_with_nulls_and_keeps_max_vector_per_id(spark):
    retained_rows = [(1, [2, 1]), (2, [1, 3]), (3, [2**31 - 1, 0, 0]), (6, [])]
    dropped_rows = [
        (1, [9, None]),
        (1, [1, 9]),
        (2, None),
        (4, [None]),
        (5, None),
        (None, [9, 9]),
    ]
    vectors_df = make_documents_df(spark, retained_rows + dropped_rows, VECTOR_SCHEMA)
    assert_rows(
        top_k(vectors_df, vectors_df), brute_force(retained_rows, retained_rows, 20)
    )


def test_top_k_raises_when_scores_could_overflow(spark):
    vectors_df = make_documents_df(spark, [(1, [2**40])], VECTOR_SCHEMA)
    with pytest.raises(ValueError, match="64 bits"):
        top_k(vectors_df, vectors_df)


def test_quantise_rounds_down_and_drops_invalid_embeddings(spark):
    rows = [
        (1, [0.5, -0.01]),
        (2, None),
        (3, [None]),
        (4, [math.nan]),
        (5, [-math.inf]),
    ]
    assert quantise(
        make_documents_df(spark, rows, "vec_id bigint, embedding array<float>")
    ).collect() == [(1, [32, -1])]
