"""Tests for exact deduplication against a brute-force reference, including forced hash collisions."""

import hashlib

import pytest
from pyspark.sql import functions as F

from rowtide.llm.exact_dedup import (
    COLLISION_MESSAGE,
    find_exact_duplicates,
    merge_round,
)
from tests.helpers import assert_rows, get_executed_plan
from tests.llm.texts import make_documents_df, make_edge_case_rows


@pytest.mark.parametrize(
    "keep, choose, fan_in", [("smallest", min, 2), ("largest", max, 16)]
)
def test_matches_brute_force_for_any_merge_tree_depth(spark, keep, choose, fan_in):
    rows = [
        *make_edge_case_rows(),
        (None, "one"),
        (60, "One"),
        *((100 + i, f"copy {i % 3}") for i in range(60)),
    ]
    expected = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = choose(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected.append(
            (
                doc_id,
                keep_id,
                len(group_ids),
                doc_id == keep_id,
                hashlib.sha256((text or "").encode()).digest(),
            )
        )
    assert_rows(
        find_exact_duplicates(
            make_documents_df(spark, rows).repartition(7), keep, fan_in
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_merge_raises_on_digest_collision(spark):
    with pytest.raises(Exception, match=COLLISION_MESSAGE):
        find_exact_duplicates(
            make_documents_df(spark, [(1, "ab"), (2, "cd")]),
            digest=F.length,
            compare_texts=False,
        )


def test_merge_round_combines_adjacent_runs_with_sort_aggregate(spark):
    values_sql = "(0, 7L), (1, 5L), (2, 9L) AS t(run, keep_id)"
    runs_df = spark.sql(
        f"SELECT *, 'd' AS digest, struct(1) AS witness, 1L AS group_size FROM VALUES {values_sql}"
    )
    merged_df = merge_round(runs_df, 2, F.min).select("run", "keep_id", "group_size")
    assert_rows(merged_df, [(0, 5, 2), (1, 9, 1)])
    assert "SortAggregate" in get_executed_plan(merged_df)
