"""Tests for the built-in queries on the sample tables, using reference SQL and held-out labels."""

import pytest
from pyspark.sql import functions as F

from rowtide.llm import queries, queries_sql
from rowtide.llm.corpus import in_fold, read_table
from tests.helpers import assert_rows, assert_same_rows, connect_duckdb


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.line_dedup, queries_sql.LINE_DEDUP_SQL),
        (queries.exact_dedup, queries_sql.EXACT_DEDUP_SQL),
        (queries.top_k_search, queries_sql.TOP_K_SEARCH_SQL),
        (queries.near_dedup, queries_sql.NEAR_DEDUP_SQL),
    ],
    ids=["lines", "copies", "search", "near copies"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_same_rows(query(spark, sample_dir), connect_duckdb(sample_dir).sql(sql))


def test_toxicity_predictions_are_accurate_on_held_out_documents(spark, large_dir):
    predictions_df = queries.toxicity_scores(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        predictions_df.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.93 and positive_rate_by_label[0] < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    labels_df = read_table(spark, sample_dir, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", F.when(in_fold(3, 1), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, sample_dir),
    )


def test_language_predictions_are_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )


def test_bpe_round_trip_is_lossless(spark, sample_dir):
    expected_df = read_table(spark, sample_dir, "documents").selectExpr(
        "doc_id", "sha2(coalesce(text, ''), 256)"
    )
    assert_rows(
        queries.bpe_round_trip(spark, sample_dir).select("doc_id", "decoded_sha256"),
        expected_df,
    )


def test_pii_spans_are_ordered_by_type_then_start_offset(spark, tmp_path):
    # The IP address, email address and SSN are synthetic.
    rows = [(1, "192.0.2.1 b@example.org, ssn 078-05-1120"), (2, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    base_spans = "email:10:23,ip:0:9"
    expected_sql = f"VALUES (1, 1, 1, 0, 0, sha2('{base_spans}', 256), '{base_spans},ssn:29:40'), (2, 0, 0, 0, 0, sha2('', 256), '')"
    assert_rows(queries.personal_data(spark, str(tmp_path)), spark.sql(expected_sql))
