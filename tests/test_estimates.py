"""Validate sketches against exact counts, and models against held-out data or brute-force results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from rowtide.models import categories, segments, suggestions
from rowtide.plans import insights, monitoring, monitoring_sql, sales, sales_sql
from rowtide.plans.common import read_events, midnight_ms
from tests.helpers import assert_rows, connect_duckdb


@pytest.fixture(params=["large", "rough", "empty"])
def any_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_distinct_estimates_are_within_five_percent(spark, any_dir):
    exact = {
        row[:3]: row[3:]
        for row in connect_duckdb(any_dir)
        .sql(sales_sql.EXACT_DISTINCT_ORDERS)
        .fetchall()
    }
    estimated = {
        row[:3]: row[3:]
        for row in sales.approx_distinct_orders(spark, any_dir).collect()
    }
    assert estimated == {
        key: pytest.approx(counts, rel=0.05, abs=2) for key, counts in exact.items()
    }


def test_freshness_percentiles_are_within_rank_tolerance(spark, any_dir):
    exact = {
        row[:2]: row[2]
        for row in connect_duckdb(any_dir).sql(monitoring_sql.DAILY_DELAYS).fetchall()
    }
    rows = monitoring.approx_freshness_percentiles(spark, any_dir).collect()
    assert_rows(
        [(*row[:3], row.max_ms) for row in rows],
        [(*key, len(ms), ms[-1]) for key, ms in exact.items()],
    )
    for row in rows:
        delays = exact[row[:2]]
        for quantile, value in zip((0.5, 0.95, 0.99), row[3:6]):
            low = bisect_left(delays, value)
            high = bisect_right(delays, value)
            assert (
                low < high
                and low <= (quantile + 0.005) * len(delays)
                and high >= (quantile - 0.005) * len(delays)
            )


def test_all_hot_keys_are_detected_with_bounded_count_error(spark, any_dir):
    exact = dict(connect_duckdb(any_dir).sql(monitoring_sql.ROWS_PER_KEY).fetchall())
    total = sum(exact.values())
    rows = monitoring.approx_hot_keys(spark, any_dir).collect()
    assert {key for key, count in exact.items() if count >= total / 1000} <= {
        row.msg_key for row in rows
    }
    for key, estimate, total_rows in rows:
        assert total_rows == total and exact[key] >= total / 2000 >= abs(
            estimate - exact[key]
        )


def test_cancellation_risk_meets_auc_threshold_without_data_leakage(
    spark, sample_dir, tmp_path
):
    scored = insights.predict_cancellation(spark, sample_dir).toPandas()
    assert len(scored) >= 500 and scored.risk.between(0, 1).all()
    ranks = scored.risk.rank()[scored.cancelled]
    n_cancelled = scored.cancelled.sum()
    assert (ranks.sum() - n_cancelled * (n_cancelled + 1) / 2) / (
        n_cancelled * (len(scored) - n_cancelled)
    ) >= 0.64

    cutoff_ms = midnight_ms("2025-03-05")
    read_events(spark, sample_dir).where(f"event_ms < {cutoff_ms}").write.parquet(
        str(tmp_path / "cdc_events.parquet")
    )
    risk_at_cutoff = dict(
        insights.predict_cancellation(spark, str(tmp_path))
        .select("order_id", "risk")
        .collect()
    )
    assert risk_at_cutoff == pytest.approx(
        scored[scored.placed_ms < cutoff_ms].set_index("order_id").risk.to_dict()
    )


@pytest.mark.parametrize("size", ["sample", "large"])
def test_segmentation_converges_with_low_inertia(spark, request, tmp_path, size):
    data_dir = request.getfixturevalue(f"{size}_dir")
    buyers = insights.segment_customers(spark, data_dir, str(tmp_path)).toPandas()
    rfm_sql = f"SELECT user_id, max(last_ms) OVER () - last_ms, orders, revenue FROM ({sales_sql.CUSTOMER_VALUE})"
    assert_rows(
        buyers.drop(columns="segment").itertuples(index=False),
        connect_duckdb(data_dir).sql(rfm_sql).fetchall(),
    )

    features = np.log1p(
        np.array(
            [
                buyers.idle_ms / 86_400_000,
                buyers.orders,
                buyers.revenue.astype(float).clip(0),
            ]
        ).T
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[buyers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
    assert (
        squared_distances[buyers.index, buyers.segment].sum()
        <= 0.35 * (features**2).sum()
    )
    stored_centroids = sorted(
        spark.read.parquet(str(tmp_path / "centres" / "fit-*")).collect()
    )
    assert np.allclose([row[2:] for row in stored_centroids], centroids)


@pytest.mark.parametrize(
    "orders",
    [[], [1], [2, 2, 2], [1, 1, 4, 9], [1, 2, 3, 4, 5, 6], [1] * 200 + [2, 3, 4, 5, 6]],
)
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, folder, orders):
    rows = [(user, count, -3, 0) for user, count in enumerate(orders)]
    buyers = spark.createDataFrame(
        rows, "user_id bigint, orders bigint, revenue bigint, last_ms bigint"
    )
    assignments = set(
        segments.segment(buyers, folder).select("orders", "segment").collect()
    )
    assert len(assignments) == len(set(orders))
    assert {row.segment for row in assignments} == set(range(min(len(assignments), 5)))


def load_purchases(data_dir):
    """Return each user's training-period products, the held-out (user, product) pairs, and each product's category."""
    query = f"SELECT user_id, product_id, product_category, timestamp FROM ({sales_sql.GOLD_SALES})"
    train = defaultdict(set)
    holdout = set()
    category_map = {}
    for user, product, category, ms in (
        connect_duckdb(data_dir)
        .sql(f"{query} WHERE user_id <> 0 AND product_id <> 0")
        .fetchall()
    ):
        category_map[product] = category.strip(" ").lower()
        (
            train[user].add(product)
            if ms < insights.TRAINING_END_MS
            else holdout.add((user, product))
        )
    return train, holdout, category_map


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large_dir):
    train, holdout, _ = load_purchases(large_dir)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    ranked = sorted(buyer_counts, key=lambda product: (-buyer_counts[product], product))
    baseline = {
        (user, product)
        for user, purchased in train.items()
        for product in [p for p in ranked if p not in purchased][:10]
    }
    recommended = {
        (row.user_id, row.product_id)
        for row in insights.recommend_products(spark, large_dir).collect()
    }
    assert len(recommended) == len(baseline) and len(recommended & holdout) > len(
        baseline & holdout
    )


def test_recommendation_scores_match_brute_force(spark, data_dir):
    train, _, category_map = load_purchases(data_dir)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    rarity_weights = {
        product: (1 - count / (len(train) + 1)) ** 2
        for product, count in buyer_counts.items()
    }
    category_weights = Counter()
    for product, count in buyer_counts.items():
        category_weights[category_map[product]] += count * rarity_weights[product]

    def score(user, product):
        affinity = sum(
            rarity_weights[p]
            for p in train[user]
            if category_map[p] == category_map[product]
        )
        return buyer_counts[product] * (
            suggestions.PRIOR_PURCHASES
            + affinity
            * category_weights.total()
            / category_weights[category_map[product]]
        )

    expected = [
        (user, rank, value)
        for user, purchased in train.items()
        for rank, value in enumerate(
            sorted(
                (score(user, p) for p in buyer_counts.keys() - purchased), reverse=True
            )[:10],
            1,
        )
    ]
    rows = insights.recommend_products(spark, data_dir).collect()
    assert not any(product in train[user] for user, _, product in rows)
    assert_rows(
        [(user, rank, score(user, product)) for user, rank, product in rows], expected
    )


@pytest.mark.parametrize("size, accuracy", [("sample", 0.70), ("large", 0.85)])
def test_category_prediction_meets_accuracy_threshold(spark, request, size, accuracy):
    products = insights.fill_missing_categories(
        spark, request.getfixturevalue(f"{size}_dir")
    ).toPandas()
    labelled = products[products.category != ""]
    assert products.predicted_category.isin(labelled.category).all()
    assert (labelled.category == labelled.predicted_category).mean() >= accuracy


def test_category_prediction_excludes_own_label(spark):
    def predict(rows):
        products = spark.createDataFrame(
            rows, "id bigint, name string, brand string, category string"
        )
        return categories.predict_categories(products).select(
            "id", "predicted_category"
        )

    assert_rows(
        predict([(1, "kite", "Acme", "Toys"), (2, "", "", "")]),
        [(1, None), (2, "Toys")],
    )
    assert_rows(
        predict([(1, "kite", "Acme", "Toys"), (2, "kite", "Acme", "Pets")]),
        [(1, "Pets"), (2, "Toys")],
    )
