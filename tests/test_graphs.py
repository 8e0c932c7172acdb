"""Tests for graph edge cases missing from the sample data: long chains and very large baskets."""

import random

import pytest

from rowtide.core.graphs import connected_components
from rowtide.operators import identity
from rowtide.plans import insights, insights_sql
from tests.builders import event, feed
from tests.helpers import assert_rows, assert_same_rows, connect_duckdb


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(5).sample(range(100, 10_000), 300)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (2, 1),
        (3, 2),
    ]
    expected = [(node, min(nodes)) for node in nodes if node != min(nodes)] + [
        (2, 1),
        (3, 1),
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "high bigint, low bigint")),
        expected,
    )


def test_key_lineage_resolves_final_id_through_cycle(spark):
    ids = [*range(1, 71), 1]
    key_changes = [
        event(ms, "users", "UPDATE", new, before=(old,))
        for ms, (old, new) in enumerate(zip(ids, ids[1:]))
    ]
    lineage = identity.key_lineage(feed(spark, key_changes[::-1])).select(
        "old_id", "final_id", "hops"
    )
    assert_rows(lineage, [(old, 1, 71 - old) for old in ids[:-1]])


@pytest.fixture(scope="module")
def basket_dir(spark, tmp_path_factory):
    rng = random.Random(8)
    baskets = [
        rng.sample(range(1, 420), size)
        for size in [400, 150, 150, 65, 64, 1, *[2, 3] * 60]
    ]
    lines = [
        (order, product)
        for order, basket in enumerate([*baskets, baskets[1]], start=1)
        for product in basket
    ]
    events = [
        event(1, "order_items", "INSERT", item_id, *line, 1, "1")
        for item_id, line in enumerate(lines, start=1)
    ]
    folder = tmp_path_factory.mktemp("baskets")
    feed(spark, events).write.parquet(str(folder / "cdc_events.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", ["products_bought_together", "product_centrality"])
def test_large_baskets_are_not_truncated(spark, basket_dir, name):
    expected = connect_duckdb(basket_dir).sql(getattr(insights_sql, name.upper()))
    assert_same_rows(getattr(insights, name)(spark, basket_dir), expected)
