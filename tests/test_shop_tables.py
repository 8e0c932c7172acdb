"""Tests for how checkouts and product catalogue writes update the shop tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowtide.core.frames import union_by_name
from rowtide.core.scratch import materialize
from rowtide.jobs.shop_tables import ShopTables
from rowtide.operators import audits, bronze, capture, checkout, silver
from rowtide.operators.sampling import sample_rows
from rowtide.plans import source
from rowtide.plans.common import read_product_writes
from rowtide.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from rowtide.sources.inputs import SCHEMAS, Inputs
from tests.helpers import assert_rows


@pytest.fixture
def inputs(spark, rough_dir):
    return Inputs(spark, rough_dir)


@pytest.fixture
def shop(spark, inputs, folder):
    return ShopTables(spark, folder, inputs.snapshot())


def index_by_id(df):
    rows = df.collect()
    assert len({row.id for row in rows}) == len(rows)
    return {row.id: row for row in rows}


def test_checkout_writes_orders_items_and_stock_idempotently(inputs, shop, folder):
    cart_lines = inputs.read("cart_lines")
    shop.place_orders(cart_lines.where("cart_id < 40"))
    carts = shop.place_orders(cart_lines).collect()
    assert_rows(shop.place_orders(cart_lines), carts)
    assert len(folder.names()) == 2

    placed = {cart.cart_id: cart for cart in carts if cart.outcome == "placed"}
    orders = index_by_id(shop.output("new_orders"))
    items = index_by_id(shop.output("new_order_items"))
    assert (
        len(index_by_id(shop.table(ORDERS)))
        == inputs.read("src_orders").count() + len(placed)
        > len(placed)
        > 0
    )
    assert len(index_by_id(shop.table(ORDER_ITEMS))) == inputs.read(
        "src_order_items"
    ).count() + len(items)
    assert shop.output("rejected_carts").count() == len(carts) - len(placed)
    for order in orders.values():
        order_items = [item for item in items.values() if item.order_id == order.id]
        assert len(order_items) == placed[order.cart_id].items_count
        assert (
            sum(item.quantity * item.unit_price for item in order_items)
            == order.total_amount
        )

    units_sold = Counter()
    for item in items.values():
        units_sold[item.product_id] += item.quantity
    initial_products = index_by_id(inputs.read("src_products"))
    initial_stock = {key: row.stock_quantity for key, row in initial_products.items()}
    expected = [
        (key, None if units is None else units - units_sold[key])
        for key, units in initial_stock.items()
    ]
    stored_df = (
        (folder / "run-00000001" / "products")
        .read(SCHEMAS["src_products"])
        .select("id", "stock_quantity")
    )
    assert_rows(
        stored_df,
        [
            (key, units if -(2**31) <= (units or 0) < 2**31 else None)
            for key, units in expected
        ],
    )


def test_stock_overflow_is_nulled_and_reported_with_exact_value(spark):
    products = spark.sql(
        "SELECT id, -5 AS stock_quantity, localtimestamp() AS updated_at FROM range(2)"
    )
    cart_lines = spark.sql(
        "SELECT id AS product_id, id * 2147483647 AS quantity, NULL AS requested_at FROM range(2)"
    )
    updated_products, overflows = checkout.decrement_stock(products, cart_lines)
    assert_rows(updated_products.select("id", "stock_quantity"), [(0, -5), (1, None)])
    assert_rows(overflows, [(1, -2147483652)])


def test_id_allocation_starts_after_max_id_and_raises_on_overflow(spark):
    existing_ids = spark.createDataFrame(
        [(key,) for key in (None, -4, 2, 5, 9, 9, 2**63 - 2)], "id bigint"
    )
    assert checkout.free_ids_after(existing_ids, 1) == 2**63 - 2
    with pytest.raises(OverflowError, match="ids have run out"):
        checkout.free_ids_after(existing_ids, 2)


def test_each_checkout_run_appends_events_with_unique_seq(spark, inputs, folder):
    shop = ShopTables(spark, folder, inputs.snapshot(), capture_ms=1)
    cart_lines = inputs.read("cart_lines")
    for batch_df in (cart_lines.where("cart_id < 40"), cart_lines):
        shop.place_orders(batch_df)
    events = shop.output("events")
    assert_rows(
        bronze.history(events, ORDERS).select("id"),
        shop.output("new_orders").select("id"),
    )
    assert events.count() == events.select("seq").distinct().count()


def test_replaying_checkout_events_on_snapshot_reproduces_tables(
    spark, data_dir, folder
):
    snapshot = Inputs(spark, data_dir).snapshot()
    captured_df = source.capture_checkout_events(spark, data_dir, folder.path)
    assert captured_df.count() == captured_df.select("seq").distinct().count()
    bootstrap_events = capture.snapshot_events(snapshot, 0).withColumn("seq", F.lit(-1))
    shop = ShopTables(spark, folder, snapshot)
    events = materialize(union_by_name([bootstrap_events, shop.output("events")]))
    assert audits.find_continuity_breaks(events).isEmpty()
    for table in (ORDERS, ORDER_ITEMS):
        current_df = silver.current(bronze.history(events, table), table.current)
        assert audits.reconcile(shop.table(table), current_df, table).isEmpty()
    replayed_stock = silver.current(
        bronze.history(events, PRODUCTS), ["stock_quantity"]
    ).select("id", "stock_quantity")
    withheld_ids = shop.output("held_stock_moves").select("new.id")
    stored_stock = shop.table(PRODUCTS).selectExpr("id", "coalesce(stock_quantity, 0)")
    assert_rows(
        replayed_stock.join(withheld_ids, "id", "left_anti"),
        stored_stock.join(withheld_ids, "id", "left_anti"),
    )
    assert (
        shop.output("stock_overflows").join(withheld_ids, "id", "left_anti").isEmpty()
    )


def test_every_insert_is_loaded_or_quarantined_once(spark, rough_dir, inputs, shop):
    requests = read_product_writes(spark, rough_dir)
    loaded = shop.insert(PRODUCTS, requests).collect()
    assert_rows(shop.insert(PRODUCTS, requests), loaded)
    rejected = shop.output("products_refused_inserts").collect()
    requested_ids = requests.where("operation = 'INSERT'").select("write_id").distinct()
    assert_rows([[row.write_id] for row in loaded + rejected], requested_ids)
    assert {"id:taken", "id:duplicate", "name:not_null,price:not_null"} <= {
        row.refusal for row in rejected
    }
    assert len(index_by_id(shop.table(PRODUCTS))) == inputs.read(
        "src_products"
    ).count() + len(loaded)


def test_replaying_updates_in_order_reproduces_stored_products(
    spark, rough_dir, inputs, shop
):
    requests = read_product_writes(spark, rough_dir)
    updates = sorted(shop.update(PRODUCTS, requests).collect())
    products = index_by_id(inputs.read("src_products"))
    for update in updates:
        assert (
            update.old == products[update.id]
            and update.new.created_at == update.old.created_at
        )
        products[update.id] = update.new
    assert_rows(shop.update(PRODUCTS, requests), updates)
    assert index_by_id(shop.table(PRODUCTS)) == products
    assert_rows(
        shop.output("products_update_events").select("seq"),
        [[update.write_id] for update in updates],
    )
    n_rejected = shop.output("products_refused_updates").count()
    assert (
        len(updates) + n_rejected
        == requests.where("operation = 'UPDATE'").select("write_id").distinct().count()
    )


def test_sample_is_uniform_and_independent_of_partitioning(spark, sample_dir):
    users = (
        Inputs(spark, sample_dir).read("src_users").select("id", "email", "full_name")
    )
    population = index_by_id(users)
    sample = index_by_id(source.sample_users(spark, sample_dir))
    assert len(sample) == 100 and sample.items() <= population.items()
    quartile_counts = Counter(
        4 * i // len(population)
        for i, key in enumerate(sorted(population))
        if key in sample
    )
    assert all(8 <= quartile_counts[quartile] <= 45 for quartile in range(4))
    assert (
        index_by_id(sample_rows(users.repartition(7), 100, 42))
        == sample
        != index_by_id(sample_rows(users, 100, 43))
    )
