"""Checkout transformations: line pricing, cart totals, order id assignment and stock updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.core.frames import join_lookup, union_by_name
from rowtide.core.scratch import materialize
from rowtide.core.timeline import (
    Timeline,
    previous_non_null,
    running_count,
    running_sum,
)
from rowtide.functions.values import AMOUNT_TYPE
from rowtide.operators import capture
from rowtide.shop import MONEY_TYPE, ORDER_ITEMS, ORDERS, PRODUCTS

PLACED = "placed"
MAX_ID = 2**63 - 1


def price_lines(cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Deduplicate cart lines and add the list price as ``unit_price``, which is null for unknown products."""
    return join_lookup(
        cart_lines.distinct(),
        products.selectExpr("id AS product_id", "price AS unit_price"),
        "product_id",
    )


def validate_carts(priced_lines: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per cart with its total and ``outcome``. Any invalid line rejects the whole cart."""
    carts = priced_lines.groupBy("cart_id").agg(
        F.min("line_no").alias("first_line"),
        F.min_by("user_id", "line_no").alias("user_id"),
        F.min_by("requested_at", "line_no").alias("created_at"),
        F.bool_or(F.col("unit_price").isNull()).alias("lacks_product"),
        F.bool_or(F.col("quantity").isNull()).alias("lacks_quantity"),
        F.sum(F.col("quantity") * F.col("unit_price"))
        .try_cast(MONEY_TYPE)
        .alias("total_amount"),
        F.count("*").alias("items_count"),
    )
    carts_with_users = join_lookup(
        carts, users.selectExpr("id AS user_id", "true AS is_known"), "user_id"
    )
    outcome = (
        F.when(
            F.col("user_id").isNotNull() & F.col("is_known").isNull(), "unknown_user"
        )
        .when(F.col("lacks_product"), "unknown_product")
        .when(F.col("lacks_quantity"), "no_quantity")
        .when(F.col("total_amount").isNull(), "total_out_of_range")
        .otherwise(PLACED)
    )
    return carts_with_users.select(
        "cart_id",
        "user_id",
        "created_at",
        outcome.alias("outcome"),
        F.when(outcome == PLACED, ORDERS.field("status").default).alias("status"),
        F.when(outcome == PLACED, F.col("total_amount")).alias("total_amount"),
        "items_count",
        "first_line",
    )


def free_ids_after(taken: DataFrame, count: int) -> int:
    """Return the highest id in use, after which new ids are allocated as in a database sequence.

    Raises ``OverflowError`` if ``count`` more ids would exceed ``MAX_ID``.
    """
    last_id = max(taken.agg(F.max("id")).first()[0] or 0, 0)
    if last_id + count > MAX_ID:
        raise OverflowError(
            f"the ids have run out: {count} more do not fit after {last_id}"
        )
    return last_id


def assign_line_ids(
    priced_lines: DataFrame, carts: DataFrame, last_order_id: int, last_item_id: int
) -> DataFrame:
    """Return the lines of placed carts with their ``cart`` struct and new sequential order and item ids."""
    placed_carts = carts.where(F.col("outcome") == PLACED).select(
        "cart_id", F.struct("*").alias("cart")
    )
    lines = priced_lines.join(placed_carts, "cart_id").withColumn(
        "opens_order", F.expr("line_no = cart.first_line")
    )
    timeline = Timeline(lines, [], ["cart_id", "line_no"], like=priced_lines).add(
        order_id=running_count(F.col("opens_order")), item_id=running_count()
    )
    return timeline.rows.withColumns(
        {
            "order_id": F.col("order_id") + last_order_id,
            "item_id": F.col("item_id") + last_item_id,
        }
    )


def new_orders(numbered_lines: DataFrame) -> DataFrame:
    return numbered_lines.where("opens_order").selectExpr(
        "order_id AS id",
        "cart.user_id",
        "cart.total_amount",
        "cart.status",
        "cart.created_at",
        "cart.created_at AS updated_at",
        "cart_id",
    )


def build_order_items(numbered_lines: DataFrame) -> DataFrame:
    return numbered_lines.selectExpr(
        "item_id AS id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "cart.created_at",
    )


def _with_units_sold(products: DataFrame, lines: DataFrame) -> DataFrame:
    sales = lines.groupBy(F.col("product_id").alias("id")).agg(
        F.sum("quantity").alias("units_sold"), F.max("requested_at").alias("sold_at")
    )
    return products.join(sales, "id", "left").fillna({"units_sold": 0})


def project_stock(products: DataFrame, cart_lines: DataFrame) -> DataFrame:
    """Project each product's stock assuming all lines are sold. Negative stock indicates overselling."""
    return _with_units_sold(products, cart_lines.distinct()).selectExpr(
        "id AS product_id",
        "stock_quantity AS stock_before",
        "units_sold",
        f"CAST(units_sold * price AS {AMOUNT_TYPE}) AS sold_value",
        "stock_quantity - units_sold AS stock_after",
    )


def decrement_stock(
    products: DataFrame, sold_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the product table after the sales, in its declared types, and any stock values that overflow.

    Carts are not rejected for the size of a quantity, so stock can overflow a 32-bit integer. It is then
    null in the table, and the second DataFrame holds the exact value for inventory reconciliation.
    """
    with_sales = _with_units_sold(products, sold_lines).withColumn(
        "exact", F.col("stock_quantity") - F.col("units_sold")
    )
    updates = {
        "stock_quantity": F.col("exact").try_cast("int"),
        "updated_at": F.coalesce("sold_at", "updated_at"),
    }
    updated_products = with_sales.withColumns(updates)
    overflows = updated_products.where("NOT exact <=> stock_quantity").selectExpr(
        "id", "exact AS stock_quantity"
    )
    return updated_products.select(*products.columns), overflows


def build_checkout_events(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    event_ms: int | None = None,
    first_seq: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Return change events for new orders, numbered by ``seq`` in item order, and any withheld stock updates.

    Each order emits its INSERT, then a stock UPDATE and an item INSERT per line. ``products`` is the
    table before the sales; each line's images are derived from a running sum of its product's units.
    If a product's stock overflows the 32-bit event field, all its stock updates are withheld and
    returned in the second DataFrame with their exact values.
    """
    timeline = Timeline(items, ["product_id"], ["id"]).add(
        sold=running_sum(F.col("quantity")),
        last_sale=previous_non_null(F.col("created_at")),
    )
    enriched = join_lookup(
        timeline.rows,
        products.selectExpr("id AS product_id", "struct(*) AS product"),
        "product_id",
    )

    def apply_sales(units_sold: Column, updated_at: Column) -> Column:
        stock = F.col("product.stock_quantity") - units_sold
        return (
            F.col("product")
            .withField("stock_quantity", stock)
            .withField("updated_at", updated_at)
        )

    def compute_seq(offset: int) -> Column:
        return ((F.col("item_id") - min_item_id) * 3 + first_seq + offset).alias("seq")

    min_item_id = items.agg(F.min("id")).first()[0] or 0
    first_items = items.groupBy(F.col("order_id").alias("id")).agg(
        F.min("id").alias("item_id")
    )
    old = apply_sales(
        F.col("sold") - F.col("quantity"), F.coalesce("last_sale", "product.updated_at")
    ).alias("old")
    new = apply_sales(F.col("sold"), F.col("created_at")).alias("new")
    updates = materialize(
        enriched.withColumnRenamed("id", "item_id").select(
            compute_seq(1), "product_id", old, new
        )
    )
    overflow_ids = updates.where(
        "NOT new.stock_quantity <=> try_cast(new.stock_quantity AS int)"
    ).select("product_id")
    valid_updates, withheld_updates = (
        join_lookup(updates, overflow_ids.distinct(), "product_id", how)
        for how in ("left_anti", "left_semi")
    )
    order_inserts = orders.join(first_items, "id").select(compute_seq(0), *ORDERS.names)
    item_inserts = items.withColumn("item_id", F.col("id")).select(
        compute_seq(2), *ORDER_ITEMS.names
    )
    events = [
        capture.capture_inserts(order_inserts, ORDERS, event_ms),
        capture.capture_updates(valid_updates, PRODUCTS, event_ms),
        capture.capture_inserts(item_inserts, ORDER_ITEMS, event_ms),
    ]
    return union_by_name(events), withheld_updates
