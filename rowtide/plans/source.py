"""Source table operations: checkouts, catalogue writes and snapshot-based change events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.images import BEFORE, image_text, image_texts
from rowtide.jobs.shop_tables import ShopTables
from rowtide.operators import capture, checkout
from rowtide.operators.sampling import sample_rows
from rowtide.plans.common import (
    SNAPSHOT_MS,
    read_product_writes,
    get_workspace,
    get_validated_workspace,
)
from rowtide.shop import ORDERS, PRODUCTS
from rowtide.sources.inputs import SNAPSHOT_NAMES, Inputs
from rowtide.sources.tables import write_if_absent


def _open_shop_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> ShopTables:
    return ShopTables(
        spark, get_workspace(spark, work_dir), Inputs(spark, data_dir).snapshot()
    )


def _envelope_columns() -> list[Column | str]:
    row_id = F.substring_index("msg_key", ":", -1).cast("bigint").alias("id")
    return ["table_name", row_id, "operation", "event_ms", "msg_key"]


def _before_after_columns(field_names: list[str]) -> list[Column]:
    prefixes = {"old": "before", "new": "after"}
    return [
        F.col(f"{struct}.{name}").alias(f"{prefix}_{name}")
        for struct, prefix in prefixes.items()
        for name in field_names
    ]


def place_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Convert each pending cart into an order atomically and return every cart's outcome."""
    return _open_shop_tables(spark, data_dir, work_dir).place_orders(
        Inputs(spark, data_dir).read("cart_lines")
    )


def capture_checkout_events(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    snapshot_ms: int = SNAPSHOT_MS,
) -> DataFrame:
    """Check out pending carts, then write and return the resulting order, item and stock change events."""
    inputs = Inputs(spark, data_dir)
    shop_tables = ShopTables(
        spark, get_workspace(spark, work_dir), inputs.snapshot(), capture_ms=snapshot_ms
    )
    shop_tables.place_orders(inputs.read("cart_lines"))
    return shop_tables.output("events").select(
        "seq", "msg_key", "operation", *image_texts()
    )


def stock_after_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's projected stock, assuming all pending cart lines are sold."""
    inputs = Inputs(spark, data_dir)
    return checkout.project_stock(
        inputs.read("src_products"), inputs.read("cart_lines")
    )


def load_new_products(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert and return the pending new products that satisfy the database constraints."""
    return _open_shop_tables(spark, data_dir, work_dir).insert(
        PRODUCTS, read_product_writes(spark, data_dir)
    )


def capture_product_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply pending product updates in order and return the before and after images of each."""
    updates = _open_shop_tables(spark, data_dir, work_dir).update(
        PRODUCTS, read_product_writes(spark, data_dir)
    )
    mutable_cols = [*(field.name for field in PRODUCTS.writable), "updated_at"]
    return updates.select(
        "write_id",
        F.col("id").alias("product_id"),
        *_before_after_columns(mutable_cols),
    )


def snapshot_to_insert_events(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    snapshot_ms: int = SNAPSHOT_MS,
) -> DataFrame:
    """Bootstrap a CDC feed by writing every snapshot row as an INSERT event, and return the events."""
    events = capture.snapshot_events(Inputs(spark, data_dir).snapshot(), snapshot_ms)
    workspace = get_validated_workspace(
        spark, work_dir, data_dir, *SNAPSHOT_NAMES, snapshot_ms=snapshot_ms
    )
    return write_if_absent(events, workspace / "events").select(
        *_envelope_columns(), *image_texts()
    )


def snapshot_diff_orders(
    spark: SparkSession, data_dir: str, snapshot_ms: int = SNAPSHOT_MS
) -> DataFrame:
    """Return the inserts, updates and deletes that transform the orders backup into the current snapshot."""
    inputs = Inputs(spark, data_dir)
    changes = capture.snapshot_diff(
        inputs.read("src_orders_backup"), inputs.read("src_orders")
    )
    event_ms = F.lit(snapshot_ms).cast("bigint").alias("event_ms")
    return changes.select(
        "id", "operation", event_ms, *_before_after_columns(ORDERS.names[1:])
    )


def cascade_order_deletes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    snapshot_ms: int = SNAPSHOT_MS,
) -> DataFrame:
    """Write and return DELETE events for all cancelled orders, cascading to their items."""
    snapshot = Inputs(spark, data_dir).snapshot()
    events = capture.cascade_deletes(
        snapshot, ORDERS, snapshot[ORDERS].where("status = 'CANCELLED'"), snapshot_ms
    )
    workspace = get_validated_workspace(
        spark, work_dir, data_dir, *SNAPSHOT_NAMES, snapshot_ms=snapshot_ms
    )
    stored_events = write_if_absent(events, workspace / "events")
    return stored_events.select(
        *_envelope_columns(), image_text(BEFORE).alias("before_text")
    )


def sample_users(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of users for spot checks."""
    return sample_rows(
        Inputs(spark, data_dir).read("src_users").select("id", "email", "full_name"),
        size,
        seed,
    )
