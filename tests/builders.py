"""Builders and hand-written CDC events for tests. All users and products are fictional."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.shop import get_table
from rowtide.sources.inputs import EVENT_SCHEMA


def event(
    event_ms: int, table_name: str, operation: str, *values, before: tuple | None = None
) -> dict:
    """Build a CDC event from a row's leading column values. The remaining columns are null."""

    def build_row_image(row: tuple | None) -> dict | None:
        return (
            {get_table(table_name).member: dict(zip(get_table(table_name).names, row))}
            if row
            else None
        )

    before_row, after_row = (
        (values, None) if operation == "DELETE" else (before, values)
    )
    return {
        "msg_key": f"{table_name}:{values[0]}" if values else "unknown:0",
        "stored_ms": event_ms,
        "table_name": table_name,
        "operation": operation,
        "event_ms": event_ms,
        "before_image": build_row_image(before_row),
        "after_image": build_row_image(after_row),
    }


def feed(spark: SparkSession, events: list[dict], first_seq: int = 1) -> DataFrame:
    """Build an events DataFrame, assigning sequence numbers in list order."""
    rows = [{"seq": seq, **event} for seq, event in enumerate(events, start=first_seq)]
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), EVENT_SCHEMA)


SMALL_SHOP = [
    event(1000, "users", "INSERT", 1, "a@example.test", "Ana"),
    event(1000, "users", "INSERT", 2, "b@example.test", None),
    event(
        1000, "products", "UPDATE", 1, "Laptop", "Electronics", "Acme", "1999.99", 50
    ),
    event(
        1000, "products", "INSERT", 2, "Keyboard", "Accessories", "Bolt", "99.50", 150
    ),
    event(2000, "orders", "INSERT", 1, 1, "2198.99", "PENDING"),
    event(2000, "order_items", "INSERT", 1, 1, 1, 1, "1999.99"),
    event(2000, "order_items", "INSERT", 2, 1, 2, 2, "99.50"),
    event(3000, "orders", "UPDATE", 1, 1, "2198.99", "PROCESSING"),
    event(3000, "orders", "UPDATE", 1, 1, "2198.99", "SHIPPED"),
    event(
        4000, "products", "UPDATE", 2, "Keyboard", "Peripherals", "Bolt", "89.00", 148
    ),
    event(5000, "order_items", "INSERT", 3, 9, 1, 1, "1999.99"),
    event(6000, "orders", "INSERT", 2, 2, "89.00", "PENDING"),
    event(6000, "order_items", "INSERT", 4, 2, 2, 1, "89.00"),
    event(7000, "orders", "DELETE", 2, 2, "89.00", "PENDING"),
    event(7000, "order_items", "DELETE", 4, 2, 2, 1, "89.00"),
    event(8000, "audit_log", "INSERT"),
]
