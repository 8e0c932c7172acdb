"""Queries for current table state, point-in-time state and change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.core.frames import union_by_name
from rowtide.operators import bronze, history, identity, silver
from rowtide.plans.common import (
    union_all_tables,
    to_row_text,
    read_current_table,
    read_events,
    read_histories,
    read_history,
    midnight_ms,
    struct_to_text,
)
from rowtide.shop import ORDER_ITEMS, ORDERS, PRODUCTS, TABLES, USERS, Table

AS_OF_MS = midnight_ms("2025-02-15")
PERIOD_START_MS = midnight_ms("2025-02-01")
PERIOD_END_MS = midnight_ms("2025-03-01")


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current email and name."""
    return silver.to_analyst_view(read_current_table(spark, data_dir, USERS), USERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current name, category, brand and list price."""
    return silver.to_analyst_view(
        read_current_table(spark, data_dir, PRODUCTS), PRODUCTS
    )


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's current buyer, total and status."""
    return silver.to_analyst_view(read_current_table(spark, data_dir, ORDERS), ORDERS)


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current order items with the timestamp of their latest change."""
    return silver.to_analyst_view(
        read_current_table(spark, data_dir, ORDER_ITEMS), ORDER_ITEMS
    )


def silver_with_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rows of all tables, where a primary key update also deletes the old id."""
    events = read_events(spark, data_dir)
    current_tables = silver.build_current_tables(
        {table: bronze.history_with_key_changes(events, table) for table in TABLES}
    )
    return union_all_tables(
        lambda table: to_row_text(current_tables[table], table.current).select(
            "id", "timestamp", "row_text"
        )
    )


def state_as_of(
    spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Return the point-in-time state of all four tables at ``as_of_ms``."""
    histories = read_histories(spark, data_dir)
    state_df = union_all_tables(
        lambda table: to_row_text(
            silver.state_as_of(histories[table], table, as_of_ms), table.history
        )
    )
    return state_df.select("table_name", "id", "timestamp", "row_text")


def history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row version with its version number and validity interval."""
    histories = bronze.histories(read_events(spark, data_dir))
    history_df = union_all_tables(
        lambda table: to_row_text(histories[table], table.history)
    )
    versions = history.versions(history_df, ["table_name", "id"])
    return versions.select(
        "table_name",
        "id",
        "version",
        "seq",
        "operation",
        "valid_from",
        "valid_to",
        "is_current",
        "row_text",
    )


def product_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 product dimension on name, category, brand and price, ignoring stock changes."""
    scd2_df = history.build_scd2(
        read_history(spark, data_dir, PRODUCTS), PRODUCTS.current
    )
    return scd2_df.withColumnRenamed("id", "product_id")


def net_changes(
    spark: SparkSession,
    data_dir: str,
    start_ms: int = PERIOD_START_MS,
    end_ms: int = PERIOD_END_MS,
) -> DataFrame:
    """Collapse the changes in a period into at most one net insert, update or delete per row."""
    histories = read_histories(spark, data_dir)

    def get_table_changes(table: Table) -> DataFrame:
        text_columns = [
            struct_to_text(side, table.history).alias(f"{side}_text")
            for side in ("old", "new")
        ]
        changes_df = history.net_changes(histories[table], table, start_ms, end_ms)
        return changes_df.select("id", "operation", *text_columns)

    return union_all_tables(get_table_changes)


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level audit trail of all updates."""
    events = read_events(spark, data_dir)
    return union_by_name(history.column_changes(events, table) for table in TABLES)


def key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each primary key change to the row's final id."""
    return identity.key_lineage(read_events(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by grouping user ids linked through a shared current or past email."""
    return identity.linked_accounts(read_events(spark, data_dir))
