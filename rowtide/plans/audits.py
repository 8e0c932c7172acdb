"""Data quality audits. Each returns no rows when the data is clean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.frames import union_by_name
from rowtide.functions.images import image_texts
from rowtide.jobs.warehouse import Warehouse
from rowtide.operators import audits, bronze, orders, silver, writes
from rowtide.operators.bronze import DeleteMode
from rowtide.plans.common import (
    SNAPSHOT_MS,
    union_all_tables,
    read_current_table,
    read_events,
    read_histories,
    read_product_writes,
    struct_to_text,
    get_workspace,
    get_validated_workspace,
)
from rowtide.shop import ORDER_ITEMS, ORDERS, PRODUCTS, USERS, Table
from rowtide.sources.inputs import SNAPSHOT_NAMES, Inputs
from rowtide.sources.tables import write_if_absent


def _read_current_tables_before(
    spark: SparkSession, data_dir: str, cutoff_ms: int
) -> dict[Table, DataFrame]:
    events_df = read_events(spark, data_dir).where(F.col("event_ms") < cutoff_ms)
    return silver.build_current_tables(bronze.histories(events_df, DeleteMode.KEY_ONLY))


def reconcile_source_with_silver(
    spark: SparkSession, data_dir: str, snapshot_ms: int = SNAPSHOT_MS
) -> DataFrame:
    """Find rows that are missing, extra or different in the warehouse as of the database snapshot."""
    snapshot = Inputs(spark, data_dir).snapshot()
    current_tables = _read_current_tables_before(spark, data_dir, snapshot_ms)

    def reconcile_table(table: Table) -> DataFrame:
        text_cols = [
            struct_to_text(side, table.current).alias(f"{side}_text")
            for side in ("source", "warehouse")
        ]
        return audits.reconcile(snapshot[table], current_tables[table], table).select(
            "id", "finding", *text_cols
        )

    return union_all_tables(reconcile_table)


def audit_stored_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    snapshot_ms: int = SNAPSHOT_MS,
) -> DataFrame:
    """Find drift between a stored warehouse and the snapshot, and report whether each change is delayed or lost.

    Without a ``warehouse_dir``, a new warehouse is first loaded with the events stored before the snapshot.
    """
    events_df = read_events(spark, data_dir)
    warehouse = Warehouse(spark, get_workspace(spark, warehouse_dir))
    if not warehouse_dir:
        warehouse.load(
            events_df.where(F.col("stored_ms") < snapshot_ms), "before the snapshot"
        )
    snapshot = Inputs(spark, data_dir).snapshot()
    histories = warehouse.histories()
    backlog_df = bronze.flatten(
        bronze.with_feed_position(events_df.where(F.col("stored_ms") >= snapshot_ms)),
        keep=["stored_ms"],
    )

    def audit_table(table: Table) -> DataFrame:
        drift_df = audits.explain_drift(
            snapshot[table],
            histories[table],
            bronze.filter_table_events(backlog_df, table),
            table,
        )
        text_cols = [
            struct_to_text(side, table.current).alias(f"{side}_text")
            for side in ("source", "warehouse")
        ]
        delay = (F.col("mended_ms") - snapshot_ms).alias("delay_ms")
        return drift_df.select(
            "id", "finding", "cause", *text_cols, "history_rows", delay
        )

    return union_all_tables(audit_table)


def repair_warehouse_drift(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    snapshot_ms: int = SNAPSHOT_MS,
) -> DataFrame:
    """Write and return the repair events that, once loaded, sync the warehouse with the snapshot."""
    snapshot = Inputs(spark, data_dir).snapshot()
    current_tables = _read_current_tables_before(spark, data_dir, snapshot_ms)
    folder = get_validated_workspace(
        spark,
        work_dir,
        data_dir,
        "cdc_events",
        *SNAPSHOT_NAMES,
        snapshot_ms=snapshot_ms,
    )
    events_df = union_by_name(
        audits.build_repair_events(
            snapshot[table], current_tables[table], table, snapshot_ms
        )
        for table in snapshot
    )
    stored_df = write_if_absent(events_df, folder / "events")
    return stored_df.select("msg_key", "operation", "event_ms", *image_texts())


def audit_warehouse_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in current rows that violate the source database's column constraints."""
    current_tables = silver.build_current_tables(
        bronze.histories(
            read_events(spark, data_dir), DeleteMode.KEY_ONLY, zero_fill=False
        )
    )
    return union_all_tables(
        lambda table: audits.find_constraint_violations(
            current_tables[table].where("id IS NOT NULL"), table
        )
    )


def audit_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find not-null, length and numeric constraint violations in pending product writes."""
    return writes.violations(read_product_writes(spark, data_dir), PRODUCTS)


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emails among current users, and product ids that pending inserts would duplicate."""
    pending_inserts_df = (
        orders.inserts(read_product_writes(spark, data_dir))
        .select("write_id", "id")
        .distinct()
    )
    product_ids_df = (
        Inputs(spark, data_dir)
        .read("src_products")
        .select("id")
        .union(pending_inserts_df.select("id"))
    )
    duplicate_emails_df = audits.find_duplicates(
        read_current_table(spark, data_dir, USERS), USERS, "email"
    )
    return duplicate_emails_df.union(
        audits.find_duplicates(product_ids_df, PRODUCTS, "id")
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current orders and items that reference a user, order or product missing from the warehouse."""
    return audits.find_orphans(read_histories(spark, data_dir))


def audit_image_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a change event that is inconsistent with the preceding event."""
    return audits.find_continuity_breaks(read_events(spark, data_dir))


def audit_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose stored total differs from the sum of their line items."""
    return audits.find_total_mismatches(
        read_current_table(spark, data_dir, ORDERS),
        read_current_table(spark, data_dir, ORDER_ITEMS),
    )


def audit_stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose stock decrease differs from the quantity sold."""
    return audits.find_stock_discrepancies(read_events(spark, data_dir))
