"""Plans for loading, serving and maintaining warehouse tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.runtime import run_concurrently
from rowtide.core.scratch import materialize, scratch_scope
from rowtide.functions.values import AMOUNT_TYPE, MONEY_PATTERN
from rowtide.jobs.current_tables import BootstrappedTable
from rowtide.jobs.sales_table import SalesTable
from rowtide.jobs.warehouse import Warehouse
from rowtide.operators.history import with_erasure_flag
from rowtide.plans.common import (
    SNAPSHOT_MS,
    union_all_tables,
    to_row_text,
    read_events,
    midnight_ms,
    get_workspace,
    get_validated_workspace,
)
from rowtide.shop import MONEY_TYPE, ORDERS, TABLES, USERS, Table
from rowtide.sources.inputs import Inputs
from rowtide.sources.replay import split_by_range
from rowtide.streaming.ingest import EventLoader

LAST_REFRESH_MS = midnight_ms("2025-03-25")
HORIZON_MS = midnight_ms("2025-03-01")

# Example analytics query in Spark SQL. Aggregate by order first so each order total is counted only once.
SALES_PER_STATUS = f"""
WITH per_order AS (
    SELECT order_status, order_id, user_id, count(*) AS lines,
           sum(quantity * if(unit_price RLIKE r'{MONEY_PATTERN}', try_cast(unit_price AS {MONEY_TYPE}), 0)) AS revenue,
           if(order_total_amount RLIKE r'{MONEY_PATTERN}', try_cast(order_total_amount AS {MONEY_TYPE}), 0) AS amount
    FROM analytics_sales_obt
    GROUP BY order_status, order_id, user_id, order_total_amount
)
SELECT order_status, sum(lines) AS lines, count(*) AS orders, count(DISTINCT nullif(user_id, 0)) AS buyers,
       CAST(sum(revenue) AS {AMOUNT_TYPE}) AS revenue, CAST(sum(amount) AS {AMOUNT_TYPE}) AS order_amount
FROM per_order
GROUP BY order_status
"""


def _loaded(spark: SparkSession, data_dir: str, work_dir: str | None) -> Warehouse:
    workspace = get_validated_workspace(spark, work_dir, data_dir, "cdc_events")
    return Warehouse(spark, workspace).load(read_events(spark, data_dir), "backfill")


def backfill_bronze(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the four Bronze history tables in a single batch and return their rows."""
    warehouse = _loaded(spark, data_dir, work_dir)
    history_columns = [name for table in TABLES for name in table.history]
    history_df = union_all_tables(lambda table: warehouse.table(table).read())
    return history_df.select(
        "table_name", "seq", "operation", "timestamp", "id", *history_columns
    )


def reset_and_replay_warehouse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Set up and load a warehouse, reset it, replay the events, and return row counts for each table and view."""
    warehouse = Warehouse(spark, get_workspace(spark, work_dir)).set_up()
    events = Inputs(spark, data_dir).stream("cdc_events")
    EventLoader(warehouse).drain(events)
    warehouse.reset()
    EventLoader(warehouse).drain(events)
    return warehouse.census()


def serve_sql_views(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    sql: str = SALES_PER_STATUS,
) -> DataFrame:
    """Load a warehouse and run a SQL query against its views (by default, sales per order status)."""
    return _loaded(spark, data_dir, work_dir).sql(sql)


def compact_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, batches: int = 8
) -> DataFrame:
    """Load the events in multiple batches, compact the history tables, and return their rows."""
    warehouse = Warehouse(
        spark,
        get_validated_workspace(
            spark, work_dir, data_dir, "cdc_events", batches=batches
        ),
    )
    with scratch_scope():
        # Sort for data skipping, so each small batch write reads only the Parquet pages it needs.
        flattened_df = materialize(
            warehouse.flatten(read_events(spark, data_dir)).sortWithinPartitions(
                "table_name", "seq"
            )
        )
        indexed_batches = enumerate(split_by_range(flattened_df, "seq", batches))
        run_concurrently(
            spark,
            [
                partial(warehouse.append, batch_df, f"backfill-{batch_id}")
                for batch_id, batch_df in indexed_batches
            ],
        )
    warehouse.compact()
    history_df = union_all_tables(
        lambda table: to_row_text(warehouse.table(table).read(), table.history)
    )
    return history_df.select(
        "table_name", "id", "timestamp", "seq", "operation", "row_text"
    )


def archive_old_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    horizon_ms: int = HORIZON_MS,
) -> DataFrame:
    """Load the history tables, archive versions superseded before ``horizon_ms``, and return active and archived rows."""
    warehouse = _loaded(spark, data_dir, work_dir)
    warehouse.archive(horizon_ms)

    def read_active_and_archived(table: Table) -> DataFrame:
        active_df = warehouse.table(table).read()
        archived_df = warehouse.table(table).archived()
        history_df = active_df.withColumn("archived", F.lit(False)).union(
            archived_df.withColumn("archived", F.lit(True))
        )
        return to_row_text(history_df, table.history).select(
            "id", "timestamp", "seq", "operation", "row_text", "archived"
        )

    return union_all_tables(read_active_and_archived)


def erase_deleted_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the user history, erase the personal data of deleted accounts, and return the rewritten history."""
    user_events = read_events(spark, data_dir).where(F.col("table_name") == USERS.name)
    warehouse = Warehouse(
        spark, get_validated_workspace(spark, work_dir, data_dir, "cdc_events")
    ).load(user_events, "users")
    warehouse.erase_deleted_users()
    history_df = with_erasure_flag(warehouse.table(USERS).read())
    return history_df.select(
        "id", *USERS.history, "operation", "timestamp", "seq", "erased"
    )


def bootstrap_then_merge_orders(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    snapshot_ms: int = SNAPSHOT_MS,
    batches: int = 3,
) -> DataFrame:
    """Bootstrap the orders table from the snapshot, merge subsequent events in batches, and return the table."""
    inputs = Inputs(spark, data_dir)
    orders = BootstrappedTable(
        spark, get_workspace(spark, work_dir), ORDERS, snapshot_ms
    )
    orders.start(inputs.read("src_orders"))
    for batch_df in split_by_range(
        inputs.read("cdc_events").where(F.col("event_ms") >= snapshot_ms),
        "seq",
        batches,
    ):
        orders.merge(batch_df)
    return orders.read()


def incremental_gold_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    last_refresh_ms: int = LAST_REFRESH_MS,
) -> DataFrame:
    """Build the sales table as of the last refresh, merge events ingested since, and return the changed rows."""
    workspace = get_validated_workspace(
        spark, work_dir, data_dir, "cdc_events", last_refresh_ms=last_refresh_ms
    )
    events = read_events(spark, data_dir)
    sales = SalesTable(spark, workspace)
    sales.refresh(events.where(F.col("stored_ms") < last_refresh_ms), batch=0)
    return sales.refresh(events.where(F.col("stored_ms") >= last_refresh_ms), batch=1)
