"""Temporary views that analysts use to query the warehouse in SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rowtide.operators import gold, silver
from rowtide.operators.bronze import Tables
from rowtide.shop import TABLES

HISTORY_NAMES = {table: f"{table.name}_history" for table in TABLES}
CURRENT_NAMES = {table: f"vw_current_{table.name}" for table in TABLES}
SALES_NAME = "analytics_sales_obt"
NAMES = [*HISTORY_NAMES.values(), *CURRENT_NAMES.values(), SALES_NAME]


def register_views(histories: Tables, *, apply_deletes: bool = True) -> list[str]:
    """Register the history, current-state and sales tables as temporary views. Idempotent.

    Joins run at query time, so an item that arrived before its order is enriched once the order arrives.
    """
    current_tables = silver.build_current_tables(histories, apply_deletes=apply_deletes)
    for table in TABLES:
        histories[table].createOrReplaceTempView(HISTORY_NAMES[table])
        silver.to_analyst_view(current_tables[table], table).createOrReplaceTempView(
            CURRENT_NAMES[table]
        )
    gold.join_current(current_tables).createOrReplaceTempView(SALES_NAME)
    return NAMES


def refresh(spark: SparkSession) -> None:
    """Refresh the history views' cached file listings. The other views share these listings, so they update too."""
    for name in HISTORY_NAMES.values():
        if spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)


def drop(spark: SparkSession) -> None:
    for name in NAMES:
        spark.catalog.dropTempView(name)
