"""Register the warehouse in a shared catalog, for dashboards and other clients that do not run this library.

A catalog can store views only as SQL text, so the current-state and sales views are defined in SQL here.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from rowtide.core.folders import Folder
from rowtide.jobs.views import CURRENT_NAMES, HISTORY_NAMES, SALES_NAME
from rowtide.operators import bronze, gold
from rowtide.shop import DELETE, ORDER_ITEMS, TABLES, Table

if TYPE_CHECKING:
    from rowtide.jobs.warehouse import Warehouse

STORAGE_CLAUSE = "USING parquet OPTIONS (recursiveFileLookup true)"


def _current_view_sql(database: str, table: Table, apply_deletes: bool) -> str:
    version_fields = ", ".join([*bronze.VERSION_ORDER, "operation", *table.current])
    output_columns = [
        *table.current,
        *(["timestamp AS event_timestamp"] if table == ORDER_ITEMS else []),
    ]
    return f"""
        SELECT id, {", ".join(f"version.{column}" for column in output_columns)}
        FROM (SELECT id, max(struct({version_fields})) AS version FROM {database}.{HISTORY_NAMES[table]} GROUP BY id)
        WHERE {f"version.operation <> '{DELETE}'" if apply_deletes else "true"}"""


def _sales_view_sql(database: str) -> str:
    column_exprs = {"order_item_id": "item.id", "timestamp": "item.event_timestamp"}
    column_exprs |= {name: f"item.{name}" for name in ORDER_ITEMS.current}
    joins = []
    for table, (join_key, aliases) in gold.LOOKUPS.items():
        # As in ``join_lookup``, also joining on the hash lets Spark split a skewed key.
        condition = f"{column_exprs[join_key]} = {table.name}.id AND hash({column_exprs[join_key]}) = hash({table.name}.id)"
        joins.append(
            f"LEFT JOIN {database}.{CURRENT_NAMES[table]} {table.name} ON {condition}"
        )
        for field, name in aliases.items():
            column_exprs[name] = (
                f"coalesce({table.name}.{field}, {table.field(field).blank!r})"
            )
    select_list = ", ".join(
        f"{column_exprs[name]} AS {name}" for name in gold.SALES_COLUMNS
    )
    return f"SELECT {select_list} FROM {database}.{CURRENT_NAMES[ORDER_ITEMS]} item {' '.join(joins)}"


def publish(warehouse: Warehouse, database: str) -> None:
    """Create or update external history tables and the views over them in a catalog database.

    The database is recorded in the warehouse, so any job that moves the histories updates the table
    locations, and cleanup drops the tables. Clients in other processes see new batches after
    ``REFRESH TABLE``, or automatically if ``spark.sql.metadataCacheTTLSeconds`` is set.
    """
    (warehouse.home / "published" / database).make()
    run_sql = warehouse.spark.sql
    run_sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in TABLES:
        history_table = f"{database}.{HISTORY_NAMES[table]}"
        schema = bronze.version_schema(table, table.history)
        location = f"LOCATION {warehouse.table(table).folder.make().uri!r}"
        run_sql(
            f"CREATE TABLE IF NOT EXISTS {history_table} ({schema}) {STORAGE_CLAUSE} {location}"
        )
        run_sql(f"ALTER TABLE {history_table} SET {location}")
        view_sql = _current_view_sql(database, table, warehouse.apply_deletes)
        run_sql(
            f"CREATE OR REPLACE VIEW {database}.{CURRENT_NAMES[table]} AS {view_sql}"
        )
    run_sql(
        f"CREATE OR REPLACE VIEW {database}.{SALES_NAME} AS {_sales_view_sql(database)}"
    )


def published(warehouse: Warehouse) -> list[str]:
    """List the databases in this session's catalog whose tables still point into the warehouse."""
    spark, home = warehouse.spark, warehouse.home

    def is_in_warehouse(table: str) -> bool:
        details = (
            spark.sql(f"DESCRIBE EXTENDED {table}").collect()
            if spark.catalog.tableExists(table)
            else []
        )
        locations = [
            Folder(spark, value).uri for name, value, _ in details if name == "Location"
        ]
        return any(location.startswith(f"{home.uri}/") for location in locations)

    return [
        name
        for name in (home / "published").names()
        if is_in_warehouse(f"{name}.{HISTORY_NAMES[ORDER_ITEMS]}")
    ]


def refresh(warehouse: Warehouse) -> None:
    for database in published(warehouse):
        for name in HISTORY_NAMES.values():
            warehouse.spark.catalog.refreshTable(f"{database}.{name}")


def unpublish(warehouse: Warehouse, database: str) -> None:
    """Drop the published views and tables. The tables are external, so their data files are not deleted."""
    if database not in published(warehouse):
        raise ValueError(f"the warehouse is not published in {database}")
    for name in (SALES_NAME, *CURRENT_NAMES.values()):
        warehouse.spark.sql(f"DROP VIEW IF EXISTS {database}.{name}")
    for name in HISTORY_NAMES.values():
        warehouse.spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
