"""Gold layer: denormalized sales with one row per order item, joined to its order, buyer and product."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.core.frames import join_lookup
from rowtide.core.scratch import materialize
from rowtide.core.timeline import as_of_join
from rowtide.functions.values import coalesce_default
from rowtide.operators import silver
from rowtide.operators.bronze import Tables, version_order
from rowtide.shop import DELETE, ORDER_ITEMS, ORDERS, PRODUCTS, USERS, Table

# Lookup table -> (join key in sales, mapping of source fields to sales columns).
# Users must be joined after orders, because user_id comes from the order.
LOOKUPS: dict[Table, tuple[str, dict[str, str]]] = {
    ORDERS: (
        "order_id",
        {
            "user_id": "user_id",
            "total_amount": "order_total_amount",
            "status": "order_status",
        },
    ),
    USERS: ("user_id", {"full_name": "user_full_name"}),
    PRODUCTS: (
        "product_id",
        {
            "name": "product_name",
            "category": "product_category",
            "brand": "product_brand",
        },
    ),
}
REFERENCED_BY = {ORDERS: ORDER_ITEMS, USERS: ORDERS, PRODUCTS: ORDER_ITEMS}
SALES_TYPES = {
    "order_item_id": "bigint",
    "order_id": "bigint",
    "user_id": "bigint",
    "user_full_name": "string",
    "product_id": "bigint",
    "product_name": "string",
    "product_category": "string",
    "product_brand": "string",
    "quantity": "int",
    "unit_price": "string",
    "order_total_amount": "string",
    "order_status": "string",
    "timestamp": "bigint",
}
SALES_COLUMNS = list(SALES_TYPES)
# Source columns that each table contributes to the sales table.
SALES_INPUTS = {ORDER_ITEMS: ORDER_ITEMS.current} | {
    table: tuple(columns) for table, (_, columns) in LOOKUPS.items()
}

ARRIVAL_TYPES = {"seq": "bigint"} | {
    name: dtype for name, dtype in SALES_TYPES.items() if name != "order_total_amount"
}
ARRIVAL_LOOKUPS = {
    table: (
        join_key,
        {field: name for field, name in column_map.items() if name in ARRIVAL_TYPES},
    )
    for table, (join_key, column_map) in LOOKUPS.items()
}


def enrich(
    sales_df: DataFrame, table: Table, lookup_df: DataFrame, *, zero_fill: bool = True
) -> DataFrame:
    """Left join the lookup fields available in ``lookup_df``, the table's current rows, onto sales.

    Unmatched rows are kept, with the new columns set to 0 or '' (null if ``zero_fill`` is false).
    """
    join_key, column_map = LOOKUPS[table]
    column_map = {
        field: name for field, name in column_map.items() if field in lookup_df.columns
    }
    joined = join_lookup(
        sales_df,
        lookup_df.select("id", *column_map).toDF(join_key, *column_map.values()),
        join_key,
    )
    if not zero_fill:
        return joined
    return joined.withColumns(
        {
            name: coalesce_default(name, table.field(field))
            for field, name in column_map.items()
        }
    )


def get_referenced_ids(df: DataFrame, table: Table) -> DataFrame:
    """Return the foreign keys from ``df`` to ``table``, plus 0, the key used when an item's order is missing."""
    return df.select(LOOKUPS[table][0]).union(df.sparkSession.sql("SELECT 0L"))


def join_current(current_tables: Tables, *, zero_fill: bool = True) -> DataFrame:
    """Build the sales table from current-state tables, omitting columns whose table or field is not given.

    Names and status are current values, while the price comes from the order item. ``order_total_amount``
    repeats on every item of an order and must not be summed across items.
    """
    sales_df = current_tables[ORDER_ITEMS].withColumnRenamed("id", "order_item_id")
    for table in LOOKUPS:
        if table in current_tables:
            sales_df = enrich(
                sales_df, table, current_tables[table], zero_fill=zero_fill
            )
    return sales_df.select(
        *[name for name in SALES_COLUMNS if name in sales_df.columns]
    )


def sales(
    histories: Tables, *columns: str, apply_deletes: bool = True, zero_fill: bool = True
) -> DataFrame:
    """Build the sales table from histories, with the given lookup ``columns`` or all of them by default.

    Passing ``columns`` prunes the others from scans and shuffles.
    """
    required_columns = {
        *(columns or SALES_COLUMNS),
        *(["user_id"] if "user_full_name" in columns else []),
    }
    get_latest = silver.current if apply_deletes else silver.last_versions
    current_tables = {
        ORDER_ITEMS: get_latest(histories[ORDER_ITEMS], ORDER_ITEMS.current)
    }
    for table, (_, column_map) in LOOKUPS.items():
        if fields := [
            field for field, name in column_map.items() if name in required_columns
        ]:
            current_tables[table] = get_latest(histories[table], fields)
    return join_current(current_tables, zero_fill=zero_fill)


def _enrich_as_of(
    df: DataFrame,
    table: Table,
    versions: DataFrame,
    as_of: str,
    column_map: Mapping[str, str],
) -> DataFrame:
    """As-of join the latest version's fields on the ``as_of`` column and add a ``matched`` flag."""
    key = LOOKUPS[table][0]
    version = F.struct(
        *version_order(versions),
        (F.col("operation") != DELETE).alias("live"),
        *column_map,
    )
    joined = as_of_join(
        df,
        versions.select(F.col("id").alias(key), as_of, version.alias("_found")),
        key,
        as_of,
        "_found",
    )
    matched = F.coalesce("_found.live", F.lit(False))
    fields = {
        name: coalesce_default(
            F.when(matched, F.col(f"_found.{field}")), table.field(field)
        )
        for field, name in column_map.items()
    }
    return joined.withColumns({"matched": matched, **fields}).drop("_found")


def sales_on_arrival(items: DataFrame, versions: Tables) -> DataFrame:
    """Enrich each item version using only the lookup versions that arrived before it (lower ``seq``).

    Unlike in :func:`sales`, an item that arrives before its order is never backfilled with a buyer.
    """
    sales_df = items.select(
        "seq", F.col("id").alias("order_item_id"), *ORDER_ITEMS.current, "timestamp"
    )
    for table, (_, column_map) in ARRIVAL_LOOKUPS.items():
        sales_df = _enrich_as_of(
            materialize(sales_df), table, versions[table], "seq", column_map
        ).drop("matched")
    return sales_df.select(*ARRIVAL_TYPES)


def sales_at_sale_time(
    item_history: DataFrame, product_history: DataFrame
) -> DataFrame:
    """Join each current order item to its product as of the item's earliest timestamp."""
    items = silver.live(
        silver.last_versions(
            item_history, ORDER_ITEMS.current, F.min("timestamp").alias("sold_ms")
        )
    )
    sales_df = items.select(
        F.col("id").alias("order_item_id"),
        "product_id",
        "quantity",
        "unit_price",
        "sold_ms",
    )
    versions = product_history.withColumn("sold_ms", F.col("timestamp"))
    return _enrich_as_of(
        materialize(sales_df),
        PRODUCTS,
        versions,
        "sold_ms",
        LOOKUPS[PRODUCTS][1] | {"price": "list_price"},
    )


def enrichment_drift(histories: Tables) -> DataFrame:
    """Compare arrival-time and current values of each lookup column, counting rows by type of difference."""
    sales_df = sales_on_arrival(
        silver.current(histories[ORDER_ITEMS], ORDER_ITEMS.current), histories
    )
    defaults = {
        name: table.field(field).blank
        for table, (_, column_map) in ARRIVAL_LOOKUPS.items()
        for field, name in column_map.items()
    }
    sales_df = sales_df.select(
        "order_id", "product_id", F.struct(*defaults).alias("arrival")
    )
    for table, (_, column_map) in ARRIVAL_LOOKUPS.items():
        sales_df = enrich(
            sales_df, table, silver.current(histories[table], list(column_map))
        )

    def count_drift(name: str):
        arrival_value = F.col(f"arrival.{name}")
        current_value = F.col(name)
        default = defaults[name]
        differs = arrival_value != current_value
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(~differs).alias("same"),
            F.count_if(differs & (arrival_value == default)).alias("arrived_later"),
            F.count_if(differs & (current_value == default)).alias("gone"),
            F.count_if(
                differs & (arrival_value != default) & (current_value != default)
            ).alias("changed"),
        )

    return sales_df.agg(F.array(*map(count_drift, defaults)).alias("tallies")).select(
        F.inline("tallies")
    )
