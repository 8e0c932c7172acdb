"""DuckDB reference queries for :mod:`rowtide.plans.warehouse`."""

from rowtide.plans.common_sql import (
    BRONZE_TEXT,
    LAYER_CTES,
    REVENUE,
    build_layer_ctes,
    parse_money,
)

_COMMON_COLUMNS = 'table_name, seq, operation, event_ms AS "timestamp", id'
_TABLE_STATS = "count(*) AS row_count, count(DISTINCT id) AS distinct_ids, min(id) AS min_id, max(id) AS max_id"
_OBJECTS = {
    **{
        f"{table}_history": ("history", table)
        for table in ("users", "products", "orders", "order_items")
    },
    **{
        f"vw_current_{table}": ("present", table)
        for table in ("users", "products", "orders", "order_items")
    },
    "analytics_sales_obt": ("present", "order_items"),
}

BACKFILL_BRONZE = f"""{LAYER_CTES}
SELECT {_COMMON_COLUMNS}, email, full_name, created_at FROM history WHERE table_name = 'users'
UNION ALL BY NAME
SELECT {_COMMON_COLUMNS}, name, category, brand, price, stock_quantity FROM history WHERE table_name = 'products'
UNION ALL BY NAME
SELECT {_COMMON_COLUMNS}, user_id, total_amount, status FROM history WHERE table_name = 'orders'
UNION ALL BY NAME
SELECT {_COMMON_COLUMNS}, order_id, product_id, quantity, unit_price FROM history WHERE table_name = 'order_items'
"""

RESET_AND_REPLAY_WAREHOUSE = LAYER_CTES + " UNION ALL ".join(
    f"SELECT '{name}' AS object_name, {_TABLE_STATS} FROM {layer} WHERE table_name = '{table}'"
    for name, (layer, table) in _OBJECTS.items()
)

SERVE_SQL_VIEWS = f"""{LAYER_CTES}
SELECT order_status, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) FILTER (user_id <> 0) AS buyers, {REVENUE} AS revenue,
       sum({parse_money("order_total_amount")}) FILTER (line = 1)::DECIMAL(38, 2) AS order_amount
FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS line FROM sales)
GROUP BY order_status
"""

COMPACT_HISTORY = f"""{LAYER_CTES}
SELECT table_name, id, event_ms AS "timestamp", seq, operation, {BRONZE_TEXT} AS row_text FROM history
"""

ERASE_DELETED_USERS = f"""{LAYER_CTES}
SELECT id, if(l.operation = 'DELETE', '', h.email) AS email, if(l.operation = 'DELETE', '', h.full_name) AS full_name,
       h.created_at, h.operation, h.event_ms AS "timestamp", h.seq, l.operation = 'DELETE' AS erased
FROM history h JOIN latest l USING (table_name, id) WHERE table_name = 'users'
"""

BOOTSTRAP_THEN_MERGE_ORDERS = f"""{build_layer_ctes("table_name = 'orders' AND event_ms >= 1741996800000")}
SELECT id, user_id, total_amount, status, 'event' AS origin, event_ms AS "timestamp" FROM present
UNION ALL
SELECT id, coalesce(user_id, 0), total_amount::VARCHAR, coalesce(status, ''), 'snapshot', 1741996800000
FROM src_orders ANTI JOIN latest USING (id)
"""

INCREMENTAL_GOLD_REFRESH = f"""
WITH stored AS ({build_layer_ctes("stored_ms < 1742860800000")} FROM sales), rebuilt AS ({LAYER_CTES} FROM sales)
SELECT if(order_item_id IN (SELECT order_item_id FROM stored), 'UPDATE', 'INSERT') AS change_type, *
FROM (FROM rebuilt EXCEPT FROM stored)
UNION ALL SELECT 'DELETE', * FROM stored ANTI JOIN rebuilt USING (order_item_id)
"""
