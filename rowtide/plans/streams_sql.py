"""DuckDB reference queries for the output of :mod:`rowtide.plans.streams` after all events are processed."""

from rowtide.plans.common_sql import (
    ARRIVAL_CTES,
    LAYER_CTES,
    REVENUE,
    SILVER_TEXT,
    parse_money,
    runs,
)

STREAM_LATE_EVENTS = f"""{LAYER_CTES}
SELECT table_name, id, count(*) AS history_rows, count(DISTINCT h.seq) AS events,
       l.seq AS last_seq, l.event_ms AS last_ms, l.operation AS last_operation
FROM history h JOIN latest l USING (table_name, id) GROUP BY ALL
"""

STREAM_SILVER_UPSERT = f"""{LAYER_CTES}
SELECT table_name, id, event_ms AS "timestamp", {SILVER_TEXT} AS row_text FROM present
"""

STREAM_LOW_STOCK = f"""{LAYER_CTES}
SELECT id AS product_id, name, stock_quantity, event_ms AS "timestamp"
FROM present WHERE table_name = 'products' AND stock_quantity <= 5
"""

STREAM_CATEGORY_SALES = f"""{LAYER_CTES}
SELECT product_category, order_status, count(*) AS lines, count(DISTINCT order_id) AS orders,
       sum(quantity)::BIGINT AS units, {REVENUE} AS revenue
FROM sales GROUP BY ALL
"""

STREAM_ENRICH_SALES = f"{LAYER_CTES}{ARRIVAL_CTES} FROM arrivals"

# Expected output of TTL cache enrichment when all events arrive in a single batch.
ENRICHED_FROM_FULL_CACHE = f"""{LAYER_CTES}
SELECT i.seq, i.id AS order_item_id, i.order_id, coalesce(o.user_id, 0) AS user_id,
       coalesce(u.full_name, '') AS user_full_name, i.product_id, coalesce(p.name, '') AS product_name,
       coalesce(p.category, '') AS product_category, coalesce(p.brand, '') AS product_brand, i.quantity, i.unit_price,
       coalesce(o.status, '') AS order_status, i.event_ms AS "timestamp"
FROM (FROM once WHERE table_name = 'order_items' AND operation <> 'DELETE') i
LEFT JOIN (FROM present WHERE table_name = 'orders') o ON o.id = i.order_id
LEFT JOIN (FROM present WHERE table_name = 'users') u ON u.id = coalesce(o.user_id, 0)
LEFT JOIN (FROM present WHERE table_name = 'products') p ON p.id = i.product_id
"""

STREAM_ORDER_ITEM_JOIN = f"""{LAYER_CTES}
SELECT i.seq AS item_seq, o.seq AS order_seq, i.id AS order_item_id, i.order_id, i.product_id, i.quantity,
       i.unit_price, o.user_id, o.status AS order_status
FROM (FROM once WHERE table_name = 'order_items' AND operation = 'INSERT') i
LEFT JOIN (FROM once WHERE table_name = 'orders' AND operation = 'INSERT') o
    ON o.id = i.order_id AND abs(o.event_ms - i.event_ms) <= 60000
"""

STREAM_CHANGE_RATES = """
SELECT window_start_ms, table_name, operation, count(DISTINCT seq) AS events, max(stored_ms - event_ms) AS max_delay_ms
FROM (SELECT *, (floor(event_ms / 900000)::BIGINT - unnest([0, 1, 2, 3])) * 900000 AS window_start_ms FROM cdc_events)
GROUP BY ALL
"""

STREAM_ORDER_BURSTS = f"""{LAYER_CTES}
SELECT window_start_ms, orders,
       coalesce(sum(orders) OVER (ORDER BY window_start_ms RANGE BETWEEN 86400000 PRECEDING AND 1 PRECEDING), 0)::BIGINT
           AS earlier_orders
FROM (SELECT floor(event_ms / 600000)::BIGINT * 600000 AS window_start_ms, count(*) AS orders FROM placed GROUP BY ALL)
QUALIFY orders >= 3 AND orders * 144 >= earlier_orders * 10
"""

STREAM_STUCK_ORDERS = f"""{LAYER_CTES}{runs("orders", "if(operation <> 'DELETE', status, NULL)")}
SELECT id AS order_id, last(user_id ORDER BY version) AS user_id, status, min(event_ms) AS since_ms,
       (SELECT max(event_ms) FROM cdc_events) - min(event_ms) AS waiting_ms
FROM runs WHERE status IN ('PENDING', 'PROCESSING') GROUP BY id, run, status
HAVING bool_or(next_ms IS NULL) AND (SELECT max(event_ms) FROM cdc_events) - min(event_ms) > 172800000
"""

STREAM_BUYER_SESSIONS = f"""{LAYER_CTES}, gaps AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) > 1800000 AS starts
    FROM placed WHERE user_id <> 0
)
SELECT user_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS orders,
       sum({parse_money("total_amount")})::DECIMAL(38, 2) AS amount
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY event_ms) AS visit FROM gaps)
GROUP BY user_id, visit
"""
