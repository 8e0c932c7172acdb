"""DuckDB reference queries for :mod:`rowtide.plans.state`."""

from rowtide.plans.common_sql import (
    BRONZE_TEXT,
    FIELD_NAMES,
    LAYER_CTES,
    SILVER_TEXT,
    image_values,
    build_layer_ctes,
    own_image_expr,
    runs,
)

_KEY_CHANGES = f""", key_changes AS (
    SELECT table_name, seq, event_ms,
           {own_image_expr("before_image", ".id")} AS old_id, {own_image_expr("after_image", ".id")} AS new_id
    FROM once WHERE operation = 'UPDATE' AND old_id <> new_id
)"""
_STATE = f"""SELECT table_name, id, {BRONZE_TEXT} AS text, CASE table_name
    WHEN 'users' THEN [email, full_name, created_at]
    WHEN 'products' THEN [name, category, brand, price, stock_quantity::VARCHAR]
    WHEN 'orders' THEN [user_id::VARCHAR, total_amount, status]
    ELSE [order_id::VARCHAR, product_id::VARCHAR, quantity::VARCHAR, unit_price] END AS fields FROM present"""

SILVER_USERS = (
    f"{LAYER_CTES} SELECT id, email, full_name FROM present WHERE table_name = 'users'"
)

SILVER_PRODUCTS = f"{LAYER_CTES} SELECT id, name, category, brand, price FROM present WHERE table_name = 'products'"

SILVER_ORDERS = f"{LAYER_CTES} SELECT id, user_id, total_amount, status FROM present WHERE table_name = 'orders'"

SILVER_ORDER_ITEMS = f"""{LAYER_CTES}
SELECT id, order_id, product_id, quantity, unit_price, event_ms AS event_timestamp
FROM present WHERE table_name = 'order_items'
"""

SILVER_WITH_KEY_CHANGES = f"""{LAYER_CTES}{_KEY_CHANGES}
SELECT table_name, id, event_ms AS "timestamp", row_text FROM (
    SELECT table_name, id, event_ms, seq, operation, {SILVER_TEXT} AS row_text FROM once
    UNION ALL SELECT table_name, old_id, event_ms, seq, 'DELETE', NULL FROM key_changes
)
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY event_ms DESC, seq DESC) = 1 AND operation <> 'DELETE'
"""

STATE_AS_OF = f"""{build_layer_ctes("event_ms <= 1739577600000")}
SELECT table_name, id, event_ms AS "timestamp", {BRONZE_TEXT} AS row_text FROM present
"""

HISTORY_VERSIONS = f"""{LAYER_CTES}
SELECT table_name, id, row_number() OVER versions AS version, seq, operation, event_ms AS valid_from,
       lead(event_ms) OVER versions AS valid_to,
       lead(seq) OVER versions IS NULL AND operation <> 'DELETE' AS is_current, {BRONZE_TEXT} AS row_text
FROM once WINDOW versions AS (PARTITION BY table_name, id ORDER BY event_ms, seq)
"""

PRODUCT_DIMENSION_HISTORY = f"""{LAYER_CTES}
{runs("products", "if(operation <> 'DELETE', [name, category, brand, price], NULL)")}
SELECT id AS product_id, run AS version, name, category, brand, price, min(event_ms) AS valid_from,
       last(next_ms ORDER BY runs.version) AS valid_to, count(*) AS events
FROM runs GROUP BY id, run, name, category, brand, price
"""

NET_CHANGES = f"""
WITH earlier AS ({build_layer_ctes("event_ms < 1738368000000")} {_STATE}),
     later AS ({build_layer_ctes("event_ms < 1740787200000")} {_STATE})
SELECT table_name, id,
       if(earlier.text IS NULL, 'INSERT', if(later.text IS NULL, 'DELETE', 'UPDATE')) AS operation,
       earlier.text AS old_text, later.text AS new_text
FROM earlier FULL JOIN later USING (table_name, id) WHERE earlier.fields IS DISTINCT FROM later.fields
"""

COLUMN_CHANGE_LOG = f"""{LAYER_CTES}
FROM (
    SELECT seq, unnest({FIELD_NAMES}) AS column_name, table_name, id, event_ms,
           unnest({image_values("before_image")}) AS old_value, unnest({image_values("after_image")}) AS new_value
    FROM once
    WHERE operation = 'UPDATE'
      AND {own_image_expr("before_image", " IS NOT NULL")} AND {own_image_expr("after_image", " IS NOT NULL")}
) WHERE column_name <> 'updated_at' AND old_value <> new_value
"""

KEY_LINEAGE = f"""{LAYER_CTES}{_KEY_CHANGES}, linked AS (
    SELECT *, (SELECT n.seq FROM key_changes n
               WHERE n.table_name = c.table_name AND n.old_id = c.new_id AND (n.event_ms, n.seq) > (c.event_ms, c.seq)
               ORDER BY n.event_ms, n.seq LIMIT 1) AS successor
    FROM key_changes c
), walks AS (
    SELECT seq, table_name, old_id, new_id, new_id AS final_id, 1::BIGINT AS hops, successor FROM linked
    UNION ALL
    SELECT w.seq, w.table_name, w.old_id, w.new_id, l.new_id, hops + 1, l.successor
    FROM walks w JOIN linked l ON l.seq = w.successor
)
SELECT * EXCLUDE (successor) FROM walks WHERE successor IS NULL
"""

LINKED_ACCOUNTS = """
WITH RECURSIVE held AS (
    SELECT DISTINCT image.id,
           translate(trim(image.email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
    FROM (SELECT unnest([before_image.user_row, after_image.user_row]) AS image
          FROM cdc_events WHERE table_name = 'users')
    WHERE image.id IS NOT NULL
), links AS (
    SELECT a.id, b.id AS other FROM held a JOIN held b USING (email) WHERE email <> ''
), reached AS (
    SELECT id AS user_id, id FROM held
    UNION SELECT user_id, other FROM reached JOIN links USING (id)
)
SELECT user_id, min(id) AS group_id, count(DISTINCT id) AS group_size FROM reached GROUP BY user_id
"""
