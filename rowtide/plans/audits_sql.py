"""DuckDB reference queries for :mod:`rowtide.plans.audits`."""

from rowtide.plans.common_sql import (
    LAYER_CTES,
    REVENUE,
    WRITE_CTES,
    image_values,
    build_layer_ctes,
    parse_money,
    own_image_expr,
)
from rowtide.plans.source_sql import SNAPSHOT_TO_INSERT_EVENTS

RECONCILE_SOURCE_WITH_SILVER = f"""{build_layer_ctes("event_ms < 1741996800000")}, warehouse AS (
    SELECT table_name, id, CASE table_name
        WHEN 'users' THEN [email, full_name]
        WHEN 'products' THEN [name, category, brand, price]
        WHEN 'orders' THEN [user_id::VARCHAR, total_amount, status]
        ELSE [order_id::VARCHAR, product_id::VARCHAR, quantity::VARCHAR, unit_price] END AS fields
    FROM present
), source AS (
    SELECT 'users' AS table_name, id, [email, coalesce(full_name, '')] AS fields FROM src_users
    UNION ALL SELECT 'products', id, [name, coalesce(category, ''), coalesce(brand, ''), price::VARCHAR]
    FROM src_products
    UNION ALL SELECT 'orders', id, [coalesce(user_id, 0)::VARCHAR, total_amount::VARCHAR, coalesce(status, '')]
    FROM src_orders
    UNION ALL SELECT 'order_items', id,
        [coalesce(order_id, 0)::VARCHAR, coalesce(product_id, 0)::VARCHAR, quantity::VARCHAR, unit_price::VARCHAR]
    FROM src_order_items
)
SELECT table_name, id,
       CASE WHEN w.fields IS NULL THEN 'missing' WHEN s.fields IS NULL THEN 'extra' ELSE 'different' END AS finding,
       list_aggregate(s.fields, 'string_agg', '|') AS source_text,
       list_aggregate(w.fields, 'string_agg', '|') AS warehouse_text
FROM source s FULL JOIN warehouse w USING (table_name, id) WHERE s.fields IS DISTINCT FROM w.fields
"""

REPAIR_WAREHOUSE_DRIFT = f"""
SELECT table_name || ':' || id AS msg_key,
       CASE finding WHEN 'missing' THEN 'INSERT' WHEN 'extra' THEN 'DELETE' ELSE 'UPDATE' END AS operation,
       1741996800000 AS event_ms,
       id || '|' || warehouse_text || CASE table_name WHEN 'products' THEN '|0||' WHEN 'order_items' THEN '|'
                                      ELSE '||' END AS before_text,
       after_text
FROM ({RECONCILE_SOURCE_WITH_SILVER}) LEFT JOIN ({SNAPSHOT_TO_INSERT_EVENTS}) USING (table_name, id)
"""

AUDIT_WAREHOUSE_VALUES = f"""
WITH present AS (
    SELECT table_name, operation, {own_image_expr("image", ".id")} AS id, {own_image_expr("image", "::JSON")} AS fields
    FROM (SELECT *, if(operation = 'DELETE', before_image, after_image) AS image FROM cdc_events)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY event_ms DESC, seq DESC) = 1
        AND operation <> 'DELETE'
), rules (table_name, column_name, required, longest, is_money) AS (
    VALUES ('users', 'email', true, 255, false), ('users', 'full_name', false, 255, false),
           ('products', 'name', true, 255, false), ('products', 'category', false, 100, false),
           ('products', 'brand', false, 100, false), ('products', 'price', true, NULL, true),
           ('orders', 'total_amount', true, NULL, true), ('orders', 'status', false, 50, false),
           ('order_items', 'quantity', true, NULL, false), ('order_items', 'unit_price', true, NULL, true)
)
SELECT table_name, id, column_name, CASE
           WHEN value IS NULL THEN if(required, 'not_null', NULL)
           WHEN length(value) > longest THEN 'too_long'
           WHEN is_money AND NOT regexp_full_match(value, '[+-]?[0-9]+([.][0-9]+)?') THEN 'not_a_number'
           WHEN is_money AND try_cast(value AS DECIMAL(10, 2)) IS NULL THEN 'out_of_range'
       END AS rule, value
FROM (SELECT *, fields ->> column_name AS value FROM present JOIN rules USING (table_name)) WHERE rule IS NOT NULL
"""

AUDIT_COLUMN_RULES = f"{WRITE_CTES} FROM violations"

AUDIT_UNIQUE_KEYS = f"""{LAYER_CTES}
SELECT rule, key_value, count(*) AS occurrences FROM (
    SELECT 'users.email' AS rule, email AS key_value FROM present WHERE table_name = 'users'
    UNION ALL SELECT 'products.id', id::VARCHAR FROM src_products
    UNION ALL SELECT 'products.id', product_id::VARCHAR FROM (SELECT DISTINCT * FROM product_writes)
    WHERE operation = 'INSERT' AND product_id IS NOT NULL
) GROUP BY ALL HAVING count(*) > 1
"""

AUDIT_FOREIGN_KEYS = f"""{LAYER_CTES}, pointers AS (
    SELECT 'orders.user_id' AS foreign_key, id AS child_id, user_id AS parent_id, 'users' AS parent
    FROM present WHERE table_name = 'orders'
    UNION ALL SELECT 'order_items.order_id', id, order_id, 'orders' FROM present WHERE table_name = 'order_items'
    UNION ALL SELECT 'order_items.product_id', id, product_id, 'products' FROM present WHERE table_name = 'order_items'
)
SELECT foreign_key, child_id, parent_id, if(operation IS NULL, 'never_seen', 'deleted') AS reason
FROM pointers LEFT JOIN latest ON table_name = parent AND id = parent_id
WHERE parent_id <> 0 AND coalesce(operation, 'DELETE') = 'DELETE'
"""

AUDIT_IMAGE_CHAIN = f"""{LAYER_CTES}, chained AS (
    SELECT *, lag(operation) OVER versions AS last_operation,
           lag({image_values("after_image")}) OVER versions AS last_values
    FROM once WINDOW versions AS (PARTITION BY table_name, id ORDER BY event_ms, seq)
)
SELECT table_name, id, CASE
           WHEN last_operation IS NULL AND operation <> 'INSERT' THEN 'no_insert'
           WHEN operation = 'INSERT' AND last_operation <> 'DELETE' THEN 'insert_on_live'
           WHEN operation <> 'INSERT' AND last_operation = 'DELETE' THEN 'change_after_delete'
           WHEN operation <> 'INSERT' AND last_operation <> 'DELETE' AND {own_image_expr("before_image", " IS NOT NULL")}
                AND {image_values("before_image")} <> last_values THEN 'stale_before'
       END AS finding, count(*) AS events, min(seq) AS first_seq, max(seq) AS last_seq
FROM chained WHERE finding IS NOT NULL GROUP BY ALL
"""

AUDIT_ORDER_TOTALS = f"""{LAYER_CTES}, summed AS (
    SELECT order_id AS id, {REVENUE} AS amount, count(*) AS lines FROM sales GROUP BY order_id
)
SELECT id AS order_id, if(lines IS NULL, 'no_lines', 'mismatch') AS finding,
       {parse_money("total_amount")}::DECIMAL(38, 2) AS stated_total, coalesce(amount, 0) AS lines_total,
       coalesce(lines, 0) AS items_count, stated_total - lines_total AS difference
FROM present LEFT JOIN summed USING (id) WHERE table_name = 'orders' AND (lines IS NULL OR difference <> 0)
"""

AUDIT_STOCK_MOVEMENTS = f"""{LAYER_CTES}, sold AS (
    SELECT product_id, sum(quantity) AS units FROM (
        FROM history WHERE table_name = 'order_items' AND operation = 'INSERT'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_ms, seq) = 1
    ) GROUP BY product_id
), removed AS (
    SELECT id AS product_id, sum(greatest(old_row[6]::BIGINT - new_row[6]::BIGINT, 0)) AS units FROM (
        SELECT DISTINCT id, {image_values("before_image")} AS old_row, {image_values("after_image")} AS new_row
        FROM history WHERE table_name = 'products' AND operation = 'UPDATE'
          AND before_image.product_row IS NOT NULL AND after_image.product_row IS NOT NULL
    ) GROUP BY id
)
SELECT product_id, coalesce(sold.units, 0)::BIGINT AS units_sold, coalesce(removed.units, 0)::BIGINT AS units_removed,
       units_sold - units_removed AS difference
FROM sold FULL JOIN removed USING (product_id) WHERE product_id <> 0 AND difference <> 0
"""
