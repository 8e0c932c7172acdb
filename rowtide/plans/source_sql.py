"""DuckDB reference queries for :mod:`rowtide.plans.source`."""

from rowtide.plans.common_sql import IMAGE_FIELDS, INTEGER_TYPES, WRITE_CTES

_PRODUCT_TYPES = {
    "name": "VARCHAR",
    "category": "VARCHAR",
    "brand": "VARCHAR",
    "price": "DECIMAL(10, 2)",
    "stock_quantity": "INT",
}


def _envelope_columns(table: str, operation: str) -> str:
    return (
        f"'{table}' AS table_name, id, '{operation}' AS operation, 1741996800000 AS event_ms, "
        f"'{table}:' || id AS msg_key"
    )


def _row_text(table: str) -> str:
    value_exprs = [
        f"coalesce({name}::VARCHAR, '{'0' if name in INTEGER_TYPES else ''}')"
        for name in IMAGE_FIELDS[table][1]
    ]
    return f"concat_ws('|', {', '.join(value_exprs)})"


def _product_state(window_name: str) -> str:
    """Build SQL that selects each field's last assigned value in the window, falling back to its stored value."""
    return ", ".join(
        f"if(count(w.{name}) OVER {window_name} = 0, p.{name}, "
        f"try_cast((last_value(w.{name} IGNORE NULLS) OVER {window_name}).field_text AS {sql_type})) AS {window_name}_{name}"
        for name, sql_type in _PRODUCT_TYPES.items()
    )


PLACE_ORDERS = """
WITH carts AS (
    SELECT cart_id, first(user_id ORDER BY line_no) AS user_id, first(requested_at ORDER BY line_no) AS created_at,
           count(*) AS items_count, count(p.id) AS priced, count(quantity) AS counted,
           sum(quantity * price::DECIMAL(20, 2)) AS total
    FROM (SELECT DISTINCT * FROM cart_lines) LEFT JOIN src_products p ON p.id = product_id
    GROUP BY cart_id
)
SELECT cart_id, user_id, carts.created_at,
       CASE WHEN user_id IS NOT NULL AND u.id IS NULL THEN 'unknown_user'
            WHEN priced < items_count THEN 'unknown_product'
            WHEN counted < items_count THEN 'no_quantity'
            WHEN abs(total) >= 100000000 THEN 'total_out_of_range'
            ELSE 'placed' END AS outcome,
       if(outcome = 'placed', 'PENDING', NULL) AS status,
       if(outcome = 'placed', total, NULL)::DECIMAL(10, 2) AS total_amount, items_count
FROM carts LEFT JOIN src_users u ON u.id = user_id
"""

STOCK_AFTER_ORDERS = """
SELECT p.id AS product_id, stock_quantity AS stock_before, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       (units_sold * price)::DECIMAL(38, 2) AS sold_value, stock_quantity - units_sold AS stock_after
FROM src_products p LEFT JOIN (SELECT DISTINCT * FROM cart_lines) l ON l.product_id = p.id
GROUP BY p.id, stock_quantity, price
"""

LOAD_NEW_PRODUCTS = f"""{WRITE_CTES}
SELECT product_id AS id, write_id, name.field_text AS name, category.field_text AS category, brand.field_text AS brand,
       try_cast(price.field_text AS DECIMAL(10, 2)) AS price,
       if(stock_quantity IS NULL, 0, try_cast(stock_quantity.field_text AS INT)) AS stock_quantity,
       submitted_at AS created_at, submitted_at AS updated_at
FROM writes ANTI JOIN violations USING (write_id)
WHERE operation = 'INSERT' AND product_id NOT IN (SELECT id FROM src_products)
QUALIFY write_id = min(write_id) OVER (PARTITION BY product_id)
"""

CAPTURE_PRODUCT_UPDATES = f"""{WRITE_CTES}
SELECT write_id, product_id,
       {_product_state("before")}, coalesce(last_value(submitted_at) OVER before, p.updated_at) AS before_updated_at,
       {_product_state("after")}, submitted_at AS after_updated_at
FROM writes w ANTI JOIN violations USING (write_id) JOIN src_products p ON p.id = product_id
WHERE operation = 'UPDATE'
WINDOW before AS (PARTITION BY product_id ORDER BY write_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       after AS (PARTITION BY product_id ORDER BY write_id)
"""

SNAPSHOT_TO_INSERT_EVENTS = " UNION ALL ".join(
    f"SELECT {_envelope_columns(table, 'INSERT')}, NULL::VARCHAR AS before_text, {_row_text(table)} AS after_text "
    f"FROM src_{table}"
    for table in IMAGE_FIELDS
)

SNAPSHOT_DIFF_ORDERS = """
SELECT coalesce(a.id, b.id) AS id,
       CASE WHEN b.id IS NULL THEN 'INSERT' WHEN a.id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS operation,
       1741996800000 AS event_ms,
       b.user_id AS before_user_id, b.total_amount AS before_total_amount, b.status AS before_status,
       b.created_at AS before_created_at, b.updated_at AS before_updated_at,
       a.user_id AS after_user_id, a.total_amount AS after_total_amount, a.status AS after_status,
       a.created_at AS after_created_at, a.updated_at AS after_updated_at
FROM src_orders_backup b FULL JOIN src_orders a ON a.id = b.id
WHERE a IS DISTINCT FROM b
"""

CASCADE_ORDER_DELETES = f"""
SELECT {_envelope_columns("orders", "DELETE")}, {_row_text("orders")} AS before_text FROM src_orders WHERE status = 'CANCELLED'
UNION ALL
SELECT {_envelope_columns("order_items", "DELETE")}, {_row_text("order_items")} FROM src_order_items
WHERE order_id IN (SELECT id FROM src_orders WHERE status = 'CANCELLED')
"""
