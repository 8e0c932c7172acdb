"""Shared fragments of the DuckDB reference queries used to test the plans.

The SQL favors readability over performance and is independent of the Spark implementation.
"""

from __future__ import annotations


def parse_money(text: str) -> str:
    return f"if(regexp_full_match({text}, '-?[0-9]{{1,8}}([.][0-9]{{1,2}})?'), try_cast({text} AS DECIMAL(20, 2)), 0)"


def day(ms: str) -> str:
    return f"epoch_ms({ms})::DATE"


def image_text(image_col: str, null_value: str) -> str:
    """Return SQL that concatenates all fields of an event's row image, separated by '|'."""
    cases = []
    for table, (row_field, fields) in IMAGE_FIELDS.items():
        values = ", ".join(
            f"coalesce({image_col}.{row_field}.{name}::VARCHAR, '{null_value}')"
            for name in fields
        )
        cases.append(
            f"WHEN table_name = '{table}' AND {image_col}.{row_field} IS NOT NULL THEN concat_ws('|', {values})"
        )
    return f"CASE {' '.join(cases)} END"


def image_values(image_col: str) -> str:
    """Return SQL that lists a row image's fields as strings, with '0' or '' for null or missing values."""
    cases = []
    for table, (row_field, fields) in IMAGE_FIELDS.items():
        values = ", ".join(
            f"coalesce({image_col}.{row_field}.{n}::VARCHAR, '{'0' if n in INTEGER_TYPES else ''}')"
            for n in fields
        )
        cases.append(f"WHEN '{table}' THEN [{values}]")
    return f"CASE table_name {' '.join(cases)} END"


def own_image_expr(image_col: str, suffix: str) -> str:
    """Return SQL that applies a suffix such as ``.id`` or `` IS NOT NULL`` to the image for the event's table."""
    cases = " ".join(
        f"WHEN '{table}' THEN {image_col}.{row_field}{suffix}"
        for table, (row_field, _) in IMAGE_FIELDS.items()
    )
    return f"CASE table_name {cases} END"


IMAGE_FIELDS = {
    "users": ("user_row", ["id", "email", "full_name", "created_at", "updated_at"]),
    "products": (
        "product_row",
        [
            "id",
            "name",
            "category",
            "brand",
            "price",
            "stock_quantity",
            "created_at",
            "updated_at",
        ],
    ),
    "orders": (
        "order_row",
        ["id", "user_id", "total_amount", "status", "created_at", "updated_at"],
    ),
    "order_items": (
        "item_row",
        ["id", "order_id", "product_id", "quantity", "unit_price", "created_at"],
    ),
}
INTEGER_TYPES = {
    "id": "BIGINT",
    "user_id": "BIGINT",
    "order_id": "BIGINT",
    "product_id": "BIGINT",
    "quantity": "INT",
    "stock_quantity": "INT",
}
FIELD_NAMES = "CASE table_name {} END".format(
    " ".join(
        f"WHEN '{table}' THEN {fields}" for table, (_, fields) in IMAGE_FIELDS.items()
    )
)
REVENUE = f"coalesce(sum(quantity * {parse_money('unit_price')}), 0)::DECIMAL(38, 2)"
FIGURES = f"{REVENUE} AS revenue, count(DISTINCT order_id) AS orders, coalesce(sum(quantity), 0)::BIGINT AS units"

SILVER_TEXT = """CASE table_name
    WHEN 'users' THEN concat_ws('|', email, full_name)
    WHEN 'products' THEN concat_ws('|', name, category, brand, price)
    WHEN 'orders' THEN concat_ws('|', user_id, total_amount, status)
    ELSE concat_ws('|', order_id, product_id, quantity, unit_price) END"""
BRONZE_TEXT = f"""{SILVER_TEXT} || CASE table_name
    WHEN 'users' THEN '|' || created_at WHEN 'products' THEN '|' || stock_quantity ELSE '' END"""


def build_layer_ctes(predicate: str = "true", apply_deletes: bool = True) -> str:
    """Build the ``history``, ``once``, ``latest``, ``present``, ``placed`` and ``sales`` CTEs over matching events."""
    image = (
        "if(operation = 'DELETE', before_image, after_image)"
        if apply_deletes
        else "after_image"
    )
    return f"""
WITH RECURSIVE history AS (
    SELECT table_name, seq, operation, event_ms, before_image, after_image,
           coalesce({own_image_expr("image", ".id")}, 0) AS id,
           coalesce(image.user_row.email, '') AS email,
           coalesce(image.user_row.full_name, '') AS full_name,
           coalesce(image.user_row.created_at, '') AS created_at,
           coalesce(image.product_row.name, '') AS name,
           coalesce(image.product_row.category, '') AS category,
           coalesce(image.product_row.brand, '') AS brand,
           coalesce(image.product_row.price, '') AS price,
           coalesce(image.product_row.stock_quantity, 0) AS stock_quantity,
           coalesce(image.order_row.user_id, 0) AS user_id,
           coalesce(image.order_row.total_amount, '') AS total_amount,
           coalesce(image.order_row.status, '') AS status,
           coalesce(image.item_row.order_id, 0) AS order_id,
           coalesce(image.item_row.product_id, 0) AS product_id,
           coalesce(image.item_row.quantity, 0) AS quantity,
           coalesce(image.item_row.unit_price, '') AS unit_price
    FROM (SELECT *, {image} AS image FROM cdc_events)
    WHERE table_name IN ('users', 'products', 'orders', 'order_items') AND {predicate}
), once AS (
    SELECT DISTINCT ON (seq) * FROM history
), latest AS (
    SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY event_ms DESC, seq DESC) = 1
), present AS (
    SELECT * FROM latest WHERE {"operation <> 'DELETE'" if apply_deletes else "true"}
), placed AS (
    SELECT * FROM history WHERE table_name = 'orders' AND operation = 'INSERT'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_ms, seq) = 1
), sales AS (
    SELECT i.id AS order_item_id, i.order_id, coalesce(o.user_id, 0) AS user_id,
           coalesce(u.full_name, '') AS user_full_name, i.product_id, coalesce(p.name, '') AS product_name,
           coalesce(p.category, '') AS product_category, coalesce(p.brand, '') AS product_brand,
           i.quantity, i.unit_price, coalesce(o.total_amount, '') AS order_total_amount,
           coalesce(o.status, '') AS order_status, i.event_ms AS "timestamp"
    FROM (FROM present WHERE table_name = 'order_items') i
    LEFT JOIN (FROM present WHERE table_name = 'orders') o ON o.id = i.order_id
    LEFT JOIN (FROM present WHERE table_name = 'users') u ON u.id = coalesce(o.user_id, 0)
    LEFT JOIN (FROM present WHERE table_name = 'products') p ON p.id = i.product_id
)"""


LAYER_CTES = build_layer_ctes()


def runs(table: str, state: str) -> str:
    """Return SQL extending ``LAYER_CTES`` with ``runs``, which numbers runs of consecutive same-state versions."""
    return f""", flagged AS (
    SELECT *, {state} AS state, lead(event_ms) OVER versions AS next_ms, lead({state}) OVER versions AS next_state,
           row_number() OVER versions AS version, {state} IS DISTINCT FROM lag({state}) OVER versions AS starts
    FROM once WHERE table_name = '{table}'
    WINDOW versions AS (PARTITION BY id ORDER BY event_ms, seq)
), runs AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY version) AS run
    FROM flagged WHERE state IS NOT NULL
)"""


# Extends ``LAYER_CTES`` with ``arrivals``: item events as-of joined to the dimension state at a lower seq.
ARRIVAL_CTES = """, known AS (
    SELECT table_name, id, seq,
           max({'ms': event_ms, 'seq': seq, 'row': if(operation <> 'DELETE', {
               'user_id': user_id, 'status': status, 'full_name': full_name,
               'name': name, 'category': category, 'brand': brand}, NULL)})
               OVER (PARTITION BY table_name, id ORDER BY seq) AS best
    FROM once
), arrivals AS (
    SELECT i.seq, i.id AS order_item_id, i.order_id, coalesce(o.best.row.user_id, 0) AS user_id,
           coalesce(u.best.row.full_name, '') AS user_full_name, i.product_id,
           coalesce(p.best.row.name, '') AS product_name, coalesce(p.best.row.category, '') AS product_category,
           coalesce(p.best.row.brand, '') AS product_brand, i.quantity, i.unit_price,
           coalesce(o.best.row.status, '') AS order_status, i.event_ms AS "timestamp"
    FROM (FROM once WHERE table_name = 'order_items' AND operation <> 'DELETE') i
    ASOF LEFT JOIN (FROM known WHERE table_name = 'orders') o ON o.id = i.order_id AND o.seq < i.seq
    ASOF LEFT JOIN (FROM known WHERE table_name = 'users') u ON u.id = coalesce(o.best.row.user_id, 0) AND u.seq < i.seq
    ASOF LEFT JOIN (FROM known WHERE table_name = 'products') p ON p.id = i.product_id AND p.seq < i.seq
)"""

DEDUPLICATED_WAL_MESSAGES = "(FROM wal_messages QUALIFY row_number() OVER (PARTITION BY lsn ORDER BY received_ms) = 1)"

# CTEs for deduplicated ``writes`` (with the last assignment per field) and their ``violations``.
WRITE_CTES = """
WITH writes AS (
    SELECT DISTINCT write_id, product_id, operation, submitted_at,
           [a FOR a IN assignments IF a.field_name = 'name'][-1] AS name,
           [a FOR a IN assignments IF a.field_name = 'category'][-1] AS category,
           [a FOR a IN assignments IF a.field_name = 'brand'][-1] AS brand,
           [a FOR a IN assignments IF a.field_name = 'price'][-1] AS price,
           [a FOR a IN assignments IF a.field_name = 'stock_quantity'][-1] AS stock_quantity
    FROM product_writes
), violations AS (
    FROM (
        SELECT write_id, unnest(['id', 'name', 'category', 'brand', 'price', 'stock_quantity']) AS column_name, unnest([
            CASE WHEN product_id IS NULL THEN 'not_null' END,
            CASE WHEN name.field_text IS NULL AND (name IS NOT NULL OR operation = 'INSERT') THEN 'not_null'
                 WHEN length(name.field_text) > 255 THEN 'too_long' END,
            CASE WHEN length(category.field_text) > 100 THEN 'too_long' END,
            CASE WHEN length(brand.field_text) > 100 THEN 'too_long' END,
            CASE WHEN price.field_text IS NULL THEN if(price IS NOT NULL OR operation = 'INSERT', 'not_null', NULL)
                 WHEN NOT regexp_full_match(price.field_text, '[+-]?[0-9]+([.][0-9]+)?') THEN 'not_a_number'
                 WHEN coalesce(abs(try_cast(price.field_text AS DECIMAL(38, 2))) >= 100000000, true)
                 THEN 'out_of_range' END,
            CASE WHEN stock_quantity.field_text IS NULL THEN NULL
                 WHEN NOT regexp_full_match(stock_quantity.field_text, '[+-]?[0-9]+') THEN 'not_a_number'
                 WHEN try_cast(stock_quantity.field_text AS INT) IS NULL THEN 'out_of_range' END
        ]) AS rule
        FROM writes
    ) WHERE rule IS NOT NULL
)"""
