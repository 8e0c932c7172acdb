"""DuckDB reference queries for :mod:`rowtide.plans.sales`."""

from rowtide.plans.common_sql import (
    ARRIVAL_CTES,
    FIGURES,
    LAYER_CTES,
    REVENUE,
    day,
    build_layer_ctes,
)

_SALES_DAY_EXPR = day('"timestamp"')
_DAILY_SALES = f"SELECT {_SALES_DAY_EXPR} AS sales_day, count(*) AS lines, {REVENUE} AS revenue FROM sales GROUP BY ALL"
_COLUMN_DEFAULTS = {
    "user_id": "0",
    "user_full_name": "''",
    "order_status": "''",
    "product_name": "''",
    "product_category": "''",
    "product_brand": "''",
}

GOLD_SALES = f"{LAYER_CTES} FROM sales"

GOLD_SALES_IGNORING_DELETES = f"{build_layer_ctes(apply_deletes=False)} FROM sales"

SALES_AT_SALE_TIME = f"""{LAYER_CTES}, sold AS (
    SELECT id, min(event_ms) AS sold_ms FROM history WHERE table_name = 'order_items' GROUP BY id
), versions AS (
    FROM once WHERE table_name = 'products' QUALIFY seq = max(seq) OVER (PARTITION BY id, event_ms)
)
SELECT order_item_id, s.product_id, s.quantity, s.unit_price, sold_ms,
       coalesce(v.operation <> 'DELETE', false) AS matched,
       if(matched, name, '') AS product_name, if(matched, category, '') AS product_category,
       if(matched, brand, '') AS product_brand, if(matched, price, '') AS list_price
FROM sales s JOIN sold ON sold.id = order_item_id
ASOF LEFT JOIN versions v ON v.id = s.product_id AND v.event_ms <= sold_ms
"""

SALES_TOTALS = f"{LAYER_CTES} SELECT {FIGURES} FROM sales"

SALES_BY_CATEGORY = f"{LAYER_CTES} SELECT product_category, {FIGURES} FROM sales GROUP BY product_category"

SALES_BY_BRAND = (
    f"{LAYER_CTES} SELECT product_brand, {FIGURES} FROM sales GROUP BY product_brand"
)

ORDER_TOTALS = f"""{LAYER_CTES}
SELECT order_id, {REVENUE} AS lines_total, count(*) AS items_count FROM sales GROUP BY order_id
"""

SALES_CUBE = f"""{LAYER_CTES}, cube_rows AS (
    SELECT concat_ws(',', if(grouping(product_category) = 0, 'category', NULL),
                     if(grouping(product_brand) = 0, 'brand', NULL),
                     if(grouping(order_status) = 0, 'status', NULL)) AS words,
           product_category, product_brand, order_status, {FIGURES},
           count(DISTINCT user_id) FILTER (user_id <> 0) AS buyers
    FROM sales GROUP BY CUBE (product_category, product_brand, order_status) HAVING count(*) > 0
)
SELECT if(words = '', 'total', words) AS level, coalesce(product_category, '') AS product_category,
       coalesce(product_brand, '') AS product_brand, coalesce(order_status, '') AS order_status,
       revenue, orders, buyers, units
FROM cube_rows
"""

DAILY_SALES_TREND = f"""{LAYER_CTES}, daily AS (
    SELECT product_category, {_SALES_DAY_EXPR} AS sales_day, {FIGURES} FROM sales GROUP BY ALL
)
SELECT d.*, sum(e.revenue) FILTER (e.sales_day >= d.sales_day - 6) AS revenue_7d, sum(e.revenue) AS revenue_to_date
FROM daily d JOIN daily e ON e.product_category = d.product_category AND e.sales_day <= d.sales_day
GROUP BY ALL
"""

TOP_PRODUCTS_PER_CATEGORY = f"""{LAYER_CTES}
SELECT product_category,
       row_number() OVER (PARTITION BY product_category ORDER BY revenue DESC, product_id)::INT AS place,
       product_id, product_name, revenue, units, sum(revenue) OVER (PARTITION BY product_category) AS category_revenue
FROM (SELECT product_category, product_id, product_name, {FIGURES} FROM sales GROUP BY ALL)
QUALIFY place <= 10
"""

CUSTOMER_VALUE = f"""{LAYER_CTES}
SELECT user_id, user_full_name, orders, units, revenue, first_ms, last_ms,
       rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM (SELECT user_id, user_full_name, {FIGURES}, min("timestamp") AS first_ms, max("timestamp") AS last_ms
      FROM sales WHERE user_id <> 0 GROUP BY ALL)
"""

SALES_RESTATEMENT = f"""
WITH reported AS ({build_layer_ctes("stored_ms < 1740787200000")} {_DAILY_SALES}), today AS ({LAYER_CTES} {_DAILY_SALES})
SELECT sales_day, coalesce(reported.lines, 0) AS reported_lines, coalesce(reported.revenue, 0) AS reported_revenue,
       coalesce(today.lines, 0) AS present_lines, coalesce(today.revenue, 0) AS present_revenue
FROM reported FULL JOIN today USING (sales_day) WHERE sales_day < DATE '2025-03-01'
"""

ENRICHMENT_DRIFT = f"""{LAYER_CTES}{ARRIVAL_CTES}, compared AS (
    SELECT a AS arrival, s AS today
    FROM present p JOIN arrivals a USING (seq) JOIN sales s ON s.order_item_id = p.id
)""" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(*) FILTER (arrival.{name} = today.{name}) AS same,
       count(*) FILTER (arrival.{name} = {default} AND today.{name} <> {default}) AS arrived_later,
       count(*) FILTER (arrival.{name} <> {default} AND today.{name} = {default}) AS gone,
       count(*) FILTER (arrival.{name} NOT IN ({default}, today.{name}) AND today.{name} <> {default}) AS changed
FROM compared""" for name, default in _COLUMN_DEFAULTS.items()
)

# Distinct counts: the exact baseline for the sketch estimates.
EXACT_DISTINCT_ORDERS = f"""{LAYER_CTES}
SELECT product_category, period, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) FILTER (user_id <> 0) AS buyers
FROM (SELECT *, unnest([strftime({_SALES_DAY_EXPR}, '%Y-%m'), 'all']) AS period FROM sales)
GROUP BY ALL
"""
