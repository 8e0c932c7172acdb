"""DuckDB reference queries for the deterministic results of :mod:`rowtide.plans.insights`."""

from rowtide.plans.common_sql import LAYER_CTES, day

_PAIRS = """, members AS (
    SELECT DISTINCT order_id, product_id FROM sales WHERE order_id <> 0 AND product_id <> 0
), pairs AS MATERIALIZED (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared,
           sum(count(*)) OVER (PARTITION BY a.product_id) AS strength
    FROM members a JOIN members b USING (order_id) WHERE a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
)"""

PRODUCTS_BOUGHT_TOGETHER = f"""{LAYER_CTES}{_PAIRS}, counts AS (
    SELECT product_id, count(*) AS baskets FROM members GROUP BY product_id
)
SELECT product_a, product_b, shared AS orders_both, a.baskets AS orders_a, b.baskets AS orders_b,
       shared * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
WHERE product_a < product_b AND shared >= 2
"""

PRODUCT_CENTRALITY = f"""{LAYER_CTES}{_PAIRS}, nodes AS MATERIALIZED (
    SELECT product_a AS product_id, count(*) AS neighbours, count(*) OVER () AS n FROM pairs GROUP BY product_a
), scores AS (
    SELECT 0 AS step, product_id, 1 / n AS score, n FROM nodes
    UNION ALL
    SELECT step + 1, product_b, 0.15 / n + 0.85 * sum(score * shared / strength), n
    FROM scores JOIN pairs ON product_a = product_id WHERE step < 20 GROUP BY step, product_b, n
)
SELECT product_id, neighbours, score FROM nodes JOIN scores USING (product_id) WHERE step = 20
"""

FORECAST_CATEGORY_DEMAND = f"""{LAYER_CTES}, sold AS (
    SELECT product_category, {day('"timestamp"')} - DATE '1900-01-01' AS d, quantity FROM sales
), grid AS (
    SELECT product_category, unnest(generate_series((SELECT min(d) FROM sold), (SELECT max(d) FROM sold))) AS d
    FROM (SELECT DISTINCT product_category FROM sold)
), daily AS (
    SELECT product_category, d, coalesce(sum(quantity), 0) AS units
    FROM grid LEFT JOIN sold USING (product_category, d) GROUP BY ALL
), centred AS (
    SELECT *, avg(d) OVER same_weekday AS mean_d, avg(units) OVER same_weekday AS mean_units
    FROM daily WINDOW same_weekday AS (PARTITION BY product_category, d % 7)
), last_week AS (
    SELECT *, regr_slope(units - mean_units, d - mean_d) OVER category AS slope
    FROM centred WINDOW category AS (PARTITION BY product_category)
    QUALIFY count(*) OVER category >= 14 AND d > max(d) OVER category - 7
), fitted AS (
    SELECT product_category, d + ahead AS d, mean_units + slope * (d + ahead - mean_d) AS units
    FROM (SELECT *, unnest([7, 14]) AS ahead FROM last_week)
)
SELECT product_category, DATE '1900-01-01' + d::INT AS forecast_day, if(units < 0.000001, 0, units) AS forecast_units
FROM fitted
"""
