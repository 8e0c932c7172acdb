"""DuckDB reference queries for :mod:`rowtide.plans.operations`."""

from rowtide.plans.common_sql import LAYER_CTES, day, parse_money, runs


def _build_closing_cte(table: str) -> str:
    """Build SQL that extends ``LAYER_CTES`` with ``closing``, the table's end-of-day snapshot per ``report_day``."""
    return f""", dated AS (
    SELECT *, {day("event_ms")} AS event_day FROM once WHERE table_name = '{table}'
), days AS (
    SELECT unnest(generate_series(min(event_day), max(event_day), INTERVAL 1 DAY))::DATE AS report_day FROM dated
), closing AS (
    FROM days JOIN dated ON event_day <= report_day
    QUALIFY row_number() OVER (PARTITION BY report_day, id ORDER BY event_ms DESC, seq DESC) = 1
        AND operation <> 'DELETE'
)"""


BUYER_COHORTS = f"""{LAYER_CTES}, weeks AS (
    SELECT user_id, date_trunc('week', {day("event_ms")})::DATE AS week FROM placed WHERE user_id <> 0
), members AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(DISTINCT user_id) AS active_buyers,
       count(*) AS orders, cohort_size, count(DISTINCT user_id) / cohort_size AS retention
FROM weeks JOIN members USING (user_id) GROUP BY cohort_week, week, cohort_size
"""

ORDER_STATUS_TRANSITIONS = f"""{LAYER_CTES}{runs("orders", "if(operation = 'DELETE', 'DELETED', status)")}, steps AS (
    SELECT id, state AS from_status, last(next_state ORDER BY version) AS to_status,
           last(next_ms ORDER BY version) - min(event_ms) AS took
    FROM runs GROUP BY id, run, state
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS orders, min(took) AS min_ms,
       list(took ORDER BY took)[(count(*) + 1) // 2] AS median_ms, max(took) AS max_ms
FROM steps WHERE to_status IS NOT NULL GROUP BY from_status, to_status
"""

DAILY_ORDER_BACKLOG = f"""{LAYER_CTES}{_build_closing_cte("orders")}
SELECT report_day, status, count(*) AS orders, sum({parse_money("total_amount")})::DECIMAL(38, 2) AS amount
FROM closing GROUP BY ALL
"""

STOCKOUT_PERIODS = f"""{LAYER_CTES}{runs("products", "if(operation <> 'DELETE' AND stock_quantity <= 0, true, NULL)")}
SELECT id AS product_id, first(seq ORDER BY version) AS start_seq, min(event_ms) AS start_ms,
       last(next_ms ORDER BY version) AS end_ms, min(stock_quantity) AS lowest_stock, count(*) AS events
FROM runs GROUP BY id, run
"""

DAILY_INVENTORY_VALUE = f"""{LAYER_CTES}{_build_closing_cte("products")}
SELECT report_day, category, count(*) AS products, count(*) FILTER (stock_quantity <= 0) AS sold_out,
       coalesce(sum(stock_quantity) FILTER (stock_quantity > 0), 0)::BIGINT AS units,
       coalesce(sum(stock_quantity * {parse_money("price")}) FILTER (stock_quantity > 0), 0)::DECIMAL(38, 2) AS stock_value
FROM closing GROUP BY ALL
"""
