"""DuckDB reference queries for :mod:`rowtide.plans.monitoring`."""

from rowtide.plans.common_sql import (
    DEDUPLICATED_WAL_MESSAGES,
    IMAGE_FIELDS,
    LAYER_CTES,
    day,
)

_OWN_FIELDS = ", ".join(
    f"if(table_name = '{table}', {image_col}.{struct_name}.{field_name}, NULL)"
    for table, (struct_name, field_names) in IMAGE_FIELDS.items()
    for image_col in ("before_image", "after_image")
    for field_name in field_names
)

LOG_LAG_MONITOR = f"""
SELECT tick_ms, count(*) AS waiting_messages, sum(size_bytes)::BIGINT AS waiting_bytes,
       tick_ms - min(written_ms) AS oldest_age_ms
FROM (SELECT *, unnest(range((written_ms // 15000 - 1) * 15000, received_ms, 15000)) AS tick_ms FROM {DEDUPLICATED_WAL_MESSAGES})
WHERE written_ms <= tick_ms GROUP BY tick_ms
"""

CONSUMER_LAG = """
WITH readers AS (
    SELECT DISTINCT group_name, unnest((
        SELECT list(partition_no)
        FROM (SELECT partition_no FROM topic_records UNION SELECT partition_no FROM consumer_commits)
    )) AS partition_no
    FROM consumer_commits
), saved AS (
    SELECT group_name, partition_no, arg_max(next_offset, commit_id) AS next_offset FROM consumer_commits GROUP BY ALL
), marked AS (
    SELECT *, offset_no >= coalesce(next_offset, offset_no) AS unread
    FROM readers LEFT JOIN saved USING (group_name, partition_no)
    LEFT JOIN (SELECT DISTINCT * FROM topic_records) USING (partition_no)
)
SELECT group_name, partition_no, next_offset, count(*) FILTER (unread) AS lag_records,
       coalesce(sum(octet_length(msg_value)) FILTER (unread), 0)::BIGINT AS lag_bytes,
       coalesce(max(stored_ms) - min(stored_ms) FILTER (unread), 0) AS lag_ms
FROM marked GROUP BY ALL
"""

FIND_REPLAYED_EVENTS = f"""{LAYER_CTES}
SELECT seq, table_name, operation, id, first_value(seq) OVER same AS original_seq,
       event_ms - first_value(event_ms) OVER same AS shift_ms
FROM once WINDOW same AS (PARTITION BY table_name, operation, {_OWN_FIELDS} ORDER BY seq)
QUALIFY seq > original_seq
"""

DELIVERY_QUALITY_REPORT = f"""
WITH marked AS (
    SELECT *, if(msg_key IS NULL, 0, max(event_ms) OVER (PARTITION BY msg_key ORDER BY seq) - event_ms) AS behind
    FROM cdc_events
)
SELECT table_name, {day("stored_ms")} AS stored_day, count(*) AS deliveries, count(DISTINCT seq) AS events,
       count(DISTINCT seq) FILTER (behind > 0) AS overtaken_events, max(behind) AS max_behind_ms
FROM marked GROUP BY ALL
"""

UNROUTED_EVENTS_REPORT = """
SELECT table_name, operation, count(*) AS deliveries, count(DISTINCT seq) AS events,
       min(event_ms) AS first_ms, max(event_ms) AS last_ms
FROM cdc_events WHERE table_name NOT IN ('users', 'products', 'orders', 'order_items') GROUP BY ALL
"""

# Sorted latencies: the exact baseline for the approximate freshness percentiles.
DAILY_DELAYS = f"""
SELECT 'capture' AS stage, {day("written_ms")} AS report_day, list_sort(list(received_ms - written_ms)) AS delays
FROM {DEDUPLICATED_WAL_MESSAGES} GROUP BY ALL
UNION ALL
SELECT 'delivery', {day("event_ms")}, list_sort(list(stored_ms - event_ms))
FROM (SELECT DISTINCT seq, event_ms, stored_ms FROM cdc_events) GROUP BY ALL
"""

# Row counts per key: the exact baseline for approximate hot key detection.
ROWS_PER_KEY = "SELECT msg_key, count(*) AS key_rows FROM cdc_events WHERE msg_key IS NOT NULL GROUP BY msg_key"
