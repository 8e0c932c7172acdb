"""DuckDB reference queries for the plans in :mod:`rowtide.plans.topic` that do not require decoding."""

from rowtide.plans.common_sql import day, image_text

COMPACT_TOPIC = """
SELECT partition_no, offset_no, stored_ms, lower(hex(msg_key)) AS key_hex, lower(hex(msg_value)) AS value_hex,
       if(msg_key IS NULL, 0, count(*) OVER same_key - 1) AS superseded
FROM (SELECT DISTINCT * FROM topic_records)
WINDOW same_key AS (PARTITION BY partition_no, msg_key)
QUALIFY msg_key IS NULL OR offset_no = max(offset_no) OVER same_key
"""

JSON_EVENT_ARCHIVE = f"""
SELECT DISTINCT seq, table_name, operation, event_ms, {day("event_ms")} AS event_day,
       {image_text("before_image", "<null>")} AS before_text, {image_text("after_image", "<null>")} AS after_text
FROM cdc_events
"""
