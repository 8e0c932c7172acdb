"""DuckDB reference queries for :mod:`rowtide.plans.ingest`."""

from rowtide.plans.common_sql import (
    FIELD_NAMES,
    FIGURES,
    DEDUPLICATED_WAL_MESSAGES,
    INTEGER_TYPES,
)


def _map_to_image_fields(values_col: str) -> str:
    """Build a SQL expression that maps a list of WAL values to the table's row image fields, as strings."""
    value_expr = f"{values_col}[len(column_names) + 1 - list_position(list_reverse(column_names), field)]"
    integer_cases = " ".join(
        f"WHEN '{name}' THEN coalesce(if(regexp_full_match({value_expr}, '[+-]?[0-9]+'), "
        f"try_cast({value_expr} AS {sql_type}), NULL), 0)::VARCHAR"
        for name, sql_type in INTEGER_TYPES.items()
    )
    return f"if({values_col} IS NULL, NULL, [CASE field {integer_cases} ELSE coalesce({value_expr}, '') END FOR field IN fields])"


def _build_event_ctes(messages_sql: str) -> str:
    return f"""
WITH described AS (
    SELECT m.*, table_name, column_names, {FIELD_NAMES} AS fields
    FROM {messages_sql} m ASOF JOIN wal_relations r ON m.relation_id = r.relation_id AND m.lsn > r.lsn
    WHERE kind IN ('INSERT', 'UPDATE', 'DELETE')
), events AS (
    SELECT lsn, table_name, kind AS operation, received_ms AS event_ms,
           if(kind = 'INSERT', NULL, {_map_to_image_fields("old_values")}) AS old_row,
           if(kind = 'DELETE', NULL, {_map_to_image_fields("new_values")}) AS new_row,
           if(kind = 'DELETE', old_row, new_row) AS subject
    FROM described
)"""


LOG_TO_CHANGE_EVENTS = f"""{_build_event_ctes(DEDUPLICATED_WAL_MESSAGES)}
SELECT lsn, table_name, operation, event_ms, coalesce(table_name || ':' || subject[1], 'unknown:0') AS msg_key,
       list_aggregate(old_row, 'string_agg', '|') AS before_text,
       list_aggregate(new_row, 'string_agg', '|') AS after_text
FROM events
"""

LOG_TO_DASHBOARD = f"""{_build_event_ctes("wal_messages")}, present AS (
    SELECT table_name, coalesce(subject[1], '0') AS id, subject, operation FROM events
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY event_ms DESC, lsn DESC) = 1
        AND operation <> 'DELETE'
), lines AS (
    SELECT coalesce(i.subject[2], '0') AS order_id, coalesce(i.subject[4]::INT, 0) AS quantity,
           coalesce(i.subject[5], '') AS unit_price,
           coalesce(p.subject[3], '') AS category, coalesce(p.subject[4], '') AS brand
    FROM (FROM present WHERE table_name = 'order_items') i
    LEFT JOIN (FROM present WHERE table_name = 'products') p ON p.id = coalesce(i.subject[3], '0')
)
SELECT 'total' AS level, '' AS member, {FIGURES} FROM lines
UNION ALL SELECT 'category', category, {FIGURES} FROM lines GROUP BY category
UNION ALL SELECT 'brand', brand, {FIGURES} FROM lines GROUP BY brand
"""

ASSEMBLE_TRANSACTIONS = f"""
WITH begun AS (
    SELECT *, max(lsn) FILTER (kind = 'BEGIN') OVER (ORDER BY lsn) AS begin_lsn FROM {DEDUPLICATED_WAL_MESSAGES}
), closed AS (
    SELECT *, min(lsn) FILTER (kind = 'COMMIT') OVER (PARTITION BY begin_lsn) AS commit_lsn
    FROM begun WHERE begin_lsn IS NOT NULL
)
SELECT begin_lsn, max(xid) FILTER (kind = 'BEGIN') AS xid, commit_lsn,
       count(*) FILTER (kind = 'INSERT') AS inserts, count(*) FILTER (kind = 'UPDATE') AS updates,
       count(*) FILTER (kind = 'DELETE') AS deletes,
       count(DISTINCT relation_id) FILTER (kind IN ('INSERT', 'UPDATE', 'DELETE')) AS relations,
       sum(size_bytes)::BIGINT AS total_bytes, max(received_ms) - min(received_ms) AS read_span_ms
FROM closed WHERE commit_lsn IS NULL OR lsn <= commit_lsn
GROUP BY begin_lsn, commit_lsn
"""

SCHEMA_DRIFT_REPORT = f"""
WITH changed AS (
    FROM (SELECT DISTINCT * FROM wal_relations)
    WINDOW described AS (PARTITION BY relation_id ORDER BY lsn)
    QUALIFY table_name IS DISTINCT FROM lag(table_name) OVER described
         OR column_names IS DISTINCT FROM lag(column_names) OVER described
), layouts AS (
    SELECT *, lead(lsn) OVER (PARTITION BY relation_id ORDER BY lsn) AS to_lsn, coalesce({FIELD_NAMES}, []) AS expected
    FROM changed
)
SELECT relation_id, lsn AS from_lsn, to_lsn, table_name,
       coalesce(array_to_string(list_sort([c FOR c IN list_distinct(column_names) IF c NOT IN expected]), ','), '')
           AS ignored_columns,
       coalesce(array_to_string(list_sort([c FOR c IN expected IF c NOT IN list_distinct(column_names)]), ','), '')
           AS missing_columns,
       (SELECT count(DISTINCT m.lsn) FROM wal_messages m
        WHERE m.relation_id = l.relation_id AND kind IN ('INSERT', 'UPDATE', 'DELETE')
          AND m.lsn > l.lsn AND (l.to_lsn IS NULL OR m.lsn <= l.to_lsn)) AS changes
FROM layouts l
"""

COMMITTED_CHANGE_EVENTS = f"""
SELECT lsn, commit_lsn, e.* EXCLUDE (lsn)
FROM ({LOG_TO_CHANGE_EVENTS}) e JOIN ({ASSEMBLE_TRANSACTIONS}) ON lsn BETWEEN begin_lsn AND commit_lsn
"""

# SQL cannot decode topic records, so this query covers only the audit rows whose latest change is in the WAL.
TRUNCATED_LOG_ROWS = f"""{_build_event_ctes(DEDUPLICATED_WAL_MESSAGES)}, truncates AS (
    SELECT table_name, max(m.lsn) AS truncate_lsn
    FROM wal_messages m ASOF JOIN wal_relations r ON m.relation_id = r.relation_id AND m.lsn > r.lsn
    WHERE kind = 'TRUNCATE' GROUP BY table_name
)
SELECT table_name, subject[1]::BIGINT AS id, max(lsn) AS last_lsn, truncate_lsn
FROM events JOIN truncates USING (table_name) WHERE subject IS NOT NULL
GROUP BY ALL HAVING arg_max(operation, lsn) <> 'DELETE' AND max(lsn) < max(truncate_lsn)
"""
