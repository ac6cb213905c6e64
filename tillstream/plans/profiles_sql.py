"""DuckDB SQL equivalents of the profiling plans."""

from tillstream.plans.profiles import SHUFFLE_KEYS
from tillstream.plans.shared_sql import BODY, text

MESSAGE_FIELD_PROFILE = f"""
WITH RECURSIVE bodies AS (
    SELECT topic, epoch_us(arrived_at) // 1000 AS at_ms, {BODY} AS body,
        coalesce({text("body", "table")}, '(none)') AS table_name
    FROM (SELECT * FROM log_messages UNION ALL BY NAME SELECT * FROM db_messages)
),
fields AS (
    SELECT topic, table_name, at_ms, e.key AS path, e.value AS content, e.type AS kind
    FROM bodies, json_each(body) e
    UNION ALL
    SELECT topic, table_name, at_ms, fields.path || if(kind = 'ARRAY', '[]', '.' || e.key), e.value,
        e.type
    FROM fields, json_each(content) e WHERE kind IN ('OBJECT', 'ARRAY')
)
SELECT topic, table_name, path,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(kind)
        ELSE 'number' END AS json_type,
    count(*) AS occurrences, min(at_ms) AS first_seen_ms, max(at_ms) AS last_seen_ms
FROM fields GROUP BY ALL
"""

HOT_KEYS = " UNION ALL ".join(f"""(
    SELECT '{table}' AS table_name, '{key}' AS key_name, {key}::VARCHAR AS key_value,
        count(*) AS row_count, count(*) / (SELECT count(*) FROM {table}) AS share
    FROM {table} GROUP BY {key} HAVING count(*) / (SELECT count(*) FROM {table}) >= 0.01
    )""" for table, keys in SHUFFLE_KEYS.items() for key in keys)
