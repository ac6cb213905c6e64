"""DuckDB reference queries for the CDC plans."""

from tillstream.plans.shared_sql import CHANGES, ENVELOPES, LOGGED_PAGES, text

_USER_STATES = f"""{CHANGES},
user_states AS (
    SELECT id, gender, birthday, false AS deleted, NULL AS arrived_at, 0 AS turn FROM user_info
    UNION ALL
    SELECT id, {text("data", "gender")}, {text("data", "birthday")}, op = 'D', arrived_at, turn
    FROM changes WHERE table_name = 'user_info'
)"""

CHANGE_ROUTE_STREAM = f"""
WITH {ENVELOPES},
routed AS (
    SELECT * FROM envelopes JOIN route_config USING (table_name)
    WHERE op IS NOT NULL AND data IS NOT NULL
)
SELECT 'DWD_' || upper(table_name) || '_' || op AS destination, msg_partition, msg_offset, row_id,
    data::VARCHAR AS data
FROM routed WHERE kind = 'fact'
UNION ALL
SELECT 'DIM:' || upper(table_name), msg_partition, msg_offset, row_id, data::VARCHAR
FROM routed WHERE kind = 'dim' AND row_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY upper(table_name), row_id ORDER BY turn DESC) = 1
"""

CHANGE_ROUTE_AUDIT = f"""
WITH {ENVELOPES},
listed AS (
    SELECT *,
        EXISTS (FROM route_config r WHERE r.table_name = e.table_name AND kind = 'fact') AS is_fact,
        EXISTS (FROM route_config r WHERE r.table_name = e.table_name AND kind = 'dim') AS is_dim
    FROM envelopes e
)
SELECT coalesce(table_name, '(none)') AS table_name, coalesce(change_type, '(none)') AS change_type,
    CASE WHEN malformed THEN 'malformed' WHEN op IS NULL THEN 'ignored_type'
        WHEN NOT is_fact AND NOT is_dim THEN 'unlisted' WHEN data IS NULL THEN 'no_data'
        WHEN is_dim AND row_id IS NULL THEN 'no_id' WHEN is_fact AND is_dim THEN 'both'
        WHEN is_fact THEN 'fact' ELSE 'dim' END AS outcome,
    count(*) AS messages
FROM listed GROUP BY 1, 2, 3
"""

USER_DIMENSION_MERGE = f"""
WITH {_USER_STATES}
SELECT id, gender, birthday, deleted FROM user_states
QUALIFY row_number() OVER (PARTITION BY id ORDER BY turn DESC) = 1
"""

USER_DIMENSION_HISTORY = f"""
WITH {_USER_STATES},
versions AS (
    SELECT * FROM user_states
    QUALIFY (gender, birthday, deleted)
        IS DISTINCT FROM lag((gender, birthday, deleted)) OVER (PARTITION BY id ORDER BY turn)
)
SELECT id, (row_number() OVER same_user)::INTEGER AS version_no, gender, birthday, deleted,
    epoch_us(arrived_at) // 1000 AS valid_from_ms,
    lead(epoch_us(arrived_at) // 1000) OVER same_user AS valid_to_ms
FROM versions WINDOW same_user AS (PARTITION BY id ORDER BY turn)
"""

ENTRY_LIVE_DIMENSION_LOOKUP = f"""
WITH {LOGGED_PAGES}, {_USER_STATES}
SELECT msg_partition, msg_offset, user_id, gender AS user_gender, birthday,
    CASE WHEN turn > 0 THEN 'change' WHEN turn = 0 THEN 'snapshot' ELSE 'none' END AS origin
FROM logged_pages p
LEFT JOIN user_states u ON u.id::VARCHAR = p.user_id AND (turn = 0 OR u.arrived_at <= p.arrived_at)
WHERE last_page_id IS NULL
QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY turn DESC) = 1
"""

DIMENSION_GAPS = """
WITH facts AS (
    SELECT 'page_log' AS fact_table, user_id, province_id FROM page_log
    UNION ALL
    SELECT 'order_info', user_id::VARCHAR, province_id::VARCHAR
    FROM (SELECT DISTINCT * FROM order_info)
)
SELECT fact_table, 'user_info' AS dim_table, user_id AS missing_id, count(*) AS fact_rows
FROM facts WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id::VARCHAR FROM user_info)
GROUP BY ALL
UNION ALL
SELECT fact_table, 'base_province', province_id, count(*)
FROM facts
WHERE province_id IS NOT NULL AND province_id NOT IN (SELECT id::VARCHAR FROM base_province)
GROUP BY ALL
"""
