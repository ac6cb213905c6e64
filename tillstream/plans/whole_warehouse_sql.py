"""DuckDB SQL equivalents of the end-to-end plans covering both serving tables."""

from tillstream.plans.changes_sql import (
    ENTRY_LIVE_DIMENSION_LOOKUP,
    USER_DIMENSION_MERGE,
)
from tillstream.plans.daily_active_sql import DAU_TABLE_STREAM
from tillstream.plans.orders_sql import CHANGES_TO_ORDER_WIDE, ORDER_WIDE_BACKFILL
from tillstream.plans.shared_sql import BODY, LOGGED_PAGES, day_of, text

_ROUTED = f"""FROM (
    FROM db_messages WHERE {text(BODY, "table")} IN (
        SELECT table_name FROM route_config
        WHERE kind = if(table_name IN ('order_info', 'order_detail'), 'fact', 'dim')
    )
)"""

WHOLE_WAREHOUSE_STREAM = f"""
WITH genders AS ({ENTRY_LIVE_DIMENSION_LOOKUP.replace("FROM db_messages", _ROUTED)}),
sales AS (
    SELECT create_date AS dt, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
        sum(split_total_amount::DECIMAL(16, 2))::DOUBLE AS amount
    FROM ({CHANGES_TO_ORDER_WIDE.replace("FROM db_messages", _ROUTED)}) GROUP BY dt
),
{LOGGED_PAGES},
traffic AS (
    SELECT {day_of("ts")} AS dt, count(*) AS page_views,
        count(*) FILTER (last_page_id IS NULL) AS entry_pages
    FROM logged_pages GROUP BY dt
),
firsts AS (
    SELECT msg_partition, msg_offset, {day_of("ts")} AS dt
    FROM logged_pages WHERE mid IS NOT NULL AND last_page_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, msg_partition, msg_offset) = 1
),
audience AS (
    SELECT dt, count(*) AS devices, count(*) FILTER (user_gender = 'F') AS female_devices,
        count(*) FILTER (user_gender = 'M') AS male_devices
    FROM firsts JOIN genders USING (msg_partition, msg_offset) GROUP BY dt
)
SELECT dt, coalesce(COLUMNS(* EXCLUDE (dt)), 0)
FROM traffic FULL JOIN audience USING (dt) FULL JOIN sales USING (dt)
"""

DELETED_USER_ERASURE = f"""
WITH served AS (
    SELECT 'dau' AS table_name, dt, mid AS row_id, user_id, user_gender, user_age
    FROM ({DAU_TABLE_STREAM})
    UNION ALL
    SELECT 'order_wide', create_date, detail_id::VARCHAR, user_id::VARCHAR, user_gender, user_age
    FROM ({ORDER_WIDE_BACKFILL})
),
erased AS (SELECT id::VARCHAR AS id FROM ({USER_DIMENSION_MERGE}) WHERE deleted)
SELECT table_name, dt, row_id, if(id IS NULL, user_id, NULL) AS user_id,
    if(id IS NULL, user_gender, NULL) AS user_gender, if(id IS NULL, user_age, NULL) AS user_age
FROM served LEFT JOIN erased ON id = served.user_id
"""
