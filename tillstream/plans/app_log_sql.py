"""DuckDB reference queries for the app log plans."""

from tillstream.plans.shared_sql import (
    DEVICE_COLUMNS,
    LOGGED_PAGES,
    PAGE_COLUMNS,
    RECORDS,
    integer,
    text,
)


def _unnest_section(section: str, source: str = "records") -> str:
    elements = f"json_extract(body, '$.{section}[*]')"
    return f"""(
        SELECT *, unnest({elements}) AS element, generate_subscripts({elements}, 1)::INTEGER AS pos
        FROM {source} WHERE is_page
    )"""


LOG_PAGES = f"WITH {LOGGED_PAGES} SELECT * EXCLUDE (arrived_at) FROM logged_pages"

LOG_DISPLAYS = f"""
WITH {RECORDS}
SELECT msg_partition, msg_offset, pos, {PAGE_COLUMNS},
    {text("element", "display_type")} AS display_type, {text("element", "item")} AS display_item,
    {text("element", "item_type")} AS display_item_type,
    {text("element", "order")} AS display_order, {text("element", "pos_id")} AS display_pos_id, ts
FROM {_unnest_section("displays")}
"""

LOG_ACTIONS = f"""
WITH {RECORDS}
SELECT msg_partition, msg_offset, pos, {PAGE_COLUMNS},
    {text("element", "action_id")} AS action_id, {text("element", "item")} AS action_item,
    {text("element", "item_type")} AS action_item_type,
    coalesce({integer("element", "ts")}, 0) AS action_ts, ts
FROM {_unnest_section("actions")}
"""

LOG_STARTS = f"""
WITH {RECORDS}
SELECT msg_partition, msg_offset, {DEVICE_COLUMNS},
    {text("body", "start.entry")} AS entry, {text("body", "start.open_ad_id")} AS open_ad_id,
    coalesce({integer("body", "start.loading_time")}, 0) AS loading_time_ms,
    coalesce({integer("body", "start.open_ad_ms")}, 0) AS open_ad_ms,
    coalesce({integer("body", "start.open_ad_skip_ms")}, 0) AS open_ad_skip_ms,
    ts, is_page AS has_page
FROM records WHERE is_start
"""

LOG_ERRORS = f"""
WITH {RECORDS}
SELECT msg_partition, msg_offset, json_extract(body, '$.err')::VARCHAR AS err, msg_value AS raw
FROM records WHERE is_error
"""

LOG_REJECTS = f"""
WITH {RECORDS}
SELECT msg_partition, msg_offset, if(body IS NULL, 'malformed', 'no_common') AS reason,
    msg_value AS raw
FROM records WHERE NOT is_error AND NOT has_common
"""

LOG_SPLIT_STREAM = f"""
WITH {RECORDS},
sent AS (
    SELECT 'DWD_PAGE_LOG_TOPIC' AS destination, * FROM records WHERE is_page
    UNION ALL BY NAME SELECT 'DWD_PAGE_DISPLAY_TOPIC' AS destination, * FROM {_unnest_section("displays")}
    UNION ALL BY NAME SELECT 'DWD_PAGE_ACTION_TOPIC' AS destination, * FROM {_unnest_section("actions")}
    UNION ALL BY NAME SELECT 'DWD_START_LOG_TOPIC' AS destination, * FROM records WHERE is_start
    UNION ALL BY NAME SELECT 'DWD_ERROR_LOG_TOPIC' AS destination, * FROM records WHERE is_error
    UNION ALL BY NAME
    SELECT 'REJECTS' AS destination, * FROM records WHERE NOT is_error AND NOT has_common
)
SELECT destination, msg_partition, msg_offset, coalesce(pos, 0) AS pos,
    {text("body", "common.mid")} AS mid
FROM sent
"""

READ_FROM_SAVED_OFFSETS = """
SELECT msg_partition, msg_offset, topic, msg_key, msg_value
FROM log_messages JOIN saved_offsets USING (topic, msg_partition)
WHERE group_id = 'ODS_BASE_LOG_GROUP' AND msg_offset >= next_offset
"""

INGEST_PROGRESS = """
WITH sent AS (SELECT * FROM log_messages UNION ALL SELECT * FROM db_messages),
followed AS (
    SELECT group_id, topic, msg_partition FROM saved_offsets
    UNION SELECT group_id, topic, sent.msg_partition FROM saved_offsets JOIN sent USING (topic)
)
SELECT group_id, topic, msg_partition, next_offset, max(msg_offset) + 1 AS end_offset,
    count(msg_offset) AS messages,
    if(next_offset IS NULL, NULL, count(*) FILTER (msg_offset >= next_offset)) AS backlog
FROM followed
LEFT JOIN saved_offsets USING (group_id, topic, msg_partition)
LEFT JOIN sent USING (topic, msg_partition)
GROUP BY group_id, topic, msg_partition, next_offset
"""

DISPLAY_CLICK_THROUGH = f"""
WITH {RECORDS},
texts AS (SELECT DISTINCT msg_value, body, is_page FROM records),
shown AS (
    SELECT *, len([
        act FOR act IN json_extract(body, '$.actions[*]')
        IF {text("act", "action_id")} = 'click'
            AND {text("act", "item")} = {text("element", "item")}
            AND {text("act", "item_type")} = {text("element", "item_type")}
    ]) > 0 AS clicked
    FROM {_unnest_section("displays", "texts")}
)
SELECT coalesce({text("body", "page.page_id")}, '(none)') AS page_id,
    coalesce({text("element", "display_type")}, '(none)') AS display_type,
    coalesce({text("element", "pos_id")}, '(none)') AS pos_id,
    count(*) AS impressions, count(*) FILTER (clicked) AS clicks, clicks / impressions AS click_rate
FROM shown GROUP BY 1, 2, 3
"""

LAUNCH_HEALTH_BY_VERSION = f"""
WITH {RECORDS},
texts AS (
    SELECT DISTINCT msg_value, body, is_error, is_start,
        {integer("body", "start.loading_time")} AS loading_ms,
        is_start AND {text("body", "start.open_ad_id")} IS NOT NULL AS has_ad
    FROM records WHERE has_common
)
SELECT coalesce({text("body", "common.vc")}, '(none)') AS version_code,
    coalesce({text("body", "common.os")}, '(none)') AS operate_system,
    count(*) AS records, count(*) FILTER (is_error) AS errors, errors / count(*) AS error_rate,
    count(*) FILTER (is_start) AS launches,
    avg(loading_ms) FILTER (is_start AND loading_ms > 0) AS mean_loading_ms,
    count(*) FILTER (has_ad) AS ads,
    count(*) FILTER (has_ad AND {integer("body", "start.open_ad_skip_ms")} > 0) AS ads_skipped
FROM texts GROUP BY 1, 2
"""

ABANDONED_CART_ITEMS = f"""
WITH acted AS ({LOG_ACTIONS}), viewed AS ({LOG_PAGES})
SELECT mid, action_item AS item, max(action_ts) AS added_ts
FROM acted a
WHERE action_id = 'cart_add' AND action_ts > 0 AND mid IS NOT NULL AND action_item IS NOT NULL
    AND NOT EXISTS (
        FROM acted r
        WHERE r.mid = a.mid AND r.action_item = a.action_item
            AND r.action_id = 'cart_remove' AND r.action_ts >= a.action_ts
    )
    AND NOT EXISTS (
        FROM viewed p WHERE p.mid = a.mid AND p.page_id = 'payment' AND p.ts >= a.action_ts
    )
GROUP BY ALL
"""
