"""DuckDB reference queries for the daily-active plans."""

from tillstream.plans.defaults import MIDDAY, REPORT_DAY
from tillstream.plans.shared_sql import (
    ENTRIES,
    FIRST_ENTRIES,
    LOGGED_PAGES,
    USERS,
    day_of,
    hour_of,
)

_IS_BEFORE_MIDDAY = f"(arrived_at < TIMESTAMPTZ '{MIDDAY}')"

DAU_TABLE_STREAM = f"""
WITH {FIRST_ENTRIES}, {USERS}
SELECT dt, mid, user_id, province_id, channel, is_new, model, operate_system, version_code, brand,
    page_id, page_item, page_item_type, source_type, during_time, u.gender AS user_gender,
    u.age AS user_age, p.name AS province_name, p.iso_code AS province_iso_code,
    p.iso_3166_2 AS province_3166_2, p.area_code AS province_area_code, hr, ts
FROM first_entries
LEFT JOIN users u ON u.id::VARCHAR = user_id
LEFT JOIN base_province p ON p.id::VARCHAR = province_id
"""

RAW_LOG_TO_DAU_DASHBOARD = f"""
WITH {LOGGED_PAGES},
firsts AS (
    SELECT *, {day_of("ts")} AS dt, {hour_of("ts")} AS hr
    FROM logged_pages WHERE mid IS NOT NULL AND last_page_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, msg_partition, msg_offset) = 1
)
SELECT dt, hr, count(*) AS devices, count(u.id) AS known_users, count(p.id) AS known_provinces,
    (sum(count(*)) OVER (PARTITION BY dt))::BIGINT AS day_total
FROM firsts
LEFT JOIN user_info u ON u.id::VARCHAR = user_id
LEFT JOIN base_province p ON p.id::VARCHAR = province_id
GROUP BY dt, hr
"""

DAU_BACKFILL = f"""
WITH {LOGGED_PAGES},
both_sources AS (
    SELECT *, 'page_log' AS origin FROM page_log
    UNION ALL BY NAME SELECT *, 'log_messages' AS origin FROM logged_pages
)
SELECT {day_of("ts")} AS dt, mid, {hour_of("ts")} AS hr, user_id, channel, page_id, ts, origin
FROM both_sources WHERE mid IS NOT NULL AND last_page_id IS NULL
QUALIFY row_number() OVER (
    PARTITION BY dt, mid ORDER BY ts, origin DESC, arrival_no, msg_partition, msg_offset
) = 1
"""

DAILY_TABLE_UPSERT = f"""
SELECT {day_of("ts")} AS dt, mid, arrival_no, user_id, page_id, page_item, during_time, ts
FROM page_log WHERE mid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY {_IS_BEFORE_MIDDAY}, arrival_no DESC) = 1
"""

DAILY_FIRST_ENTRY_STREAM = f"""
WITH {ENTRIES}
SELECT dt, mid, hr, arrival_no, ts, page_id FROM entries
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY arrival_no) = 1
"""

DAU_STAGE_COUNTS = f"""
SELECT {day_of("ts")} AS dt, count(*) AS page_views,
    count(*) FILTER (last_page_id IS NULL) AS entry_pages,
    count(DISTINCT mid) FILTER (last_page_id IS NULL) AS first_entries
FROM page_log GROUP BY dt
"""

DAU_STATE_RESTORE = f"""
WITH {ENTRIES}
SELECT dt, mid, if(bool_or({_IS_BEFORE_MIDDAY}), 'restored', 'new') AS origin,
    count(*) FILTER (NOT {_IS_BEFORE_MIDDAY}) - if(origin = 'new', 1, 0) AS suppressed
FROM entries GROUP BY dt, mid
"""

DAU_REALTIME = f"""
WITH {FIRST_ENTRIES}
SELECT 'dauTotal' AS series, 'all' AS hr, count(*) AS devices
FROM first_entries WHERE dt = '{REPORT_DAY}'
UNION ALL
SELECT 'dauTd', hr, count(*) FROM first_entries WHERE dt = '{REPORT_DAY}' GROUP BY hr
UNION ALL
SELECT 'dauYd', hr, count(*) FROM first_entries WHERE dt::DATE + 1 = '{REPORT_DAY}' GROUP BY hr
"""

DAU_BY_SEGMENT = f"""
WITH segments AS (
    SELECT dt, unnest(['channel', 'brand', 'is_new', 'province', 'gender']) AS facet,
        unnest([channel, brand, is_new, province_name, user_gender]) AS segment
    FROM ({DAU_TABLE_STREAM})
)
SELECT dt, facet, coalesce(segment, '(none)') AS segment, count(*) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY dt, facet) AS share
FROM segments GROUP BY 1, 2, 3
"""

DEVICE_RETENTION = f"""
WITH {ENTRIES},
active AS (SELECT DISTINCT mid, dt FROM entries WHERE ts > 0),
cohorts AS (
    SELECT mid, min(dt) AS cohort_dt, count(*) OVER (PARTITION BY min(dt)) AS cohort_size
    FROM active GROUP BY mid
)
SELECT cohort_dt, (dt::DATE - cohort_dt::DATE)::INTEGER AS day_no, count(*) AS devices, cohort_size,
    count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (mid) GROUP BY cohort_dt, day_no, cohort_size
"""

NEW_DEVICE_FLAG_REPAIR = """
WITH judged AS (
    SELECT *, coalesce(
        mid IS NOT NULL AND is_new = '1'
            AND ts // 86400000 > min(ts // 86400000) FILTER (ts > 0) OVER (PARTITION BY mid),
        false
    ) AS repaired
    FROM page_log
)
SELECT arrival_no, mid, if(repaired, '0', is_new) AS is_new, repaired FROM judged
"""
