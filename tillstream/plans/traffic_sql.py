"""DuckDB SQL equivalents of the traffic plans."""

from tillstream.plans.shared_sql import (
    DISTINCT_VIEWS,
    SOLD_LINES,
    day_of,
    bm25_term_score,
    tokenize_sql,
)

_DEVICE_VIEWS = f"""{DISTINCT_VIEWS},
device_views AS (SELECT * FROM distinct_views WHERE mid IS NOT NULL AND ts > 0)"""

PAGE_TRAFFIC_WINDOWS_STREAM = f"""
WITH {DISTINCT_VIEWS}
SELECT ts // 600000 * 600000 AS window_start_ms, coalesce(channel, '(none)') AS channel,
    count(*) AS views, count(*) FILTER (last_page_id IS NULL) AS entries,
    sum(during_time)::BIGINT AS dwell_ms
FROM distinct_views WHERE ts > 0 GROUP BY 1, 2
"""

TRENDING_PRODUCTS_STREAM = """
WITH windowed AS (
    SELECT (ts // 900000 - unnest([0, 1, 2, 3])) * 900000 AS window_start_ms, page_item, mid
    FROM page_log
    WHERE page_id = 'product' AND page_item_type = 'sku_id' AND page_item IS NOT NULL
        AND mid IS NOT NULL AND ts > 0
),
counted AS (
    SELECT window_start_ms, page_item, count(DISTINCT mid) AS devices FROM windowed GROUP BY ALL
)
SELECT window_start_ms,
    (row_number() OVER (PARTITION BY window_start_ms ORDER BY devices DESC, page_item))::INTEGER
        AS rank_no,
    page_item, devices
FROM counted QUALIFY rank_no <= 5
"""

DEVICE_SESSIONS_STREAM = f"""
WITH {_DEVICE_VIEWS},
paused AS (SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) AS pause FROM device_views),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY mid ORDER BY ts) AS session_no
    FROM paused
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS views,
    sum(during_time)::BIGINT AS dwell_ms
FROM numbered GROUP BY mid, session_no
"""

VISIT_SUMMARY = f"""
WITH {_DEVICE_VIEWS},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY mid ORDER BY ts, arrival_no) AS place
    FROM device_views
),
numbered AS (
    SELECT *, count(*) FILTER (place = 1 OR last_page_id IS NULL)
        OVER (PARTITION BY mid ORDER BY place) AS visit_no
    FROM placed
)
SELECT mid, visit_no, min(ts) AS start_ts, max(ts) AS end_ts,
    first(channel ORDER BY place) AS channel, first(page_id ORDER BY place) AS landing_page,
    last(page_id ORDER BY place) AS exit_page, count(*) AS views,
    sum(during_time)::BIGINT AS dwell_ms, count(*) = 1 AS bounced
FROM numbered GROUP BY mid, visit_no
"""

PAGE_TRANSITIONS = f"""
WITH {DISTINCT_VIEWS},
moves AS (
    SELECT coalesce(last_page_id, '(entry)') AS from_page, coalesce(page_id, '(none)') AS to_page,
        count(*) AS views, count(DISTINCT mid) AS devices
    FROM distinct_views GROUP BY 1, 2
)
SELECT *, views / sum(views) OVER (PARTITION BY from_page) AS share FROM moves
"""


def _build_funnel_step_cte(step: str, previous_cte: str) -> str:
    return f"""at_{step} AS (
        SELECT v.dt, v.mid, min(v.ts) AS ts FROM used v JOIN {previous_cte} b USING (dt, mid)
        WHERE page_id = '{step}' AND v.ts > b.ts GROUP BY ALL
    )"""


PURCHASE_FUNNEL = f"""
WITH used AS (SELECT *, {day_of("ts")} AS dt FROM page_log WHERE mid IS NOT NULL AND ts > 0),
active AS (SELECT DISTINCT dt, mid, 0 AS ts FROM used),
{_build_funnel_step_cte("product", "active")}, {_build_funnel_step_cte("cart", "at_product")},
{_build_funnel_step_cte("checkout", "at_cart")}, {_build_funnel_step_cte("payment", "at_checkout")}
SELECT dt, count(*) AS devices, count(at_product.ts) AS reached_product,
    count(at_cart.ts) AS reached_cart, count(at_checkout.ts) AS reached_checkout,
    count(at_payment.ts) AS reached_payment
FROM active LEFT JOIN at_product USING (dt, mid) LEFT JOIN at_cart USING (dt, mid)
LEFT JOIN at_checkout USING (dt, mid) LEFT JOIN at_payment USING (dt, mid)
GROUP BY dt
"""

ARRIVAL_LATENESS = f"""
WITH timed AS (
    SELECT {day_of("epoch_us(arrived_at) // 1000")} AS arrival_dt,
        epoch_us(arrived_at) // 1000 - ts AS delay,
        greatest(0, max(ts) OVER (
            ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - ts) AS disorder
    FROM page_log WHERE ts > 0
)
SELECT arrival_dt, count(*) AS views, count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (delay > 60000) AS over_1m, count(*) FILTER (delay > 3600000) AS over_1h,
    count(*) FILTER (delay > 86400000) AS over_24h, count(*) FILTER (disorder > 0) AS out_of_order,
    max(delay) AS max_delay_ms, max(disorder) AS max_disorder_ms
FROM timed GROUP BY arrival_dt
"""

BURST_DEVICES = f"""
WITH {_DEVICE_VIEWS},
counted AS (
    SELECT mid, ts, count(*) OVER (PARTITION BY mid ORDER BY ts RANGE 59999 PRECEDING) AS burst
    FROM device_views
)
SELECT mid, count(*) AS views, max(burst) AS peak_views,
    first(ts ORDER BY burst DESC, ts) AS peak_ts, max(burst) >= 10 AS flagged
FROM counted GROUP BY mid
"""

TOP_SEARCH_TERMS = rf"""
WITH {DISTINCT_VIEWS},
counted AS (
    SELECT {day_of("ts")} AS dt,
        trim(regexp_replace(lower(page_item), '[\p{{Z}}\t-\r\x85]+', ' ', 'g'), ' ') AS term,
        count(*) AS searches, count(DISTINCT mid) AS devices
    FROM distinct_views WHERE page_item_type = 'keyword' AND ts > 0 GROUP BY 1, 2
)
SELECT dt,
    (row_number() OVER (PARTITION BY dt ORDER BY devices DESC, searches DESC, term))::INTEGER
        AS rank_no,
    term, searches, devices
FROM counted WHERE term <> '' QUALIFY rank_no <= 10
"""

KEYWORD_SALES = f"""
WITH {SOLD_LINES},
demand AS (
    SELECT {day_of("ts")} AS dt, page_item AS keyword, {tokenize_sql("page_item")} AS wanted,
        count(*) AS searches
    FROM page_log WHERE page_item_type = 'keyword' AND page_item IS NOT NULL GROUP BY ALL
),
supply AS (SELECT *, {tokenize_sql("sku_name")} AS words FROM sold_lines)
SELECT dt, keyword, searches, count(id) AS line_count,
    coalesce(sum(split_total_amount), 0)::DOUBLE AS amount
FROM demand LEFT JOIN supply ON create_date = dt AND len(wanted) > 0 AND list_has_all(words, wanted)
GROUP BY ALL
"""

KEYWORD_RELEVANCE_RANK = f"""
WITH names AS (
    SELECT DISTINCT sku_name, {tokenize_sql("sku_name")} AS words
    FROM order_detail WHERE len(words) > 0
),
postings AS (
    SELECT sku_name, size, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT sku_name, len(words) AS size, unnest(words) AS word FROM names)
    GROUP BY sku_name, size, word
),
asked AS (
    SELECT DISTINCT page_item AS keyword, unnest({tokenize_sql("page_item")}) AS word
    FROM page_log WHERE page_item_type = 'keyword'
),
scored AS (
    SELECT keyword, sku_name, sum({
        bm25_term_score(
            "f", "size", "n", "(SELECT count(*) FROM names)", "(SELECT avg(len(words)) FROM names)"
        )
    }) AS score
    FROM asked JOIN postings USING (word) GROUP BY keyword, sku_name
)
SELECT keyword,
    (row_number() OVER (PARTITION BY keyword ORDER BY round(score, 6) DESC, sku_name))::INTEGER
        AS rank_no,
    sku_name, score
FROM scored QUALIFY rank_no <= 10
"""
