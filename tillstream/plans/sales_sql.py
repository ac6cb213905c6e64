"""DuckDB SQL equivalents of the sales plans."""

from tillstream.plans.defaults import ITEM_TEXT, REPORT_DAY
from tillstream.plans.shared_sql import (
    DATED_ORDERS,
    SOLD_LINES,
    USERS,
    WIDE_ORDERS,
    day_of,
    highlight_sql,
    bm25_term_score,
    tokenize_sql,
)

_QUERY_TOKENS = tokenize_sql(f"'{ITEM_TEXT}'")

_MATCHES = f"""{SOLD_LINES},
matches AS (
    SELECT *, coalesce(split_total_amount, 0) AS paid FROM sold_lines
    WHERE list_has_all({tokenize_sql("sku_name")}, {_QUERY_TOKENS})
),
day_matches AS (SELECT * FROM matches WHERE create_date = '{REPORT_DAY}')"""

_BASKETS = """baskets AS (
    SELECT DISTINCT order_id, sku_id FROM order_detail
    WHERE order_id IS NOT NULL AND sku_id IS NOT NULL
),
shop AS (SELECT count(DISTINCT order_id) AS size FROM baskets)"""

STATS_BY_ITEM_GENDER = f"""
WITH {_MATCHES}
SELECT gender, CASE gender WHEN 'F' THEN '女' WHEN 'M' THEN '男' ELSE gender END AS name,
    sum(paid)::DOUBLE AS amount
FROM day_matches JOIN user_info u ON u.id = user_id WHERE gender IS NOT NULL GROUP BY gender
"""

STATS_BY_ITEM_AGE = f"""
WITH {_MATCHES}, {USERS},
bands (band_no, name, lowest, highest) AS (
    VALUES (1, '20岁以下', 0, 19), (2, '20到29岁', 20, 29), (3, '30岁以上', 30, 9999)
)
SELECT band_no, name, sum(if(age BETWEEN lowest AND highest, paid, 0))::DOUBLE AS amount
FROM bands, day_matches JOIN users u ON u.id = user_id WHERE age IS NOT NULL GROUP BY ALL
"""

ITEM_AMOUNT_TOP_BUCKETS = f"""
WITH {_MATCHES}
SELECT (row_number() OVER (ORDER BY count(*) DESC, user_id))::INTEGER AS rank_no, user_id,
    count(*) AS line_count, sum(paid)::DOUBLE AS amount
FROM day_matches WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY rank_no <= 100
"""

DETAIL_BY_ITEM = f"""
WITH {WIDE_ORDERS},
named AS (
    SELECT *, count(*) OVER () AS names, avg(len(words)) OVER () AS mean_size
    FROM (SELECT *, {tokenize_sql("sku_name")} AS words FROM wide_orders)
    WHERE create_date = '{REPORT_DAY}' AND len(words) > 0
),
postings AS (
    SELECT detail_id, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT detail_id, unnest(words) AS word FROM named)
    WHERE list_contains({_QUERY_TOKENS}, word) GROUP BY detail_id, word
),
scored AS (
    SELECT detail_id, sum({bm25_term_score("f", "len(words)", "n", "names", "mean_size")}) AS score
    FROM named JOIN postings USING (detail_id)
    WHERE list_has_all(words, {_QUERY_TOKENS}) GROUP BY detail_id
)
SELECT (row_number() OVER (ORDER BY round(score, 6) DESC, detail_id))::INTEGER AS hit_no, detail_id,
    count(*) OVER () AS total, score, create_time, order_price, province_name,
    {highlight_sql("sku_name", ITEM_TEXT)} AS sku_name, sku_num, total_amount, user_age, user_gender
FROM scored JOIN named USING (detail_id) QUALIFY hit_no <= 20
"""

DETAIL_BY_ITEM_EXPORT = f"""
WITH {_MATCHES}
SELECT id AS detail_id, create_date,
    row_number() OVER (PARTITION BY create_date ORDER BY paid DESC, id) AS hit_no,
    (hit_no + 19) // 20 AS page_no, count(*) OVER (PARTITION BY create_date) AS total,
    {highlight_sql("sku_name", ITEM_TEXT)} AS sku_name, paid::DOUBLE AS split_total_amount
FROM matches
"""

SALES_ROLLUP = f"""
WITH {DATED_ORDERS},
cells AS (
    SELECT create_date, province, count(*) AS order_count, count(DISTINCT user_id) AS buyers,
        coalesce(sum(total_amount), 0)::DOUBLE AS amount
    FROM (SELECT *, coalesce(province_id::VARCHAR, '(none)') AS province FROM dated_orders)
    GROUP BY CUBE (create_date, province)
)
SELECT coalesce(create_date, '(all)') AS create_date, coalesce(province, '(all)') AS province,
    name AS province_name, order_count, buyers, amount
FROM cells LEFT JOIN base_province ON id::VARCHAR = cells.province
"""

SALES_RUNNING_TOTAL_STREAM = f"""
WITH {DATED_ORDERS},
hours AS (
    SELECT create_date, create_hour, count(*) AS order_count, coalesce(sum(total_amount), 0) AS sold
    FROM dated_orders GROUP BY ALL
)
SELECT create_date, create_hour, order_count, sold::DOUBLE AS amount,
    (sum(order_count) OVER so_far)::BIGINT AS day_order_count,
    (sum(sold) OVER so_far)::DOUBLE AS day_amount
FROM hours WINDOW so_far AS (PARTITION BY create_date ORDER BY create_hour)
"""

TOP_PRODUCTS_BY_PROVINCE = f"""
WITH {SOLD_LINES},
products AS (
    SELECT create_date, province_id, sku_id, last(sku_name ORDER BY id) AS sku_name,
        coalesce(sum(sku_num), 0)::BIGINT AS units, coalesce(sum(split_total_amount), 0) AS sold
    FROM sold_lines WHERE sku_id IS NOT NULL AND province_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT create_date, province_id,
    (row_number() OVER (PARTITION BY create_date, province_id ORDER BY sold DESC, sku_id))::INTEGER
        AS rank_no,
    sku_id, sku_name, units, sold::DOUBLE AS amount
FROM products QUALIFY rank_no <= 3
"""

ORDER_CHANNEL_ATTRIBUTION = f"""
WITH {DATED_ORDERS}
SELECT id AS order_id, total_amount::DOUBLE AS total_amount, arrival_no, channel,
    page_id AS landing_page, created_ms - ts AS lead_ms
FROM (SELECT *, epoch_ms(try_cast(create_time AS TIMESTAMP)) AS created_ms FROM dated_orders) h
LEFT JOIN (SELECT * FROM page_log WHERE last_page_id IS NULL) v
    ON v.user_id = h.user_id::VARCHAR AND ts BETWEEN created_ms - 86400000 AND created_ms
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, arrival_no) = 1
"""

ACTIVE_USER_CONVERSION = f"""
WITH {DATED_ORDERS},
active AS (
    SELECT DISTINCT {day_of("ts")} AS dt, user_id, true AS is_active
    FROM page_log WHERE user_id <> '' AND ts > 0
),
buying AS (
    SELECT create_date AS dt, user_id::VARCHAR AS user_id, coalesce(sum(total_amount), 0) AS spent
    FROM dated_orders WHERE user_id IS NOT NULL GROUP BY 1, 2
)
SELECT dt, count(is_active) AS active_users, count(spent) AS buyers,
    count(spent) FILTER (is_active) AS converted, converted / nullif(active_users, 0) AS conversion,
    coalesce(sum(spent) FILTER (is_active), 0)::DOUBLE AS converted_amount
FROM active FULL JOIN buying USING (dt, user_id) GROUP BY dt
"""


def _quintile_score(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INTEGER"


BUYER_VALUE_SCORES = f"""
WITH {DATED_ORDERS},
buyers AS (
    SELECT user_id, count(*) AS order_count, coalesce(sum(total_amount), 0) AS spent,
        (max(max(create_date)) OVER ())::DATE - max(create_date)::DATE AS idle_days
    FROM dated_orders WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, idle_days::INTEGER AS recency_days, order_count, spent::DOUBLE AS amount,
    {_quintile_score("idle_days DESC")} AS recency_score, {_quintile_score("order_count")} AS frequency_score,
    {_quintile_score("spent")} AS amount_score
FROM buyers
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_BASKETS},
held AS (SELECT *, count(*) OVER (PARTITION BY sku_id) AS holders FROM baskets),
pairs AS (
    SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS together,
        count(*) / a.holders AS confidence, confidence * (SELECT size FROM shop) / b.holders AS lift
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id
    GROUP BY a.sku_id, b.sku_id, a.holders, b.holders HAVING count(*) >= 2
)
SELECT sku_id,
    (row_number() OVER (PARTITION BY sku_id ORDER BY together DESC, other_sku_id))::INTEGER
        AS rank_no,
    other_sku_id, together, confidence, lift
FROM pairs QUALIFY rank_no <= 5
"""

FREQUENT_BASKETS = f"""
WITH RECURSIVE {_BASKETS},
needed AS (SELECT greatest(5, size / 2000) AS least_count FROM shop),
products AS (
    SELECT sku_id, list(order_id) AS holders FROM baskets
    GROUP BY sku_id HAVING count(*) >= (SELECT least_count FROM needed)
),
sets (members, holders) AS (
    SELECT [sku_id], holders FROM products
    UNION ALL
    SELECT list_append(members, sku_id), list_intersect(sets.holders, products.holders)
    FROM sets JOIN products ON sku_id > members[-1]
    WHERE len(list_intersect(sets.holders, products.holders)) >= (SELECT least_count FROM needed)
)
SELECT array_to_string(members, ',') AS sku_ids, len(members)::INTEGER AS set_size,
    len(holders) AS baskets, len(holders) / (SELECT size FROM shop) AS support
FROM sets WHERE len(members) > 1
"""
