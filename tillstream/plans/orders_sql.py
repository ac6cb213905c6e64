"""DuckDB SQL equivalents of the order plans."""

from tillstream.plans.defaults import ITEM_TEXT
from tillstream.plans.shared_sql import (
    AGE,
    CHANGES,
    ENVELOPES,
    WIDE_ORDERS,
    amount,
    integer,
    is_valid_time,
    text,
    tokenize_sql,
)

_WITHIN_A_DAY = "abs(epoch_us(l.arrived_at) - epoch_us(h.arrived_at)) <= 86400000000"

_FIRST_INSERTS = f"""{CHANGES},
first_inserts AS (
    SELECT * FROM changes WHERE op = 'I'
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY turn) = 1
)"""


def _select_integer_fields(*names: str) -> str:
    return ", ".join(
        f"coalesce({integer('data', name)}, 0) AS {name}" for name in names
    )


def _select_amount_fields(*names: str) -> str:
    return ", ".join(f"coalesce({amount('data', name)}, 0) AS {name}" for name in names)


def _select_text_fields(*names: str) -> str:
    return ", ".join(f"{text('data', name)} AS {name}" for name in names)


def _lookup_as_of_header_arrival(table: str, field: str, foreign_key: str) -> str:
    return f"""(
        SELECT {field} FROM (
            SELECT id, {field}, 0 AS turn FROM {table}
            UNION ALL
            SELECT id, {text("data", field)}, turn FROM changes WHERE table_name = '{table}'
        ) v
        WHERE v.id = {integer("h.data", foreign_key)} AND v.turn < h.turn ORDER BY v.turn DESC LIMIT 1
    )"""


ORDER_WIDE_BACKFILL = (
    f"WITH {WIDE_ORDERS} SELECT * EXCLUDE (met_in_time) FROM wide_orders"
)

ORDER_WIDE_STREAM = f"{ORDER_WIDE_BACKFILL} WHERE met_in_time"

_INSERTED_PAIRS = f"""
WITH {_FIRST_INSERTS}
SELECT l.id AS detail_id, h.id AS order_id, {text("h.data", "create_time")}[1:10] AS create_date,
    coalesce({amount("l.data", "split_total_amount")}, 0) AS split_total_amount,
    {_lookup_as_of_header_arrival("user_info", "gender", "user_id")} AS user_gender,
    {_lookup_as_of_header_arrival("base_province", "name", "province_id")} AS province_name,
    {_lookup_as_of_header_arrival("user_info", "birthday", "user_id")} AS birthday,
    {text("l.data", "sku_name")} AS sku_name, {_WITHIN_A_DAY} AS met_in_time
FROM first_inserts l JOIN first_inserts h ON h.id = {integer("l.data", "order_id")}
WHERE l.table_name = 'order_detail' AND h.table_name = 'order_info'
    AND {is_valid_time(text("h.data", "create_time"))}
"""

CHANGES_ORDER_BACKFILL = f"""
SELECT * EXCLUDE (birthday, sku_name, met_in_time) FROM ({_INSERTED_PAIRS})
"""

CHANGES_TO_ORDER_WIDE = f"{CHANGES_ORDER_BACKFILL} WHERE met_in_time"

CHANGES_TO_ITEM_SALES = f"""
SELECT create_date, coalesce(user_gender, '(none)') AS gender,
    CASE WHEN age < 20 THEN '20岁以下' WHEN age < 30 THEN '20到29岁' WHEN age >= 30 THEN '30岁以上'
        ELSE '(none)' END AS age_band,
    count(*) AS line_count, sum(split_total_amount::DECIMAL(16, 2))::DOUBLE AS amount
FROM (SELECT *, {AGE} AS age FROM ({_INSERTED_PAIRS}))
WHERE met_in_time AND list_has_all({tokenize_sql("sku_name")}, {tokenize_sql(f"'{ITEM_TEXT}'")})
GROUP BY ALL
"""

ORDER_JOIN_EXPIRED_STREAM = f"""
SELECT 'header' AS side, id AS row_id, id AS order_id,
    epoch_us(arrived_at) // 1000 + 86400000 AS expired_ms
FROM order_info h WHERE NOT EXISTS (FROM order_detail l WHERE l.order_id = h.id AND {_WITHIN_A_DAY})
UNION
SELECT 'line', id, order_id, epoch_us(arrived_at) // 1000 + 86400000
FROM order_detail l WHERE NOT EXISTS (FROM order_info h WHERE l.order_id = h.id AND {_WITHIN_A_DAY})
"""

ORDER_CURRENT_STATE = f"""
WITH {CHANGES}
SELECT id, {integer("data", "user_id")} AS user_id, {integer("data", "province_id")} AS province_id,
    {_select_text_fields("order_status")}, {amount("data", "total_amount")} AS total_amount,
    {_select_text_fields("create_time", "operate_time")}
FROM changes WHERE table_name = 'order_info'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY turn DESC) = 1 AND op <> 'D'
"""

UNPAID_ORDER_ALERTS_STREAM = f"""
WITH {_FIRST_INSERTS},
watched AS (
    SELECT *, arrived_at + INTERVAL 30 MINUTES AS deadline FROM first_inserts
    WHERE table_name = 'order_info' AND {text("data", "order_status")} = 'unpaid'
)
SELECT id AS order_id, {integer("data", "user_id")} AS user_id, epoch_ms(deadline) AS deadline_ms
FROM watched w
WHERE deadline < (SELECT max(arrived_at) FROM db_messages) AND NOT EXISTS (
    FROM changes c
    WHERE c.table_name = 'order_info' AND c.id = w.id AND c.turn > w.turn
        AND c.arrived_at <= deadline
        AND (c.op = 'D' OR c.op = 'U' AND {text("c.data", "order_status")} IN ('paid', 'cancelled'))
)
"""

ORDER_HEADER_DECODE = f"""
WITH {ENVELOPES}
SELECT msg_partition, msg_offset, {_select_integer_fields("id", "province_id")}, {_select_text_fields("order_status")},
    {_select_integer_fields("user_id")},
    {_select_amount_fields("total_amount", "activity_reduce_amount", "coupon_reduce_amount")},
    {_select_amount_fields("original_total_amount", "feight_fee", "feight_fee_reduce")},
    {_select_text_fields("expire_time", "refundable_time", "create_time", "operate_time")},
    CASE WHEN {is_valid_time("create_time")} THEN create_time[1:10] END AS create_date,
    CASE WHEN {is_valid_time("create_time")} THEN create_time[12:13] END AS create_hour
FROM envelopes WHERE table_name = 'order_info' AND op = 'I' AND data IS NOT NULL
"""

ORDER_LINE_DECODE = f"""
WITH {ENVELOPES}
SELECT msg_partition, msg_offset, {_select_integer_fields("id", "order_id", "sku_id")},
    {_select_amount_fields("order_price")}, {_select_integer_fields("sku_num")}, {_select_text_fields("sku_name", "create_time")},
    {_select_amount_fields("split_total_amount", "split_activity_amount", "split_coupon_amount")}
FROM envelopes WHERE table_name = 'order_detail' AND op = 'I' AND data IS NOT NULL
"""

ORDER_STATUS_TRANSITIONS = f"""
WITH {CHANGES},
statuses AS (
    SELECT id, turn, epoch_us(arrived_at) // 1000 AS at_ms,
        if(op = 'D', '(deleted)', coalesce({text("data", "order_status")}, '(none)')) AS status
    FROM changes WHERE table_name = 'order_info'
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY id ORDER BY turn)
),
moves AS (
    SELECT id, lag(status) OVER same_order AS from_status, status AS to_status,
        at_ms - lag(at_ms) OVER same_order AS took_ms
    FROM statuses WINDOW same_order AS (PARTITION BY id ORDER BY turn)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS order_count,
    avg(took_ms) AS mean_ms, max(took_ms) AS max_ms
FROM moves WHERE from_status IS NOT NULL GROUP BY ALL
"""

ORDER_MATCH_STATUS = """
SELECT coalesce(h.id, l.order_id) AS order_id, l.id AS detail_id,
    CASE WHEN h.id IS NULL THEN 'line_only' WHEN l.id IS NULL THEN 'header_only'
        ELSE 'matched' END AS match_status,
    total_amount::DOUBLE AS total_amount, split_total_amount::DOUBLE AS split_total_amount
FROM (SELECT DISTINCT * FROM order_info) h
FULL JOIN (SELECT DISTINCT * FROM order_detail) l ON h.id = l.order_id
"""

ORDER_AMOUNT_RECONCILIATION = """
WITH headers AS (SELECT DISTINCT id, coalesce(COLUMNS('amount|fee'), 0) FROM order_info),
lines AS (SELECT DISTINCT id, order_id, coalesce(COLUMNS('amount|price|num'), 0) FROM order_detail),
sums AS (
    SELECT order_id, sum(order_price::DECIMAL(38, 2) * sku_num) AS listed,
        sum(split_activity_amount) AS activity, sum(split_coupon_amount) AS coupon,
        sum(split_total_amount) AS paid
    FROM lines GROUP BY order_id
),
compared AS (
    SELECT order_id,
        unnest([
            'original_total_amount', 'activity_reduce_amount',
            'coupon_reduce_amount', 'total_amount'
        ]) AS field_name,
        unnest([
            original_total_amount, activity_reduce_amount, coupon_reduce_amount, total_amount
        ]) AS stated,
        unnest([listed, activity, coupon, paid + feight_fee - feight_fee_reduce]) AS expected
    FROM headers JOIN sums ON id = order_id
)
SELECT order_id, field_name, stated::DOUBLE AS header_value, expected::DOUBLE AS expected_value,
    (stated - expected)::DOUBLE AS difference
FROM compared WHERE stated <> expected
"""

ORDER_PAIRING_WAITS = """
WITH pairs AS (
    SELECT DISTINCT l.id, split_total_amount,
        (epoch_us(l.arrived_at) - epoch_us(h.arrived_at)) / 1e6 AS gap_s
    FROM order_detail l JOIN order_info h ON h.id = l.order_id
),
waits AS (
    SELECT [s FOR s IN [5, 60, 600, 3600, 21600, 86400, 259200] IF s >= abs(gap_s)][1] AS within_s,
        count(*) AS line_count, count(*) FILTER (gap_s < 0) AS line_first,
        coalesce(sum(split_total_amount), 0)::DOUBLE AS amount
    FROM pairs GROUP BY 1
)
SELECT *, sum(line_count) OVER (ORDER BY within_s) / sum(line_count) OVER () AS paired_share
FROM waits
"""

NET_REVENUE_BY_DAY = f"""
WITH standing AS (SELECT *, coalesce(total_amount, 0) AS amount FROM ({ORDER_CURRENT_STATE}))
SELECT if({is_valid_time("create_time")}, create_time[1:10], '(none)') AS create_date,
    count(*) AS order_count, sum(amount) AS ordered,
    sum(if(order_status IN ('paid', 'shipped', 'completed'), amount, 0)) AS earned,
    sum(if(order_status = 'unpaid', amount, 0)) AS unpaid,
    sum(if(order_status = 'cancelled', amount, 0)) AS cancelled,
    sum(if(order_status = 'refunded', amount, 0)) AS refunded
FROM standing GROUP BY 1
"""
