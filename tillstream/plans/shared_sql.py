"""Shared DuckDB SQL fragments used to build the SQL equivalents of the plans.

The queries favour readability, using plain joins and window functions, and read the input tables
through views of the same names.
"""

from tillstream.plans.defaults import REPORT_DAY

ARRIVAL_COLUMNS = "arrived_at, msg_partition, msg_offset"


def text(json_expr: str, path: str) -> str:
    """Return SQL that extracts a JSON field as a string."""
    return f"json_extract_string({json_expr}, '$.{path}')"


def integer(json_expr: str, path: str) -> str:
    """Return SQL that parses a quoted or unquoted JSON integer, or yields null if invalid."""
    return f"try_cast(regexp_extract({text(json_expr, path)}, '^-?[0-9]+$') AS BIGINT)"


def amount(json_expr: str, path: str) -> str:
    """Return SQL that parses a quoted or unquoted JSON amount, or yields null if invalid."""
    return f"try_cast({text(json_expr, path)} AS DECIMAL(16, 2))::DOUBLE"


def is_object(json_expr: str, path: str) -> str:
    """Return a null-safe SQL predicate that checks whether a JSON field is an object."""
    return f"(json_type({json_expr}, '$.{path}') IS NOT DISTINCT FROM 'OBJECT')"


def day_of(epoch_ms: str) -> str:
    """Return SQL that formats epoch milliseconds as a UTC date."""
    return f"strftime(epoch_ms({epoch_ms}), '%Y-%m-%d')"


def hour_of(epoch_ms: str) -> str:
    """Return SQL that formats epoch milliseconds as a UTC hour."""
    return f"strftime(epoch_ms({epoch_ms}), '%H')"


def is_valid_time(value: str, time_format: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Return a SQL predicate that checks for a valid timestamp in exactly ``time_format``."""
    return (
        f"(strftime(try_strptime({value}, '{time_format}'), '{time_format}') = {value})"
    )


def tokenize_sql(value: str) -> str:
    """Return SQL that tokenizes text into lowercase alphanumeric runs and single Han characters."""
    spaced = rf"regexp_replace(lower({value}), '(\p{{Han}})', ' \1 ', 'g')"
    return rf"regexp_extract_all({spaced}, '[\p{{Han}}\p{{L}}\p{{N}}]+')"


def highlight_sql(value: str, query: str) -> str:
    """Return SQL that wraps tokens matching ``query`` in ``<em>`` tags."""
    pattern = r"\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+|(?s:.)"
    query_tokens = tokenize_sql(f"'{query}'")
    tagged = f"if(list_contains({query_tokens}, lower(piece)), '<em>' || piece || '</em>', piece)"
    return f"array_to_string([{tagged} FOR piece IN regexp_extract_all({value}, '{pattern}')], '')"


def bm25_term_score(
    tf: str, doc_len: str, doc_freq: str, num_docs: str, avg_doc_len: str
) -> str:
    """Return SQL for a single term's contribution to a BM25 score."""
    idf = f"ln(1 + ({num_docs} - {doc_freq} + 0.5) / ({doc_freq} + 0.5))"
    return (
        f"{idf} * 2.2 * {tf} / ({tf} + 1.2 * (0.25 + 0.75 * {doc_len} / {avg_doc_len}))"
    )


BODY = """CASE WHEN json_valid(msg_value) THEN
        CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value::JSON END END"""

RECORDS = f"""records AS (
    SELECT *, {is_object("body", "err")} AS is_error, {is_object("body", "common")} AS has_common,
        has_common AND NOT is_error AND {is_object("body", "page")} AS is_page,
        has_common AND NOT is_error AND {is_object("body", "start")} AS is_start,
        coalesce({integer("body", "ts")}, 0) AS ts
    FROM (SELECT *, {BODY} AS body FROM log_messages)
)"""

DEVICE_COLUMNS = f"""{text("body", "common.mid")} AS mid, {text("body", "common.uid")} AS user_id,
    {text("body", "common.ar")} AS province_id, {text("body", "common.ch")} AS channel,
    {text("body", "common.is_new")} AS is_new, {text("body", "common.md")} AS model,
    {text("body", "common.os")} AS operate_system, {text("body", "common.vc")} AS version_code,
    {text("body", "common.ba")} AS brand"""

PAGE_COLUMNS = f"""{DEVICE_COLUMNS}, {text("body", "page.page_id")} AS page_id,
    {text("body", "page.last_page_id")} AS last_page_id, {text("body", "page.item")} AS page_item,
    {text("body", "page.item_type")} AS page_item_type,
    coalesce({integer("body", "page.during_time")}, 0) AS during_time,
    {text("body", "page.source_type")} AS source_type"""

LOGGED_PAGES = f"""{RECORDS},
logged_pages AS (SELECT {ARRIVAL_COLUMNS}, {PAGE_COLUMNS}, ts FROM records WHERE is_page)"""

ENVELOPES = f"""envelopes AS (
    SELECT {ARRIVAL_COLUMNS}, body IS NULL AS malformed, {text("body", "table")} AS table_name,
        {text("body", "type")} AS change_type,
        CASE change_type WHEN 'insert' THEN 'I' WHEN 'bootstrap-insert' THEN 'I'
            WHEN 'update' THEN 'U' WHEN 'delete' THEN 'D' END AS op,
        CASE WHEN {is_object("body", "data")} THEN json_extract(body, '$.data') END AS data,
        {text("body", "data.id")} AS row_id, {integer("body", "data.id")} AS id,
        row_number() OVER (ORDER BY {ARRIVAL_COLUMNS}) AS turn
    FROM (SELECT *, {BODY} AS body FROM db_messages)
)"""

CHANGES = f"""{ENVELOPES},
changes AS (SELECT * FROM envelopes WHERE op IS NOT NULL AND id IS NOT NULL)"""

ENTRIES = f"""entries AS (
    SELECT *, {day_of("ts")} AS dt, {hour_of("ts")} AS hr
    FROM page_log WHERE mid IS NOT NULL AND last_page_id IS NULL
)"""

FIRST_ENTRIES = f"""{ENTRIES},
first_entries AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, arrival_no) = 1
)"""

DISTINCT_VIEWS = """distinct_views AS (
    SELECT * EXCLUDE (arrival_no, arrived_at), min(arrival_no) AS arrival_no
    FROM page_log GROUP BY ALL
)"""

AGE = f"""CASE WHEN {is_valid_time("birthday", "%Y-%m-%d")} AND birthday <= '{REPORT_DAY}' THEN
    ({REPORT_DAY.replace("-", "")} - replace(birthday, '-', '')::INTEGER) // 10000 END"""

USERS = f"users AS (SELECT id, gender, {AGE} AS age FROM user_info)"

DATED_ORDERS = f"""dated_orders AS (
    SELECT DISTINCT *, create_time[1:10] AS create_date, create_time[12:13] AS create_hour
    FROM order_info WHERE {is_valid_time("create_time")}
)"""

SOLD_LINES = f"""{DATED_ORDERS},
sold_lines AS (
    SELECT DISTINCT l.*, h.create_date, h.user_id, h.province_id
    FROM order_detail l JOIN dated_orders h ON h.id = l.order_id
)"""

WIDE_ORDERS = f"""{DATED_ORDERS}, {USERS},
wide_orders AS (
    SELECT l.id AS detail_id, h.id AS order_id, coalesce(sku_id, 0) AS sku_id,
        coalesce(order_price, 0)::DOUBLE AS order_price, coalesce(sku_num, 0) AS sku_num, sku_name,
        coalesce(COLUMNS('^split_'), 0)::DOUBLE,
        coalesce(h.province_id, 0) AS province_id, order_status, coalesce(h.user_id, 0) AS user_id,
        coalesce(COLUMNS('^(total|activity|coupon|original|feight)_'), 0)::DOUBLE,
        expire_time, refundable_time, l.create_time, operate_time, create_date, create_hour,
        p.name AS province_name, p.area_code AS province_area_code,
        p.iso_3166_2 AS province_3166_2_code, p.iso_code AS province_iso_code,
        u.age AS user_age, u.gender AS user_gender,
        abs(epoch_us(l.arrived_at) - epoch_us(h.arrived_at)) <= 86400000000 AS met_in_time
    FROM (SELECT DISTINCT * FROM order_detail) l
    JOIN dated_orders h ON h.id = l.order_id
    LEFT JOIN users u ON u.id = h.user_id
    LEFT JOIN base_province p ON p.id = h.province_id
)"""
