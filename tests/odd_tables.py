"""Generate small input tables with a high proportion of edge cases.

All data is synthetic, and the malformed messages are intentional. Values are sampled from short
lists so that ties, duplicates and boundary values occur often. Keys are skewed: the first key of
each entity type accounts for about a third of the rows. Every table is in arrival order.
"""

import json
from datetime import timedelta
from decimal import Decimal
from operator import itemgetter
from random import Random

from tests.rows import timestamp_at, epoch_ms_at

DEVICES = ["mid_0"] * 5 + [
    "mid_1",
    "MID_1",
    "mid_2",
    "mid_3",
    "mid_4",
    "mid_5",
    "7",
    "",
    None,
]
USER_IDS = [7] * 5 + [0, 1, 2, 3, 4, 5, 6, 8, 9, 10, 404, None]
PROVINCE_IDS = [1, 1, 2, 3, 0, 99, None]
PAGES = [
    "home",
    "product",
    "product",
    "product",
    "cart",
    "checkout",
    "payment",
    "search",
    "",
    None,
]
CHANNELS = ["web", "web", "Web", "扫码", "", None]
KEYWORDS = [
    "Zuvo 手机",
    " zuvo　手机 ",
    "ZUVO",
    "手机壳",
    "café",
    "case 12",
    "?!",
    " ",
    "",
    None,
]
PRODUCT_NAMES = [
    "Zuvo 手机",
    "ZUVO-zuvo手机 手机壳 12",
    "机手 zuvo case",
    "Zuvo2 手机",
    "Ｚｕｖｏ 手机",
    "Café 📱 Zuvo 手机 <b>",
    "plain case " * 90 + "Zuvo 手机",
    "---",
    "",
    None,
]
AMOUNTS = [
    Decimal(text) for text in ("0.10", "0.20", "19.99", "-5.00", "99999999.99")
] + [None]
BIRTHDAYS = [
    "2004-01-15",
    "2004-01-16",
    "1994-01-15",
    "1994-01-16",
    "2000-02-29",
    "2001-02-29",
    "2024-01-15",
    "2024-01-16",
    "1990-1-5",
    "",
    None,
]
GENDERS = ["F", "F", "M", "M", "f", "U", "", None]
INVALID_TIMESTAMPS = [
    "0000-00-00 00:00:00",
    "2024-01-15 24:00:00",
    "2024-01-15T09:00",
    "2024-01-15",
    None,
]
MALFORMED_MESSAGES = [
    None,
    "",
    "null",
    "7",
    '"text"',
    '[{"common": {}, "page": {}}]',
    '{"common": {"mid": "cut off"}, "err": {"msg": "',
    '{"common": {}, "page": {}} and more',
    '{"common": {}, "page": {}}{"common": {}}',
    "{'common': {}, 'page': {}}",
    "{}",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    headers, lines = _random_orders(rng)
    return {
        "page_log": _random_page_views(rng),
        "log_messages": _make_topic_messages(
            rng, "ODS_BASE_LOG", [_random_log_record(rng) for _ in range(300)]
        ),
        "db_messages": _make_topic_messages(
            rng, "ODS_BASE_DB_M", [_random_cdc_record(rng, i) for i in range(600)]
        ),
        "order_info": headers,
        "order_detail": lines,
        "user_info": [
            {"id": user_id, "gender": rng.choice(GENDERS), "birthday": birthday}
            for user_id, birthday in enumerate(BIRTHDAYS)
        ],
        "base_province": [
            {"id": 0, "name": "Nowhere"},
            {
                "id": 1,
                "name": "北屿",
                "iso_code": "X-1",
                "iso_3166_2": "X-A",
                "area_code": "010",
            },
            {"id": 2, "name": "北屿", "iso_code": "X-2"},
            {"id": 3},
        ],
        "route_config": [
            {"table_name": table, "kind": kind}
            for kind, tables in {
                "fact": ["order_info", "order_detail", "sku_info", "refund_info"],
                "dim": ["user_info", "base_province", "sku_info", "Cart_Info"],
                "other": ["cart_info"],
            }.items()
            for table in tables
        ],
        "saved_offsets": [
            {
                "group_id": group,
                "topic": topic,
                "msg_partition": partition,
                "next_offset": offset,
            }
            for group, topic, partition, offset in [
                ("ODS_BASE_LOG_GROUP", "ODS_BASE_LOG", 0, 31),
                ("ODS_BASE_LOG_GROUP", "ODS_BASE_LOG", 1, 0),
                ("ODS_BASE_LOG_GROUP", "ODS_BASE_LOG", 9, 5),
                ("ODS_BASE_LOG_GROUP", "ods_base_log", 2, 0),
                ("AUDIT", "ODS_BASE_LOG", 2, 0),
                ("AUDIT", "ODS_BASE_DB_M", 1, 10**12),
            ]
        ],
        "movies": [
            {"id": str(movie_id), **_random_movie(rng)} for movie_id in range(25)
        ],
        "movie_requests": [_random_request(rng, 3 * i) for i in range(240)],
    }


def _as_text(number: int | None) -> str | None:
    return None if number is None else str(number)


def _random_timestamp_ms(rng: Random) -> int:
    if rng.random() < 0.05:
        return rng.choice([0, 0, -1, 1, epoch_ms_at(days=9000)])
    return epoch_ms_at(
        days=rng.choice([-6, -1, 0, 0, 1]),
        minutes=rng.choice([0, 0, 1, 2, 30, 60, 90, 750, 1410, 1439]),
        milliseconds=rng.choice([0, 0, 0, 1, 59_999]),
    )


def _random_page_views(rng: Random) -> list[dict]:
    views = []
    for i in range(700):
        page = rng.choice(PAGES)
        item_type = {"product": "sku_id", "search": "keyword"}.get(page) or rng.choice(
            ["keyword", "sku_id", None, None]
        )
        items = (
            KEYWORDS
            if item_type == "keyword"
            else ["1", "1", "2", "3", "10", "é", "", None]
        )
        page_view = {
            "mid": rng.choice(DEVICES),
            "user_id": rng.choice([*map(_as_text, USER_IDS), "007", ""]),
            "province_id": _as_text(rng.choice(PROVINCE_IDS)),
            "channel": rng.choice(CHANNELS),
            "is_new": rng.choice(["1", "1", "0", " 1", None]),
            "brand": rng.choice(["Zuvo", None]),
            "model": rng.choice(["Zuvo", None]),
            "page_id": page,
            "last_page_id": rng.choice(["home", "product", "", None, None]),
            "page_item": rng.choice(items),
            "page_item_type": item_type,
            "source_type": rng.choice(["query", ""]),
            "during_time": rng.choice([0, 5, 700, 86_400_000]),
            "ts": _random_timestamp_ms(rng),
        }
        if views and rng.random() < 0.2:
            earlier_view = rng.choice(views)
            near_duplicate = {
                **earlier_view,
                "brand": earlier_view["model"],
                "model": earlier_view["brand"],
            }
            page_view = rng.choice([earlier_view, earlier_view, near_duplicate])
        arrival = {
            "arrival_no": 2 * i,
            "arrived_at": timestamp_at(days=-1, minutes=12 * (i // 2)),
        }
        views.append({**page_view, **arrival})
    return views


def _random_number_format(rng: Random, number: int | None) -> object:
    """Simulate an inconsistent producer: return the number, its string form, "n/a" or None."""
    return rng.choice([number] * 12 + [_as_text(number)] * 4 + ["n/a", None])


def _drop_random_fields(rng: Random, **fields: object) -> dict:
    return {name: value for name, value in fields.items() if rng.random() < 0.92}


def _random_log_record(rng: Random) -> dict:
    def make_item() -> dict:
        return _drop_random_fields(
            rng, item=rng.choice(["1", 1, "2", None]), item_type="sku_id"
        )

    def make_display() -> dict:
        placement = _drop_random_fields(
            rng, display_type="query", pos_id=_random_number_format(rng, 2), order=1
        )
        return {**make_item(), **placement}

    def make_action() -> dict:
        action = {
            **make_item(),
            "action_id": rng.choice(["click", "cart_add", "cart_remove"]),
        }
        return {**action, "ts": _random_number_format(rng, _random_timestamp_ms(rng))}

    common = _drop_random_fields(
        rng,
        mid=rng.choice(DEVICES),
        uid=_random_number_format(rng, rng.choice(USER_IDS)),
        ar=_random_number_format(rng, rng.choice(PROVINCE_IDS)),
        ch=rng.choice(CHANNELS),
        vc=rng.choice(["v1", "v2"]),
        os='Tarn\n"9"',
    )
    page = _drop_random_fields(
        rng,
        page_id=rng.choice(PAGES),
        last_page_id=rng.choice(["home", "", None, None]),
        source_type="query",
        during_time=rng.choice([_random_number_format(rng, 40), 1.5, 2**70]),
        **make_item(),
    )
    start = _drop_random_fields(
        rng,
        entry="icon",
        open_ad_id=_random_number_format(rng, 3),
        loading_time=_random_number_format(rng, rng.randrange(3)),
        open_ad_skip_ms=_random_number_format(rng, rng.randrange(2)),
    )
    array_edge_cases = rng.sample(
        [
            [],
            None,
            "none",
            make_display(),
            [None, 5, {}, make_display(), make_action()],
        ],
        2,
    )
    error = {"code": 2**62 + 1, "at": [0.25, None, {"file": "汉\t"}], "err": None}
    return _drop_random_fields(
        rng,
        common=rng.choice([common] * 12 + [{}, "text", [], None]),
        page=rng.choice([page] * 8 + [{}, 5, None]),
        displays=rng.choice(
            [
                [make_display() for _ in range(3)],
                [make_display()] * 2,
                *array_edge_cases,
            ]
        ),
        actions=rng.choice(
            [
                [make_action(), make_action()],
                [make_action()] * 2,
                [make_action()],
                *array_edge_cases,
            ]
        ),
        start=rng.choice([start, start, {}, None, None, None]),
        err=rng.choice([None] * 16 + [{}, error, error, "text", [error]]),
        ts=_random_number_format(rng, _random_timestamp_ms(rng)),
        extra={"err": {"nested": True}},
    )


def _random_create_time(rng: Random) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(INVALID_TIMESTAMPS)
    day = rng.choice(
        ["2024-01-09", "2024-01-14", "2024-01-15", "2024-01-15", "2024-01-16"]
    )
    return f"{day} {rng.choice(['00:00:00', '00:30:00', '12:30:00', '23:59:59'])}"


def _random_cdc_record(rng: Random, number: int) -> dict:
    # Most CDC events for an order arrive close together; the rest can be much earlier or later.
    order_id = rng.choice(
        [0, number // 12, number // 12, number // 12, rng.randrange(50)]
    )
    amount = rng.choice([19.99, "0.10", 3, "n/a", None])
    row_by_table = {
        "order_info": {
            "id": order_id,
            "user_id": _random_number_format(rng, rng.choice(USER_IDS)),
            "province_id": rng.choice(PROVINCE_IDS),
            "order_status": rng.choice(
                ["unpaid"] * 4 + ["paid", "cancelled", "shipped", None]
            ),
            "total_amount": amount,
            "create_time": _random_create_time(rng),
        },
        "order_detail": {
            "id": rng.randrange(150),
            "order_id": _random_number_format(rng, order_id),
            "sku_name": rng.choice(PRODUCT_NAMES),
            "split_total_amount": amount,
        },
        "user_info": {
            "id": rng.choice([*USER_IDS, 11, 2**63 - 1]),
            "gender": rng.choice(["F", "M", None]),
            "birthday": rng.choice(["2000-02-29", None]),
        },
        "base_province": {"id": rng.choice(PROVINCE_IDS), "name": f"renamed {number}"},
        "sku_info": {"id": rng.choice([1, 2, "a/b=c", ""]), "barcode": 2**62 + number},
    }
    table = rng.choice(
        [*row_by_table, *["order_info", "order_detail"] * 2, "order_info", "user_info"]
    )
    data = _drop_random_fields(
        rng,
        **{
            **row_by_table[table],
            "id": _random_number_format(rng, row_by_table[table]["id"]),
        },
    )
    change_types = (
        ["insert"] * 7 + ["update"] * 4 + ["bootstrap-insert", "delete", "INSERT", None]
    )
    return {
        "table": rng.choice([table] * 20 + [table.title(), "cart_info", None]),
        "type": rng.choice(change_types),
        "data": rng.choice([data] * 30 + [None, "text", [data]]),
    }


def _make_topic_messages(rng: Random, topic: str, records: list[dict]) -> list[dict]:
    messages = []
    offsets = {}
    arrived_at = timestamp_at(days=-1)
    for record in records:
        json_options = {
            "ensure_ascii": rng.random() < 0.5,
            "indent": rng.choice([None, None, 1]),
        }
        payload = json.dumps(record, **json_options)
        if rng.random() < 0.1:
            # Unicode-escape the first letter of some names; the parsed JSON is unchanged.
            for name in (
                "err",
                "start",
                "displays",
                "actions",
                "order_info",
                "user_info",
            ):
                payload = payload.replace(
                    f'"{name}"', f'"\\u{ord(name[0]):04x}{name[1:]}"'
                )
        duplicate_payload = messages[-1]["msg_value"] if messages else payload
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] = offsets.get(partition, 0) + rng.choice([1, 2])
        step_minutes = rng.choice([0, 1, 1, 2]) * 3000 // len(records)
        arrived_at += timedelta(
            minutes=step_minutes, microseconds=rng.choice([0] * 9 + [1])
        )
        messages.append(
            {
                "topic": topic,
                "msg_partition": partition,
                "msg_offset": offsets[partition],
                "msg_key": rng.choice(["key", None]),
                "msg_value": rng.choice(
                    [payload] * 10 + [duplicate_payload, rng.choice(MALFORMED_MESSAGES)]
                ),
                "arrived_at": arrived_at,
            }
        )
    return messages


def _random_orders(rng: Random) -> tuple[list[dict], list[dict]]:
    headers = [
        {
            "id": order_id,
            "user_id": rng.choice(USER_IDS),
            "province_id": rng.choice(PROVINCE_IDS),
            "order_status": rng.choice(["unpaid", None]),
            "total_amount": rng.choice(AMOUNTS),
            "original_total_amount": rng.choice(AMOUNTS),
            "feight_fee": rng.choice(AMOUNTS),
            "create_time": (
                _random_create_time(rng) if order_id else "2024-01-15 09:00:00"
            ),
            "arrived_at": timestamp_at(hours=rng.randrange(-40, 60)),
        }
        for order_id in range(90)
    ]
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    lines = []
    for detail_id in range(300):
        order = headers[rng.choice([0, rng.randrange(80), rng.randrange(80)])]
        arrival_lag = rng.choice(
            [timedelta()] * 5
            + [day, -day, day + microsecond, -day - microsecond, day / 3]
        )
        lines.append(
            {
                "id": detail_id,
                "order_id": rng.choice([order["id"]] * 15 + [404, None]),
                "sku_id": rng.choice([1, 1, 1, 2, 2, 3, 10, rng.randrange(30), None]),
                "sku_name": rng.choice(PRODUCT_NAMES),
                "sku_num": rng.choice([1, 2, None]),
                "order_price": rng.choice(AMOUNTS),
                "split_total_amount": rng.choice(AMOUNTS),
                "create_time": _random_create_time(rng),
                "arrived_at": order["arrived_at"] + arrival_lag,
            }
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        duplicates = rng.choices(rows, k=20) + rows[:1] * 30
        return sorted(rows + duplicates, key=itemgetter("arrived_at"))

    return add_duplicates(headers), add_duplicates(lines)


def _random_movie(rng: Random) -> dict:
    actors = [
        {"name": name} for name in ("Ana", "Ana", "ana", "Ana ", "鹭", "", None)
    ] + [None]
    return {
        "movie_name": rng.choice(["未定名", "未定名 ", "北屿渡", None]),
        "name": rng.choice(["Red-sea RED", "redder seas", "The Sea海", "", None]),
        "score": rng.choice([4.9, 5.0, 9.5, 9.5, None]),
        "actor_list": rng.choice(
            [rng.sample(actors, 3), rng.sample(actors, 1), [], None]
        ),
    }


def _random_request(rng: Random, request_no: int) -> dict:
    movie_id = rng.choice(
        ["0", "0", *(str(rng.randrange(35)) for _ in range(4)), "", None]
    )
    op = rng.choice(
        ["put", "post", "update", "update", "update", "delete", "get", "PUT"]
    )
    return {"request_no": request_no, "op": op, "id": movie_id, **_random_movie(rng)}
