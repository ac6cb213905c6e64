"""Tests for plans on small inputs with hand-computed results. Malformed messages are synthetic."""

from decimal import Decimal

from tests.parallel import side_by_side
from tests.rows import (
    timestamp_at,
    make_cdc_message,
    make_order_header,
    make_order_line,
    make_message,
    epoch_ms_at,
    values,
    view,
)
from tillstream.plans import app_log, changes, orders, profiles, sales

pytestmark = side_by_side


def test_cart_item_is_abandoned_unless_removed_or_followed_by_payment(spark, data):
    def make_action_message(mid, minute, page="product", **actions):
        action_events = [
            {
                "action_id": action,
                "item": item,
                "item_type": "sku_id",
                "ts": epoch_ms_at(minutes=minute),
            }
            for action, item in actions.items()
        ]
        sections = {
            "common": {"mid": mid},
            "page": {"page_id": page},
            "actions": action_events,
        }
        return make_message({**sections, "ts": epoch_ms_at(minutes=minute)})

    non_buyer_messages = [
        make_action_message("a", 1, cart_add="1"),
        make_action_message("a", 2, cart_add="2", cart_remove="1"),
    ]
    buyer_messages = [
        make_action_message("b", 1, cart_add="3"),
        make_action_message("b", 2, "payment"),
        make_action_message("b", 3, cart_add="4"),
    ]
    abandoned_df = app_log.abandoned_cart_items(
        spark, data.deliver(log_messages=non_buyer_messages + buyer_messages)
    )
    assert values(abandoned_df) == [
        ("a", "2", epoch_ms_at(minutes=2)),
        ("b", "4", epoch_ms_at(minutes=3)),
    ]


def test_order_lines_are_bucketed_by_smallest_matching_join_window(spark, data):
    lines = [
        make_order_line(
            line_id,
            1,
            arrived_at=timestamp_at(seconds=delay),
            split_total_amount=Decimal(line_id),
        )
        for line_id, delay in enumerate([-5, 5, 6, 400_000], 1)
    ]
    data.deliver(
        order_info=[make_order_header(1), make_order_header(1)],
        order_detail=[*lines, lines[0], make_order_line(9, 2)],
    )
    assert values(orders.order_pairing_waits(spark, data.path)) == [
        (None, 1, 0, 4.0, 1.0),
        (5, 2, 1, 3.0, 0.5),
        (60, 1, 0, 3.0, 0.75),
    ]


def test_revenue_is_split_by_latest_order_status(spark, data):
    def make_order_change(operation, amount, status):
        fields = {"id": amount, "total_amount": amount, "order_status": status}
        return make_cdc_message(
            "order_info", operation, create_time="2024-01-15 09:00:00", **fields
        )

    inserts = [
        make_order_change("insert", amount, "unpaid") for amount in (1, 2, 4, 8, 16)
    ]
    status_updates = [(2, "paid"), (4, "cancelled"), (8, "paid"), (8, "refunded")]
    later_changes = [
        *(make_order_change("update", *update) for update in status_updates),
        make_order_change("delete", 16, "unpaid"),
    ]
    revenue_df = orders.net_revenue_by_day(
        spark, data.deliver(db_messages=inserts + later_changes)
    )
    assert revenue_df.columns[2:] == [
        "ordered",
        "earned",
        "unpaid",
        "cancelled",
        "refunded",
    ]
    assert values(revenue_df) == [("2024-01-15", 4, 15.0, 2.0, 1.0, 4.0, 8.0)]


def test_field_profile_traverses_deeply_nested_arrays_and_objects(spark, data):
    nested_payload = {"err": {"a": {"b": [{"c": [[{"d": {"e": None}}]]}]}}}
    displays_payload = {"displays": [{"pos_id": 1}, {"pos_id": "2"}, {"pos_id": 3.5}]}
    messages = [
        make_message(nested_payload),
        make_message(nested_payload, arrived_at=timestamp_at(hours=1)),
        make_message(displays_payload),
        make_message("[1]"),
    ]
    profile_df = profiles.message_field_profile(
        spark, data.deliver(log_messages=messages)
    )
    assert values(profile_df, "path", "json_type", "occurrences") == [
        ("displays", "array", 1),
        ("displays[]", "object", 3),
        ("displays[].pos_id", "number", 2),
        ("displays[].pos_id", "string", 1),
        ("err", "object", 2),
        ("err.a", "object", 2),
        ("err.a.b", "array", 2),
        ("err.a.b[]", "object", 2),
        ("err.a.b[].c", "array", 2),
        ("err.a.b[].c[]", "array", 2),
        ("err.a.b[].c[][]", "object", 2),
        ("err.a.b[].c[][].d", "object", 2),
        ("err.a.b[].c[][].d.e", "null", 2),
    ]
    deepest_field_df = profile_df.filter("json_type = 'null'")
    assert values(deepest_field_df, "first_seen_ms", "last_seen_ms") == [
        (epoch_ms_at(), epoch_ms_at(hours=1))
    ]


def test_hot_key_share_threshold_is_inclusive(spark, data):
    view_keys = zip("aabc", [None, None, None, "1"], "wxyz")
    data.deliver(
        page_log=[
            view(mid, epoch_ms_at(), user_id=user_id, page_item=item)
            for mid, user_id, item in view_keys
        ]
    )
    assert values(profiles.hot_keys(spark, data.path, share=0.5)) == [
        ("page_log", "mid", "a", 2, 0.5),
        ("page_log", "user_id", None, 3, 0.75),
    ]


def test_sales_can_be_bucketed_by_buyer_attribute(spark, data):
    line_fields = {"sku_name": "Tea", "split_total_amount": Decimal(2)}
    data.deliver(
        user_info=[
            {"id": 1, "birthday": "2000-01-15"},
            {"id": 2, "birthday": "2000-01-16"},
        ],
        order_info=[make_order_header(i, user_id=i) for i in (1, 2, 3)],
        order_detail=[
            make_order_line(line_id, order_id, **line_fields)
            for line_id, order_id in enumerate([1, 1, 2, 3])
        ],
    )
    buckets_df = sales.item_amount_top_buckets(
        spark, data.path, "tea", field="user_age"
    )
    assert values(buckets_df) == [(1, 24, 2, 4.0), (2, 23, 1, 2.0)]


def test_json_with_trailing_content_is_malformed(spark, data):
    valid_json = '{"common": {}, "page": {}, "table": "sku", "type": "insert", "data": {"id": 1}}'
    malformed_messages = [
        make_message(valid_json + suffix)
        for suffix in (',"x":1', ',"whole":true}garbage', ",{}", "]}")
    ]
    routes = [{"table_name": "sku", "kind": "fact"}]
    data.deliver(
        log_messages=malformed_messages,
        db_messages=malformed_messages,
        route_config=routes,
    )
    assert values(app_log.log_pages(spark, data.path)) == []
    assert (
        values(app_log.log_split_stream(spark, data.path), "destination")
        == ["REJECTS"] * 4
    )
    assert values(changes.change_route_stream(spark, data.path)) == []


def test_float_is_not_parsed_as_integer_regardless_of_other_fields(spark, data):
    payload = {"common": {}, "page": {"during_time": 12.0}, "ts": 7}
    data.deliver(
        log_messages=[make_message(payload), make_message({**payload, "err": "x"})]
    )
    assert values(app_log.log_pages(spark, data.path), "during_time", "ts") == [
        (0, 7),
        (0, 7),
    ]


def test_error_and_cdc_payloads_preserve_numbers_beyond_double_precision(spark, data):
    payload = '{"id":1,"fine":1.2345678901234567891e5,"huge":[1e400]}'
    data.deliver(
        log_messages=[make_message(f'{{"err": {payload}}}')],
        db_messages=[
            make_message(f'{{"table": "sku", "type": "insert", "data": {payload}}}')
        ],
        route_config=[{"table_name": "sku", "kind": "fact"}],
    )
    assert values(app_log.log_errors(spark, data.path), "err") == [payload]
    assert values(changes.change_route_stream(spark, data.path), "data") == [payload]
