"""Test streaming behaviour across micro-batches and side outputs. Malformed input is synthetic."""

import json
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest

from tests.compare import (
    assert_same_rows,
    assert_same_table,
    canonical_json,
    run_duckdb_query,
)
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
from tillstream import services
from tillstream.plans import app_log_sql, changes, daily_active, movies, orders, traffic
from tillstream.plans.app_log import (
    log_split_stream,
    log_starts,
    log_topics_stream,
    read_from_saved_offsets,
)
from tillstream.sources.catalog import stream_backlog, stream_table
from tillstream.streaming.change_router import (
    RouterOutput,
    RoutingConfigStore,
    create_routing_table,
    start_change_router,
)
from tillstream.streaming.daily_active import STAGES, FirstArrivals
from tillstream.streaming.document_edits import DocumentCollection
from tillstream.streaming.log_split import event_tables
from tillstream.streaming.order_join import ExpiredOrders, start_expired_orders
from tillstream.streaming.progress import monitor_jobs
from tillstream.streaming.runner import AVAILABLE_NOW
from tillstream.warehouse import app_log
from tillstream.warehouse.orders import OrderTables

pytestmark = side_by_side

ZERO_INTERVAL = "0 seconds"
EVENT_SQL_BY_TOPIC = {
    app_log.PAGE_TOPIC: app_log_sql.LOG_PAGES,
    app_log.DISPLAY_TOPIC: app_log_sql.LOG_DISPLAYS,
    app_log.ACTION_TOPIC: app_log_sql.LOG_ACTIONS,
    app_log.START_TOPIC: app_log_sql.LOG_STARTS,
    app_log.ERROR_TOPIC: app_log_sql.LOG_ERRORS,
    app_log.REJECTS: app_log_sql.LOG_REJECTS,
}


@contextmanager
def running(job):
    """Yield a function that blocks until all available input is processed. Stop the job on exit."""

    def process_available():
        # The first call can return early if a poll listed the directory just before new files landed.
        job.processAllAvailable()
        job.processAllAvailable()

    try:
        yield process_available
    finally:
        job.stop()


def test_published_json_events_match_reference_rows(spark, odd_dir):
    def normalize_event(topic, fields):
        non_null_fields = {
            name: value for name, value in fields.items() if value is not None
        }
        if "err" in non_null_fields:
            non_null_fields["err"] = canonical_json(non_null_fields["err"])
        return topic, sorted(non_null_fields.items())

    published = [
        normalize_event(
            topic,
            {"msg_partition": partition, "msg_offset": offset, **json.loads(value)},
        )
        for partition, offset, topic, _, value in log_topics_stream(
            spark, odd_dir
        ).collect()
    ]
    expected = [
        normalize_event(topic, {"sourceType": row.pop("source_type", None), **row})
        for topic, sql in EVENT_SQL_BY_TOPIC.items()
        for row in run_duckdb_query(sql, odd_dir).to_pylist()
    ]
    assert_same_rows(published, expected)


def test_log_split_writes_event_tables_with_all_columns(spark, odd_dir, output):
    log_split_stream(spark, odd_dir, output)
    for name, table in event_tables(spark, output).items():
        assert_same_table(
            table.read().toArrow(), run_duckdb_query(EVENT_SQL_BY_TOPIC[name], odd_dir)
        )


def test_router_quarantines_invalid_changes_with_payload_and_reason(
    spark, data, output
):
    no_id = make_cdc_message("sku", "insert", name="nameless")
    no_data = make_message({"table": "sku", "type": "update", "data": []})
    dropped = [
        make_message({"table": "sku", "type": "bootstrap-start"}),
        make_cdc_message("Sku", "insert", id=1),
    ]
    data.deliver(
        db_messages=[make_message("{"), no_data, no_id, *dropped],
        route_config=[{"table_name": "sku", "kind": kind} for kind in ("fact", "dim")],
    )
    routed_df = changes.change_route_stream(spark, data.path, output)
    assert values(routed_df, "destination", "row_id") == [("DWD_SKU_I", None)]
    assert values(RouterOutput(spark, output).quarantine.read(), "reason", "raw") == [
        ("malformed", "{"),
        ("no_data", no_data["msg_value"]),
        ("no_id", no_id["msg_value"]),
    ]


def test_out_of_order_backlog_is_routed_in_bounded_batches(
    spark, file_by_file, data, output
):
    for hour in (2, 3, 1):
        data.deliver(
            db_messages=[
                make_cdc_message(
                    "sku", "update", timestamp_at(hours=hour), id=1, hour=hour
                )
            ]
        )
    backlog = stream_backlog(file_by_file, data.path, "db_messages")
    routes_df = create_routing_table(spark, ("sku", "dim"))
    router_output = RouterOutput(spark, output)
    router = start_change_router(
        backlog, lambda: routes_df, router_output, f"{output}/state", AVAILABLE_NOW
    )
    assert sum(report.input_rows > 0 for report in monitor_jobs(router)) == 3
    assert [
        json.loads(payload)["hour"]
        for payload in values(router_output.dimensions.read(), "msg_value")
    ] == [3]


def test_running_router_applies_config_changes_in_next_batch(spark, data, output):
    config_store = RoutingConfigStore(spark, f"{output}/routes")
    router_output = RouterOutput(spark, output)
    config_store.add(create_routing_table(spark, ("sku", "fact")))
    messages = stream_table(spark, data.path, "db_messages")
    router = start_change_router(
        messages,
        config_store.read,
        router_output,
        f"{output}/checkpoint",
        ZERO_INTERVAL,
    )
    with running(router) as process_available:
        data.deliver(
            db_messages=[
                make_cdc_message(table, "insert", id=1) for table in ("sku", "cart")
            ]
        )
        process_available()
        config_store.add(create_routing_table(spark, ("cart", "fact")))
        config_store.remove(create_routing_table(spark, ("sku", "fact")))
        data.deliver(
            db_messages=[
                make_cdc_message(table, "insert", id=2) for table in ("sku", "cart")
            ]
        )
        process_available()
    published = values(router_output.facts.read(), "topic", "msg_key")
    assert published == [("DWD_CART_I", "2"), ("DWD_SKU_I", "1")]


@pytest.mark.parametrize(
    ("apply_deletes", "kept"), [(False, ["1", "2"]), (True, ["2"])]
)
def test_dimension_deletes_are_applied_only_when_enabled(
    spark, data, output, apply_deletes, kept
):
    data.deliver(route_config=[{"table_name": "sku", "kind": "dim"}])
    paths = (
        data.table("db_messages"),
        data.table("route_config"),
        output,
        f"{output}/checkpoint",
    )
    for op, sku_ids in (("insert", [1, 2]), ("delete", [1])):
        data.deliver(
            db_messages=[make_cdc_message("sku", op, id=sku_id) for sku_id in sku_ids]
        )
        services.route_changes(
            spark, *paths, AVAILABLE_NOW, apply_deletes
        ).awaitTermination()
    assert values(RouterOutput(spark, output).dimensions.read(), "msg_key") == kept


@pytest.mark.parametrize(("topic", "read"), [(None, ["APP", "WEB"]), ("WEB", ["WEB"])])
def test_consumer_group_reads_given_topic_or_all_with_saved_offsets(
    spark, data, topic, read
):
    start_offset = {"group_id": "shop", "msg_partition": 0, "next_offset": 0}
    data.deliver(
        log_messages=[make_message("", topic=name) for name in ("APP", "WEB", "OTHER")],
        saved_offsets=[{**start_offset, "topic": name} for name in ("APP", "WEB")],
    )
    assert (
        values(read_from_saved_offsets(spark, data.path, topic, "shop"), "topic")
        == read
    )


def test_require_page_excludes_launches_without_page(spark, data):
    launch = {"common": {}, "start": {}}
    data.deliver(
        log_messages=[make_message(launch), make_message({**launch, "page": {}})]
    )
    assert values(log_starts(spark, data.path, require_page=True), "has_page") == [True]


def test_plain_routing_table_is_read_only(spark, data):
    data.deliver(route_config=[{"table_name": "sku", "kind": "dim"}])
    config_store = RoutingConfigStore(spark, data.table("route_config"))
    assert values(config_store.read()) == [("sku", "dim")]
    with pytest.raises(ValueError):
        config_store.add(create_routing_table(spark, ("cart", "fact")))


def test_each_batch_uses_current_dimension_snapshot(spark, data, output):
    def run_stream():
        dau_df = daily_active.dau_table_stream(spark, data.path, output=output)
        return values(dau_df, "mid", "hr", "user_gender")

    data.deliver(
        page_log=[view(mid, epoch_ms_at(hours=9), user_id="1") for mid in "ab"]
    )
    assert run_stream() == [("a", "09", None), ("b", "09", None)]
    data.deliver(
        user_info=[{"id": 1, "gender": "F"}],
        page_log=[
            view("a", epoch_ms_at(hours=9), user_id="1"),
            view("b", epoch_ms_at(hours=8), user_id="1"),
        ],
    )
    assert run_stream() == [("a", "09", None), ("b", "08", "F")]


def test_stage_counts_are_reported_for_every_batch(spark, data, output):
    first_batch = [
        view("a", epoch_ms_at()),
        view("a", epoch_ms_at()),
        view(None, epoch_ms_at()),
        view("b", epoch_ms_at(), last_page_id=""),
    ]
    for views in (first_batch, [view("a", epoch_ms_at()), view("b", epoch_ms_at())]):
        daily_active.dau_stage_counts(spark, data.deliver(page_log=views), output)
        daily_active.dau_table_stream(spark, data.path, output=f"{output}/kept")
    table_counts_df = services.read_daily_active_stage_counts(
        spark, f"{output}/kept/daily_active"
    )
    for counts_df in (
        FirstArrivals(spark, output).stage_counts.read(),
        table_counts_df,
    ):
        assert [row[1:] for row in values(counts_df, "batch", *STAGES)] == [
            (4, 3, 1),
            (2, 2, 1),
        ]


def test_order_join_buffers_both_sides_across_restarts(spark, data, output):
    def run_stream():
        return values(
            orders.order_wide_stream(spark, data.path, output=output), "detail_id"
        )

    invalid_header = make_order_header(4, create_time="0000-00-00 00:00:00")
    data.deliver(
        order_info=[make_order_header(1), invalid_header],
        order_detail=[make_order_line(20, 2), make_order_line(40, 4)],
    )
    assert run_stream() == []
    on_time = timestamp_at(hours=24)
    too_late = timestamp_at(hours=24, microseconds=1)
    data.deliver(
        order_info=[make_order_header(2, arrived_at=on_time), invalid_header],
        order_detail=[
            make_order_line(10, 1, arrived_at=on_time),
            make_order_line(11, 1, arrived_at=too_late),
        ],
    )
    assert run_stream() == [10, 20]
    quarantine_df = OrderTables(spark, output).quarantine.read()
    assert values(quarantine_df, "id", "reason") == [(4, "invalid_create_time")]
    backfilled_df = orders.order_wide_backfill(spark, data.path, output=output)
    assert values(backfilled_df, "detail_id") == [10, 11, 20]


def test_unmatched_rows_expire_only_after_both_watermarks_pass(spark, data, output):
    expired_orders = ExpiredOrders(spark, output)
    later_arrival = timestamp_at(days=3)
    streams = (
        stream_table(spark, data.path, name) for name in ("order_info", "order_detail")
    )
    data.deliver(
        order_info=[
            make_order_header(1),
            make_order_header(2, arrived_at=later_arrival),
        ],
        order_detail=[make_order_line(10, None)],
    )
    job = start_expired_orders(
        *streams, expired_orders, f"{output}/state", ZERO_INTERVAL, disorder_hours=1
    )
    with running(job) as process_available:
        process_available()
        assert values(expired_orders.rows.read(), "row_id") == []
        data.deliver(order_detail=[make_order_line(30, 3, arrived_at=later_arrival)])
        process_available()
    assert values(expired_orders.rows.read(), "row_id") == [1, 10]


def test_unpaid_alert_fires_after_deadline_and_persists_after_late_payment(
    spark, data, output
):
    def ingest_and_get_alerts(*messages):
        data.deliver(db_messages=messages)
        return values(
            orders.unpaid_order_alerts_stream(spark, data.path, output), "order_id"
        )

    def make_payment(order_id, paid_at):
        return make_cdc_message(
            "order_info", "update", paid_at, id=order_id, order_status="paid"
        )

    deadline = timestamp_at(minutes=30)
    inserts = [
        make_cdc_message("order_info", "insert", id=order_id, order_status="unpaid")
        for order_id in (1, 2)
    ]
    assert (
        ingest_and_get_alerts(*inserts, make_message(None, arrived_at=deadline)) == []
    )
    assert ingest_and_get_alerts(
        make_payment(1, deadline), make_payment(2, deadline + timedelta(microseconds=1))
    ) == [2]


def test_late_view_merges_two_sessions_across_midnight(spark, data, output):
    def ingest_and_get_sessions(*minutes):
        data.deliver(
            page_log=[view("a", epoch_ms_at(minutes=minute)) for minute in minutes]
        )
        return values(
            traffic.device_sessions_stream(spark, data.path, output),
            "start_ts",
            "views",
        )

    assert ingest_and_get_sessions(-30, 30) == [
        (epoch_ms_at(minutes=-30), 1),
        (epoch_ms_at(minutes=30), 1),
    ]
    assert ingest_and_get_sessions(0, 30) == [(epoch_ms_at(minutes=-30), 3)]


def test_late_view_is_merged_into_multi_day_session(spark, data, output):
    for minutes in (range(0, 5000, 25), [1]):
        data.deliver(
            page_log=[view("a", epoch_ms_at(minutes=minute)) for minute in minutes]
        )
        sessions_df = traffic.device_sessions_stream(spark, data.path, output)
    assert values(sessions_df, "views") == [201]


@pytest.mark.parametrize(
    "plan",
    [
        orders.order_wide_stream,
        daily_active.dau_table_stream,
        traffic.page_traffic_windows_stream,
        traffic.trending_products_stream,
        traffic.device_sessions_stream,
    ],
)
def test_batch_does_not_read_old_partitions(spark, data, output, plan):
    def ingest_and_list_files(day):
        page_fields = {
            "page_id": "product",
            "page_item_type": "sku_id",
            "page_item": "1",
        }
        time_fields = {
            "arrived_at": timestamp_at(days=day),
            "create_time": f"{timestamp_at(days=day):%Y-%m-%d %H:%M:%S}",
        }
        data.deliver(
            page_log=[view("a", epoch_ms_at(days=day), **page_fields)],
            order_info=[make_order_header(day, **time_fields)],
            order_detail=[make_order_line(day, day, **time_fields)],
        )
        plan(spark, data.path, output=output)
        return {
            file
            for file in Path(output).rglob("*=*/*.parquet")
            if file.parent.name != "part=0"
        }

    old_files = ingest_and_list_files(-10)
    for path in old_files:
        # Corrupt the file so that any attempt to read it fails the batch.
        path.write_bytes(b"not Parquet")
    assert set() < old_files < ingest_and_list_files(0)


def test_update_of_missing_document_goes_to_side_output(spark, data, output):
    requests = [
        {"request_no": request_no, "op": op, "id": "1", "name": f"name {request_no}"}
        for request_no, op in enumerate(["update", "delete", "update", "put", "update"])
    ]
    data.deliver(movies=[{"id": "1"}])
    for batch in (requests[:2], requests[2:]):
        data.deliver(movie_requests=batch)
        movies_df = movies.movie_requests_apply_stream(spark, data.path, output)
    assert values(movies_df, "name") == ["name 4"]
    assert values(DocumentCollection(spark, output).failed.read()) == [(2, "1")]
