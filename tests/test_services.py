"""Test services and monitors on upstream topics, and settings that must not change on restart."""

import pytest
from pyspark.errors import DateTimeException

from tests.compare import assert_same_table, run_duckdb_query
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
from tests.statements import REFERENCE_SQL
from tillstream import monitors, services
from tillstream.operators.shape import cast_money_to_double
from tillstream.plans import (
    app_log,
    changes,
    daily_active,
    movies,
    orders,
    sales,
    traffic,
)
from tillstream.sources.catalog import table_path
from tillstream.streaming.entry_enrichment import EnrichedEntries
from tillstream.streaming.runner import AVAILABLE_NOW
from tillstream.warehouse.app_log import PAGE_TOPIC

pytestmark = side_by_side


def catch_up(spark, service, output: str, *sources: str, **options: object) -> str:
    """Run a service until its backlog is processed and return its output path."""
    paths = f"{output}/{service.__name__}", f"{output}/checkpoints/{service.__name__}"
    service(spark, *sources, *paths, AVAILABLE_NOW, **options).awaitTermination()
    return paths[0]


def assert_table_matches_plan(spark, plan, data_dir: str, result_path: str) -> None:
    expected = run_duckdb_query(REFERENCE_SQL[plan], data_dir)
    actual_df = cast_money_to_double(spark.read.parquet(result_path)).select(
        *expected.column_names
    )
    assert_same_table(actual_df.toArrow(), expected)


@pytest.fixture(scope="module")
def page_topic(spark, odd_dir, tmp_path_factory) -> str:
    topics_dir = str(tmp_path_factory.mktemp("topics"))
    app_log.page_topic_publish(spark, odd_dir, output=topics_dir)
    return f"{topics_dir}#{PAGE_TOPIC}"


@pytest.mark.parametrize(
    ("monitor", "plan"),
    [
        (monitors.watch_traffic, traffic.page_traffic_windows_stream),
        (monitors.watch_trending_products, traffic.trending_products_stream),
        (monitors.watch_sessions, traffic.device_sessions_stream),
    ],
)
def test_traffic_monitors_consume_page_topic(
    spark, odd_dir, page_topic, output, monitor, plan
):
    assert_table_matches_plan(
        spark, plan, odd_dir, catch_up(spark, monitor, output, page_topic)
    )


@pytest.mark.parametrize(
    ("monitor", "source", "plan"),
    [
        (monitors.watch_sales, "order_info", sales.sales_running_total_stream),
        (
            monitors.watch_unpaid_orders,
            "db_messages",
            orders.unpaid_order_alerts_stream,
        ),
    ],
)
def test_order_monitors_consume_parquet_files(
    spark, odd_dir, output, monitor, source, plan
):
    result_path = catch_up(spark, monitor, output, table_path(odd_dir, source))
    assert_table_matches_plan(spark, plan, odd_dir, result_path)


def test_sales_totals_ignore_duplicate_order_inserts(spark, data, output):
    def ingest_and_get_sales(*amounts):
        order_fields = {"id": 1, "create_time": "2024-01-15 09:00:00"}
        inserts = [
            make_cdc_message(
                "order_info", "insert", total_amount=amount, **order_fields
            )
            for amount in amounts
        ]
        data.deliver(db_messages=inserts)
        sources = data.table("db_messages"), data.table("route_config")
        routed_path = catch_up(spark, services.route_changes, output, *sources)
        result_path = catch_up(
            spark, monitors.watch_sales, output, f"{routed_path}/facts#DWD_ORDER_INFO_I"
        )
        return values(spark.read.parquet(result_path), "order_count", "amount")

    data.deliver(route_config=[{"table_name": "order_info", "kind": "fact"}])
    assert ingest_and_get_sales(5, 3) == ingest_and_get_sales(7) == [(1, 5)]


def test_deleted_order_is_kept_as_tombstone(spark, data, output):
    operations = [("insert", 1), ("insert", 2), ("delete", 1)]
    data.deliver(
        db_messages=[
            make_cdc_message("order_info", op, id=order_id)
            for op, order_id in operations
        ]
    )
    result_path = catch_up(
        spark, monitors.watch_order_states, output, data.table("db_messages")
    )
    assert values(spark.read.parquet(result_path), "id", "deleted") == [
        (1, True),
        (2, False),
    ]


def test_unmatched_orders_are_reported_after_join_window_expires(spark, data, output):
    later_arrival = timestamp_at(days=3)
    data.deliver(
        order_info=[
            make_order_header(1),
            make_order_header(2, arrived_at=later_arrival),
        ],
        order_detail=[make_order_line(30, 3, arrived_at=later_arrival)],
    )
    sources = data.table("order_info"), data.table("order_detail")
    result_path = catch_up(
        spark, monitors.watch_unpaired_orders, output, *sources, disorder_hours=1
    )
    assert values(spark.read.parquet(f"{result_path}/rows"), "side", "row_id") == [
        ("header", 1)
    ]
    services.declare_complete(spark, result_path, "2024-01-19T00:00:01Z")
    catch_up(spark, monitors.watch_unpaired_orders, output, *sources)
    assert values(spark.read.parquet(f"{result_path}/rows"), "row_id") == [1, 2, 30]


def test_entries_are_enriched_from_raw_log_and_cdc_topics(spark, odd_dir, output):
    topics = [table_path(odd_dir, name) for name in ("log_messages", "db_messages")]
    result_path = catch_up(
        spark, services.enrich_entries, output, *topics, odd_dir, disorder_hours=0
    )
    services.declare_complete(spark, result_path)
    catch_up(spark, services.enrich_entries, output, *topics, odd_dir)
    assert_table_matches_plan(
        spark, changes.entry_live_dimension_lookup, odd_dir, f"{result_path}/entries"
    )


def test_document_collection_applies_requests_after_initial_load(
    spark, odd_dir, output
):
    requests_path, initial_path = (
        table_path(odd_dir, name) for name in ("movie_requests", "movies")
    )
    result_path = catch_up(
        spark, services.keep_documents, output, requests_path, initial=initial_path
    )
    services.compact_table(spark, result_path, "documents")
    assert_table_matches_plan(
        spark, movies.movie_requests_apply_stream, odd_dir, f"{result_path}/documents"
    )


def test_entry_is_buffered_until_cdc_watermark_passes_it(spark, data, output):
    def ingest_and_get_genders(**tables):
        data.deliver(**tables)
        sources = data.table("log_messages"), data.table("db_messages"), data.path
        result_path = catch_up(
            spark, services.enrich_entries, output, *sources, disorder_hours=0
        )
        return values(EnrichedEntries(spark, result_path).entries.read(), "user_gender")

    def make_entries(*days):
        return [
            make_message(
                {"common": {"uid": "1"}, "page": {}}, arrived_at=timestamp_at(days=day)
            )
            for day in days
        ]

    def make_gender_update(gender, day):
        return [
            make_cdc_message(
                "user_info", "update", timestamp_at(days=day), id=1, gender=gender
            )
        ]

    assert (
        ingest_and_get_genders(
            log_messages=make_entries(2, 9), db_messages=make_gender_update("a", 0)
        )
        == []
    )
    assert ingest_and_get_genders(db_messages=make_gender_update("b", 2)) == []
    assert ingest_and_get_genders(db_messages=make_gender_update("c", 4)) == ["b"]
    assert ingest_and_get_genders(log_messages=make_entries(1)) == ["a", "b"]


def test_order_join_keeps_first_insert_regardless_of_duplicate_delay(
    spark, data, output
):
    def ingest_and_get_statuses(*messages):
        data.deliver(db_messages=messages)
        sources = data.table("db_messages"), data.table("route_config")
        facts_path = (
            f"{catch_up(spark, services.route_changes, output, *sources)}/facts"
        )
        topics = f"{facts_path}#DWD_ORDER_INFO_I", f"{facts_path}#DWD_ORDER_DETAIL_I"
        result_path = catch_up(
            spark, services.keep_order_wide, output, *topics, data.path
        )
        return values(
            spark.read.parquet(f"{result_path}/wide"), "detail_id", "order_status"
        )

    def make_inserts(hour, status):
        fields = {"id": 1, "order_status": status, "create_time": "2024-01-15 00:00:00"}
        yield make_cdc_message(
            "order_info", "insert", timestamp_at(hours=hour), **fields
        )
        yield make_cdc_message(
            "order_detail", "insert", timestamp_at(hours=hour), id=hour, order_id=1
        )

    routes = [
        {"table_name": name, "kind": "fact"} for name in ("order_info", "order_detail")
    ]
    data.deliver(route_config=routes)
    ingest_and_get_statuses(*make_inserts(2, "second"), *make_inserts(1, "first"))
    assert ingest_and_get_statuses(*make_inserts(3, "third")) == [
        (1, "first"),
        (2, "first"),
        (3, "first"),
    ]
    assert len(ingest_and_get_statuses(*make_inserts(100, "fourth"))) == 3


def test_router_reads_routing_config_from_single_file(spark, small_dir, output):
    sources = (table_path(small_dir, name) for name in ("db_messages", "route_config"))
    routed_path = catch_up(spark, services.route_changes, output, *sources)
    assert "DWD_ORDER_INFO_I" in values(
        spark.read.parquet(f"{routed_path}/facts"), "topic"
    )


def test_order_join_rejects_changed_wait_hours_on_restart(spark, data, output):
    sources = data.table("order_info"), data.table("order_detail"), data.path
    catch_up(spark, services.keep_order_wide, output, *sources, wait_hours=2)
    with pytest.raises(ValueError, match="wait_hours=2"):
        catch_up(spark, services.keep_order_wide, output, *sources)


def test_dau_table_pins_first_valid_time_zone(spark, data, output):
    data.deliver(page_log=[view("a", epoch_ms_at())])
    with pytest.raises(DateTimeException):
        daily_active.dau_backfill(spark, data.path, zone="Asia/Nowhere", output=output)
    daily_active.dau_backfill(spark, data.path, zone="Asia/Shanghai", output=output)
    with pytest.raises(ValueError, match="zone=Asia/Shanghai"):
        daily_active.dau_table_stream(spark, data.path, output=output)


def test_session_monitor_rejects_changed_session_gap_on_restart(spark, data, output):
    catch_up(spark, monitors.watch_sessions, output, data.table("page_log"))
    with pytest.raises(ValueError, match="idle_minutes=30"):
        catch_up(
            spark,
            monitors.watch_sessions,
            output,
            data.table("page_log"),
            idle_minutes=5,
        )
