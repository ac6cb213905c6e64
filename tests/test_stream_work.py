"""Tests that micro-batches avoid redundant scans, caching and joins.

All messages and rows, including the malformed ones, are synthetic.
"""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.streaming import StreamingQuery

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
from tillstream.plans.orders import changes_to_order_wide
from tillstream.plans.whole_warehouse import (
    deleted_user_erasure,
    whole_warehouse_stream,
)
from tillstream.sources.catalog import stream_table
from tillstream.sources.topics import FolderTopics
from tillstream.sources.workspace import cached
from tillstream.streaming import order_changes
from tillstream.streaming.change_router import RouterOutput
from tillstream.streaming.daily_active import (
    STAGES,
    stage_count_table,
    start_daily_active,
)
from tillstream.streaming.log_split import start_log_publisher
from tillstream.streaming.runner import AVAILABLE_NOW
from tillstream.streaming.whole_warehouse import Warehouse
from tillstream.warehouse.activity import daily_active_table
from tillstream.warehouse.app_log import EVENT_STREAMS, PAGE_TOPIC, REJECTS
from tillstream.warehouse.dimensions import Dimensions


def count_spark_jobs(spark: SparkSession, query: StreamingQuery) -> int:
    """Wait for the query to terminate and return the number of Spark jobs it started."""
    query.awaitTermination()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId))


def get_cached_rdd_ids(spark: SparkSession) -> set[int]:
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def test_extra_log_destinations_do_not_add_spark_jobs(spark, odd_dir, output):
    def count_publisher_jobs(name, destinations):
        messages_df = stream_table(spark, odd_dir, "log_messages")
        topics = FolderTopics(spark, f"{output}/{name}")
        checkpoint = f"{output}/{name}_checkpoint"
        query = start_log_publisher(
            messages_df, topics, checkpoint, AVAILABLE_NOW, destinations
        )
        return count_spark_jobs(spark, query)

    assert (
        count_publisher_jobs("all", list(EVENT_STREAMS))
        == count_publisher_jobs("one", [PAGE_TOPIC])
        > 0
    )


def test_dimension_cdc_does_not_cache_page_views_twice(spark, data, output):
    data.deliver(
        page_log=[view("a", epoch_ms_at())],
        db_messages=[make_cdc_message("user_info", "insert", id=1)],
    )

    def count_peak_cached_rdds(name, dimension_changes):
        initial_rdd_ids = get_cached_rdd_ids(spark)
        cache_counts = []

        def read_dimensions():
            cache_counts.append(len(get_cached_rdd_ids(spark) - initial_rdd_ids))
            return Dimensions.in_folder(spark, data.path)

        start_daily_active(
            stream_table(spark, data.path, "page_log"),
            read_dimensions,
            daily_active_table(spark, f"{output}/{name}"),
            f"{output}/{name}_checkpoint",
            AVAILABLE_NOW,
            dimension_changes=dimension_changes,
        ).awaitTermination()
        return max(cache_counts)

    changes_df = stream_table(spark, data.path, "db_messages")
    assert count_peak_cached_rdds("following", changes_df) == count_peak_cached_rdds(
        "plain", None
    )


def test_warehouse_counts_edge_case_views_and_backfills_late_dimensions(
    spark, data, output
):
    def make_page_message(mid, last_page_id=None, **record):
        record |= {
            "common": {"mid": mid, "uid": "1"},
            "page": {"last_page_id": last_page_id},
        }
        return make_message(record, arrived_at=timestamp_at(hours=1))

    def run_report():
        report_df = whole_warehouse_stream(spark, data.path, output=output)
        return values(
            report_df, "dt", "page_views", "entry_pages", "devices", "female_devices"
        )

    make_page_with_ts = partial(make_page_message, ts=epoch_ms_at())
    data.deliver(route_config=[{"table_name": "user_info", "kind": "dim"}])
    assert run_report() == []

    views = [
        make_page_with_ts("a"),
        make_page_with_ts("a"),
        make_page_with_ts("a", "home"),
        make_page_with_ts(None),
        make_page_message("no clock"),
    ]
    data.deliver(log_messages=[*views, make_message(None), make_message("{broken")])
    assert run_report() == [("1970-01-01", 1, 1, 1, 0), ("2024-01-15", 4, 3, 1, 0)]
    assert Warehouse(spark, output).events.read(REJECTS).count() == 2

    data.deliver(
        db_messages=[make_cdc_message("user_info", "insert", id=1, gender="F")]
    )
    assert run_report() == [("1970-01-01", 1, 1, 1, 1), ("2024-01-15", 4, 3, 1, 1)]


def test_first_daily_active_batch_scans_users_once(spark, data, output):
    data.deliver(
        page_log=[view("a", epoch_ms_at(), user_id="1")],
        user_info=[{"id": 1, "gender": "F"}],
    )
    read_count = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def record_read():
        read_count.add(1)
        return True

    dimensions = Dimensions.in_folder(spark, data.path)
    instrumented_dimensions = Dimensions(
        dimensions.users.filter(record_read.asNondeterministic()()),
        dimensions.provinces,
    )
    table = daily_active_table(spark, f"{output}/daily_active")
    views_df = stream_table(spark, data.path, "page_log")
    checkpoint = f"{output}/checkpoint"
    start_daily_active(
        views_df, lambda: instrumented_dimensions, table, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    assert values(table.read(), "user_gender") == ["F"]
    assert read_count.value == 1


def test_edge_case_counts_and_user_erasure_are_consistent_across_batches(
    spark, data, output
):
    data.deliver(
        user_info=[{"id": 7, "gender": "F"}, {"id": 8, "gender": "M"}],
        db_messages=[make_cdc_message("user_info", "delete", id=7), make_message(None)],
        order_info=[
            make_order_header(1, user_id=7),
            make_order_header(1, user_id=7),
            make_order_header(2),
        ],
        order_detail=[
            make_order_line(10, 1),
            make_order_line(10, 1),
            make_order_line(20, 2),
            make_order_line(30, None),
        ],
    )
    for users_by_device in ({"a": "7", "b": None, None: "8"}, {"a": "7", "c": "8"}):
        entries = [
            view(mid, epoch_ms_at(), user_id=user_id)
            for mid, user_id in users_by_device.items()
        ]
        data.deliver(
            page_log=[*entries, *entries, view("d", epoch_ms_at(), last_page_id="")]
        )
        result_df = deleted_user_erasure(spark, data.path, output)
    assert values(result_df, "row_id", "user_id", "user_gender") == [
        ("10", None, None),
        ("20", "0", None),
        ("a", None, None),
        ("b", None, None),
        ("c", "8", "M"),
    ]
    stage_counts_df = stage_count_table(Warehouse(spark, output).daily_active).read()
    assert values(stage_counts_df, *STAGES) == [(5, 4, 1), (7, 6, 2)]


def test_order_ingestion_caches_only_changes_that_produce_output(
    spark, data, output, monkeypatch
):
    order = {"id": 5, "user_id": 1, "create_time": "2024-01-15 09:00:00"}
    relevant_messages = [
        make_cdc_message("user_info", "delete", id=1, gender="F"),
        make_cdc_message("order_info", "insert", **order),
        make_cdc_message(
            "order_detail", "bootstrap-insert", id=10, order_id=5, split_total_amount=2
        ),
        make_cdc_message(
            "order_detail", "insert", id=10, order_id=5, split_total_amount=3
        ),
        make_cdc_message("order_detail", "insert", id=11, order_id=None),
        make_cdc_message("order_detail", "insert", id=None, order_id=5),
        make_cdc_message("user_info", "update", gender="M"),
        make_message({"table": "order_info", "type": "update"}),
        make_message(None),
    ]
    ignored_messages = [
        make_cdc_message("order_info", "update", **order),
        make_cdc_message("order_detail", "delete", id=10),
        make_cdc_message("order_info", "bootstrap-start"),
        make_cdc_message("cart_info", "insert", id=1),
        make_message({}),
    ]
    cached_row_counts = []

    def count_and_cache(df):
        cached_row_counts.append(df.count())
        return cached(df)

    monkeypatch.setattr(order_changes, "cached", count_and_cache)
    for messages in (ignored_messages, relevant_messages + ignored_messages):
        wide_df = changes_to_order_wide(
            spark, data.deliver(db_messages=messages), output=output
        )
    assert values(wide_df, "detail_id", "split_total_amount", "user_gender") == [
        (10, 2.0, "F")
    ]
    reasons = values(
        RouterOutput(spark, f"{output}/routed").quarantine.read(), "reason"
    )
    assert reasons == ["malformed", "no_data", "no_id", "no_id"]
    assert max(cached_row_counts) == len(relevant_messages)
