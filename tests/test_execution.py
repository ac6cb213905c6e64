"""Tests for physical execution: scans, shuffles, data skew and intermediate storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, when

from tillstream.operators.joins import lookup
from tillstream.operators.ordered import running_count, add_running_aggregates
from tillstream.plans import app_log, daily_active, sales
from tillstream.reports import app_health, dashboard
from tillstream.sources import workspace
from tillstream.sources.catalog import read_orders, read_table
from tillstream.sources.tables import KeyedTable
from tillstream.warehouse.activity import daily_active_table
from tillstream.warehouse.dimensions import Dimensions
from tillstream.warehouse.orders import build_wide_orders


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def largest_task_share(df: DataFrame) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow().to_pandas().task
    )
    return partition_ids.value_counts(normalize=True).max()


def test_dashboard_scans_only_requested_and_previous_day_partitions(
    spark, odd_dir, output
):
    daily_active.dau_backfill(spark, odd_dir, output=output)
    table = daily_active_table(spark, f"{output}/daily_active")
    files = dashboard.count_active_devices(table, "2024-01-15").inputFiles()
    assert {Path(file).parent.name for file in files} == {
        "dt=2024-01-14",
        "dt=2024-01-15",
    }


def test_first_entries_use_filter_pushdown_and_partial_window_limit(
    spark, odd_dir, explain
):
    plan = explain(daily_active.dau_realtime(spark, odd_dir))
    pushed_filters, read_schema = (
        re.search(f"{section}: .*", plan)[0]
        for section in ("PushedFilters", "ReadSchema")
    )
    assert all(
        predicate in pushed_filters
        for predicate in ("IsNull(last_page_id)", "LessThan(ts", "ThanOrEqual(ts")
    )
    assert re.findall(r"(\w+):\w", read_schema) == [
        "arrival_no",
        "mid",
        "last_page_id",
        "ts",
    ]
    assert "row_number(), 1, Partial" in plan


def test_order_date_filter_is_pushed_down(spark, odd_dir, explain):
    plan = explain(sales.stats_by_item_age(spark, odd_dir))
    pushed_filters = "".join(re.findall("PushedFilters: .*", plan))
    assert "GreaterThanOrEqual(create_time,2024-01-15)" in pushed_filters
    assert "LessThanOrEqual(create_time,2024-01-15 23:59:59)" in pushed_filters


@pytest.mark.parametrize("report", [app_health.click_through, app_health.launch_health])
def test_message_deduplication_does_not_shuffle_payloads(
    spark, odd_dir, explain, report
):
    plan = explain(report(read_table(spark, odd_dir, "log_messages")))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any(
        "msg_value" in columns for columns in shuffle_inputs
    )


def test_messages_are_parsed_once_without_python_udfs(spark, odd_dir, explain):
    plan = explain(app_log.log_displays(spark, odd_dir))
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


def test_pagination_avoids_global_sort_and_repeated_join(spark, odd_dir, explain):
    plan = explain(sales.detail_by_item(spark, odd_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert "order_detail" not in plan and "order_info" not in plan


def test_dimension_joins_do_not_force_broadcast(spread_spark, odd_dir, explain):
    dimensions = Dimensions.in_folder(spread_spark, odd_dir)
    assert "Broadcast" not in explain(
        build_wide_orders(*read_orders(spread_spark, odd_dir), dimensions)
    )


def test_small_batch_does_not_shuffle_large_table(spark, output, explain):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10KB")
    ids_df = session.range(100_000)
    table = KeyedTable(session, output, ids_df.schema, ["id"])
    table.insert_new(ids_df)
    with table.unseen(session.range(99_999, 100_001)) as new_df:
        assert "BroadcastHashJoin LeftSemi" in explain(new_df)
        assert new_df.collect() == [(100_000,)]


def test_lookup_splits_skewed_key_when_joined_to_own_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20KB"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20KB")
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = session.range(90_000, numPartitions=16).withColumn("key", skewed_key)
    counts_df = df.groupBy("key").count()
    assert largest_task_share(df.join(counts_df, "key", "left")) > 1 / 3
    assert largest_task_share(lookup(df, counts_df, "key")) < 0.1


def test_running_aggregates_distribute_single_key_across_partitions(spread_spark):
    df = spread_spark.range(7000).withColumn("key", (col("id") < 0).cast("string"))
    assert (
        largest_task_share(
            add_running_aggregates(df, ["key"], ["id"], place=running_count())
        )
        < 0.5
    )


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get(workspace.CHECKPOINT_DIR_SETTING)
    existing_checkpoints = set(Path(shared_dir).glob("*/rdd-*"))
    checkpointed_df = workspace.checkpoint_eagerly(spark.range(3))
    assert set(Path(shared_dir).glob("*/rdd-*")) - existing_checkpoints
    assert all(
        shared_dir in file
        for file in workspace.materialize_to_parquet(checkpointed_df).inputFiles()
    )
    assert workspace.new_work_dir(spark, "job").startswith(shared_dir)


def mock_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_SETTING):
        workspace.get_shared_dir(mock_cluster_session({}))
