"""Plans for the change data capture (CDC) topic and the dimensions maintained from it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.schemas import MESSAGE_ID, USER
from tillstream.sources.catalog import read_table, read_topic, stream_backlog
from tillstream.sources.workspace import materialize_to_parquet, new_work_dir
from tillstream.streaming.change_router import RouterOutput, start_change_router
from tillstream.streaming.entry_enrichment import (
    EnrichedEntries,
    start_entry_enrichment,
)
from tillstream.streaming.runner import AVAILABLE_NOW
from tillstream.warehouse import changes, dimensions
from tillstream.warehouse.dimensions import Dimensions
from tillstream.warehouse.orders import deduplicate_headers


def change_route_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route the CDC stream and return every stored fact message and dimension row."""
    output = output or new_work_dir(spark, "change-router")
    sink = RouterOutput(spark, output)
    start_change_router(
        stream_backlog(spark, data_dir, "db_messages"),
        partial(read_table, spark, data_dir, "route_config"),
        sink,
        f"{output}/checkpoint",
        AVAILABLE_NOW,
    ).awaitTermination()
    return (
        sink.facts.read()
        .unionByName(sink.dimensions.read())
        .select(
            col("topic").alias("destination"),
            *MESSAGE_ID.names,
            col("msg_key").alias("row_id"),
            col("msg_value").alias("data"),
        )
    )


def change_route_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all CDC messages by outcome: routed, dropped or quarantined, with the reason."""
    routes = read_table(spark, data_dir, "route_config")
    messages = read_topic(spark, data_dir, "db_messages")
    return changes.routing_audit(changes.classify_changes(messages, routes))


def user_dimension_merge(
    spark: SparkSession,
    data_dir: str,
    drop_deleted: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Merge the user changes into a stored copy of the user dimension."""
    table = dimensions.user_table(spark, output or new_work_dir(spark, "users"))
    table.load_once(
        dimensions.initial_user_states(read_table(spark, data_dir, "user_info"))
    )
    dimensions.merge_user_changes(
        table, read_topic(spark, data_dir, "db_messages"), drop_deleted
    )
    return table.read().select(*USER.names, "deleted")


def user_dimension_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each user's gender and birthday."""
    users = read_table(spark, data_dir, "user_info")
    messages = read_topic(spark, data_dir, "db_messages")
    return materialize_to_parquet(dimensions.user_history(users, messages), output)


def entry_live_dimension_lookup(
    spark: SparkSession,
    data_dir: str,
    input_is_complete: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Enrich the entry page stream with user attributes as of each entry's arrival time.

    Input files may be out of order, so entries are buffered until the input is marked complete.
    """
    output = output or new_work_dir(spark, "entry-enrichment")
    sink = EnrichedEntries(spark, output)
    start_query = partial(
        start_entry_enrichment,
        stream_backlog(spark, data_dir, "log_messages"),
        stream_backlog(spark, data_dir, "db_messages"),
        read_table(spark, data_dir, "user_info"),
        sink,
        f"{output}/checkpoint",
        AVAILABLE_NOW,
    )
    sink.clock.catch_up(start_query, input_is_complete)
    return sink.entries.read()


def dimension_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user and province IDs in page views and orders that are missing from the dimensions."""
    headers = read_table(spark, data_dir, "order_info")
    facts = {
        "page_log": read_table(spark, data_dir, "page_log"),
        "order_info": deduplicate_headers(headers, "user_id", "province_id"),
    }
    return dimensions.find_missing_dimension_ids(
        facts, Dimensions.in_folder(spark, data_dir)
    )
