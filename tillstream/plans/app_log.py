"""Plans for the raw app log and related topics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    json_object_keys,
    size,
    try_parse_json,
    try_variant_get,
)

from tillstream.operators.shape import conform_to_schema
from tillstream.reports import app_health, traffic
from tillstream.schemas import (
    INT,
    MESSAGE_ID,
    STRING,
    build_schema,
    build_string_schema,
)
from tillstream.sources.catalog import (
    read_table,
    read_topic,
    stream_backlog,
    stream_table,
)
from tillstream.sources.positions import consumer_progress, resolve_starting_offsets
from tillstream.sources.topics import FolderTopics
from tillstream.sources.workspace import materialize_to_parquet, new_work_dir
from tillstream.streaming.consumer import ConsumerOutput, start_consumer
from tillstream.streaming.log_split import (
    event_tables,
    start_log_publisher,
    start_log_split,
)
from tillstream.streaming.runner import AVAILABLE_NOW
from tillstream.warehouse import app_log
from tillstream.warehouse.activity import page_messages


def _read_log_records(
    spark: SparkSession, data_dir: str, section: str, *also: str
) -> DataFrame:
    return app_log.parse_candidate_records(
        read_topic(spark, data_dir, "log_messages"), section, *also
    )


def log_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened row per page view in the raw log."""
    return app_log.pages(_read_log_records(spark, data_dir, "page"))


def log_displays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened row per impression in the raw log, with its page fields."""
    return app_log.displays(_read_log_records(spark, data_dir, "displays", "page"))


def log_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened row per user action in the raw log, with its page fields."""
    return app_log.actions(_read_log_records(spark, data_dir, "actions", "page"))


def log_starts(
    spark: SparkSession, data_dir: str, require_page: bool = False
) -> DataFrame:
    """Return one flattened row per app launch in the raw log."""
    return app_log.starts(
        _read_log_records(spark, data_dir, "start", "page"), require_page=require_page
    )


def log_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error reports in the raw log, each with its full raw message."""
    return app_log.errors(_read_log_records(spark, data_dir, "err"))


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected raw log messages with the rejection reason."""
    messages = read_topic(spark, data_dir, "log_messages")
    return app_log.rejects(app_log.parse_records(messages, sections=[]))


def log_split_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the log stream into six tables and return the destination of every written row."""
    output = output or new_work_dir(spark, "log-split")
    messages = stream_backlog(spark, data_dir, "log_messages")
    start_log_split(
        messages, output, f"{output}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()

    events = {name: table.read() for name, table in event_tables(spark, output).items()}
    device_id = try_variant_get(try_parse_json("raw"), "$.common.mid", "string")
    events[app_log.ERROR_TOPIC] = events[app_log.ERROR_TOPIC].withColumn(
        "mid", device_id
    )
    schema = build_schema(
        build_string_schema("destination"), MESSAGE_ID, pos=INT, mid=STRING
    )
    conformed_dfs = (
        conform_to_schema(df, schema, destination=name, pos=0)
        for name, df in events.items()
    )
    return reduce(DataFrame.union, conformed_dfs)


def log_topics_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the log stream into six JSON topics and return the published messages."""
    output = output or new_work_dir(spark, "log-topics")
    topics = FolderTopics(spark, f"{output}/topics")
    messages = stream_backlog(spark, data_dir, "log_messages")
    start_log_publisher(
        messages, topics, f"{output}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return topics.read().drop("arrived_at")


def page_topic_publish(
    spark: SparkSession,
    data_dir: str,
    partitions: int = 12,
    keyed: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Publish the page history as JSON, keyed by device by default, and return the messages."""
    topics = FolderTopics(
        spark, output or new_work_dir(spark, "topics"), folder_per_partition=True
    )
    views = read_table(spark, data_dir, "page_log")
    topics.publish(page_messages(views, partitions, keyed), write_id="page-history")
    return topics.read(app_log.PAGE_TOPIC).select(
        col("msg_offset").alias("arrival_no"),
        "topic",
        "msg_key",
        "msg_partition",
        "msg_value",
        size(json_object_keys("msg_value")).alias("field_count"),
    )


def read_from_saved_offsets(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    group: str = "ODS_BASE_LOG_GROUP",
    table: str = "log_messages",
    output: str | None = None,
) -> DataFrame:
    """Consume one or all topics from a consumer group's saved offsets and save the new offsets."""
    output = output or new_work_dir(spark, "consumer")
    sink = ConsumerOutput(spark, output)
    saved_offsets = read_table(spark, data_dir, "saved_offsets")
    starting_offsets = resolve_starting_offsets(
        saved_offsets, read_table(spark, data_dir, table), topic, group
    )
    messages = stream_table(spark, data_dir, table)
    start_consumer(
        messages,
        topic,
        group,
        starting_offsets,
        sink,
        f"{output}/checkpoint",
        AVAILABLE_NOW,
    ).awaitTermination()
    return sink.messages.read().drop("arrived_at")


def ingest_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each consumer group's offset and lag per partition of the two raw topics."""
    log_messages, db_messages = (
        read_table(spark, data_dir, name) for name in ("log_messages", "db_messages")
    )
    saved_offsets = read_table(spark, data_dir, "saved_offsets")
    return materialize_to_parquet(
        consumer_progress(log_messages.unionByName(db_messages), saved_offsets), output
    )


def display_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate by page, display type and slot."""
    return app_health.click_through(read_topic(spark, data_dir, "log_messages"))


def launch_health_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate, launch time and skipped splash ads per app version and OS."""
    return app_health.launch_health(read_topic(spark, data_dir, "log_messages"))


def abandoned_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's abandoned cart items, for use in reminders."""
    return traffic.find_abandoned_cart_items(
        read_topic(spark, data_dir, "log_messages")
    )
