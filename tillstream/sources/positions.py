"""Consumer group offsets and lag. Offsets have gaps, so lag is computed by counting messages."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tillstream.functions.values import coalesce_zero
from tillstream.operators.joins import lookup

TOPIC_PARTITION_KEY = ["topic", "msg_partition"]
OFFSET_KEY = ["group_id", *TOPIC_PARTITION_KEY]

_KAFKA_LATEST = -1


def get_end_offsets(messages: DataFrame, group_id: str) -> DataFrame:
    """Return the group's next offset per partition after consuming all of ``messages``."""
    ends = messages.groupBy(*TOPIC_PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )
    return ends.select(
        lit(group_id).alias("group_id"), *TOPIC_PARTITION_KEY, "next_offset"
    )


def matches_topic(topic: str | None) -> Column:
    """Return a predicate matching messages or offsets of ``topic``, or of any topic if ``None``."""
    return lit(True) if topic is None else col("topic") == topic


def _filter_saved_offsets(
    offsets: DataFrame, topic: str | None, group_id: str
) -> DataFrame:
    return offsets.filter((col("group_id") == group_id) & matches_topic(topic))


def kafka_starting_offsets(
    offsets: DataFrame, topic: str, group_id: str, partitions: int
) -> str:
    """Format a group's saved offsets as the ``startingOffsets`` option of Spark's Kafka source.

    The option must list all of the topic's ``partitions``; those without a saved offset start at
    the latest offset.
    """
    saved = dict(
        _filter_saved_offsets(offsets, topic, group_id)
        .select("msg_partition", "next_offset")
        .collect()
    )
    return json.dumps(
        {topic: {p: saved.get(p, _KAFKA_LATEST) for p in range(partitions)}}
    )


def resolve_starting_offsets(
    saved_offsets: DataFrame, backlog: DataFrame, topic: str | None, group_id: str
) -> DataFrame:
    """Return the group's saved offset per partition, falling back to the end of ``backlog``."""
    group_offsets = _filter_saved_offsets(saved_offsets, topic, group_id)
    ends = get_end_offsets(backlog.filter(matches_topic(topic)), group_id)
    return group_offsets.unionByName(
        ends.join(group_offsets, TOPIC_PARTITION_KEY, "left_anti")
    )


def filter_from_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the messages at or after a single group's ``offsets``.

    A partition added after the offsets were recorded is read from the beginning.
    """
    joined = lookup(
        messages,
        offsets.select(*TOPIC_PARTITION_KEY, "next_offset"),
        TOPIC_PARTITION_KEY,
    )
    is_unread = col("next_offset").isNull() | (col("msg_offset") >= col("next_offset"))
    return joined.filter(is_unread).drop("next_offset")


def consumer_progress(messages: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Return each group's next offset, end offset, message count and lag per topic partition."""
    message_offsets = messages.select(*TOPIC_PARTITION_KEY, "msg_offset")
    partition_stats = message_offsets.groupBy(*TOPIC_PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("end_offset"), count("*").alias("messages")
    )
    subscribed = (
        saved_offsets.select("group_id", "topic")
        .distinct()
        .join(partition_stats, "topic")
    )
    lag = (
        lookup(message_offsets, saved_offsets, TOPIC_PARTITION_KEY, "inner")
        .groupBy(*OFFSET_KEY)
        .agg(count_if(col("msg_offset") >= col("next_offset")).alias("backlog"))
    )
    progress = saved_offsets.join(subscribed, OFFSET_KEY, "full").join(
        lag, OFFSET_KEY, "left"
    )
    return progress.select(
        *OFFSET_KEY,
        "next_offset",
        "end_offset",
        coalesce_zero("messages").alias("messages"),
        when(col("next_offset").isNotNull(), coalesce_zero("backlog")).alias("backlog"),
    )
