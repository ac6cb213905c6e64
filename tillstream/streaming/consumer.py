"""Consume a topic from a consumer group's committed offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.schemas import MESSAGE, CONSUMER_OFFSET
from tillstream.sources.positions import (
    OFFSET_KEY,
    get_end_offsets,
    filter_from_offsets,
    matches_topic,
)
from tillstream.sources.tables import AppendOnlyTable, KeyedTable, sorts_after
from tillstream.sources.workspace import cached
from tillstream.streaming.runner import DEFAULT_INTERVAL, start_job


class ConsumerOutput:
    """Output tables for consumed ``messages`` and committed offsets (``positions``)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.messages = AppendOnlyTable(spark, f"{path}/messages", MESSAGE)
        self.positions = KeyedTable(
            spark, f"{path}/positions", CONSUMER_OFFSET, OFFSET_KEY
        )


def start_consumer(
    messages: DataFrame,
    topic: str | None,
    group: str,
    starting_offsets: DataFrame,
    output: ConsumerOutput,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Copy ``topic`` (or all topics) from ``starting_offsets``, committing after each write.

    The first run persists its starting offsets with the checkpoint. A restart therefore also reads
    messages that arrived during the downtime in partitions that started at their latest offset.
    """
    initial_offsets_table = AppendOnlyTable(
        messages.sparkSession, f"{checkpoint}/start_positions", CONSUMER_OFFSET
    )
    initial_offsets_table.append(starting_offsets, "first-start")

    def consume_batch(batch_df: DataFrame, write_id: str) -> None:
        initial_offsets_df = initial_offsets_table.read()
        with cached(filter_from_offsets(batch_df, initial_offsets_df)) as unread_df:
            output.messages.append(unread_df, write_id)
            offsets_df = get_end_offsets(unread_df, group).unionByName(
                initial_offsets_df
            )
            max_offsets_df = offsets_df.groupBy(*OFFSET_KEY).agg(
                F.max("next_offset").alias("next_offset")
            )
            output.positions.upsert(
                max_offsets_df, replace_if=sorts_after("next_offset")
            )

    return start_job(
        messages.filter(matches_topic(topic)), consume_batch, checkpoint, interval
    )
