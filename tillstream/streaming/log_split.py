"""Split the raw app log into page, display, action, start and error streams."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.sources.catalog import repartition_if_needed
from tillstream.sources.tables import AppendOnlyTable
from tillstream.sources.topics import Topics
from tillstream.sources.workspace import cached
from tillstream.sources.writes import side_by_side
from tillstream.streaming.runner import DEFAULT_INTERVAL, start_job
from tillstream.warehouse.app_log import EVENT_STREAMS, event_messages, parse_records


def event_tables(spark: SparkSession, output_path: str) -> dict[str, AppendOnlyTable]:
    """Return the :func:`start_log_split` tables under ``output_path``, keyed by destination."""
    return {
        name: AppendOnlyTable(spark, f"{output_path}/{name}", stream.schema)
        for name, stream in EVENT_STREAMS.items()
    }


def _parse_batch(batch_df: DataFrame, destinations: Iterable[str]) -> DataFrame:
    """Parse the sections ``destinations`` need, keeping raw text only for errors and rejects."""
    sections = sorted(
        {section for name in destinations for section in EVENT_STREAMS[name].sections}
    )
    needs_raw_text = col("is_error") | col("reason").isNotNull()
    records_df = parse_records(repartition_if_needed(batch_df), sections)
    return records_df.withColumn("msg_value", when(needs_raw_text, col("msg_value")))


def start_log_split(
    messages: DataFrame,
    output_path: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Parse each message once and append its events to one typed table per event type.

    Messages that are not JSON objects, or that lack both ``common`` and ``err``, go to ``REJECTS``.
    """
    tables = event_tables(messages.sparkSession, output_path)

    def split_batch(batch_df: DataFrame, write_id: str) -> None:
        with cached(_parse_batch(batch_df, tables)) as records_df:
            if records_df.count():
                writes = (
                    partial(
                        table.append, EVENT_STREAMS[name].extract(records_df), write_id
                    )
                    for name, table in tables.items()
                )
                side_by_side(batch_df.sparkSession, *writes)

    return start_job(messages, split_batch, checkpoint, interval)


def start_log_publisher(
    messages: DataFrame,
    topics: Topics,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    destinations: Sequence[str] = tuple(EVENT_STREAMS),
) -> StreamingQuery:
    """Split the log like :func:`start_log_split`, but publish JSON messages for downstream jobs."""

    def publish_batch(batch_df: DataFrame, write_id: str) -> None:
        with cached(_parse_batch(batch_df, destinations)) as records_df:
            # count() materializes the cache. Otherwise all branches of the union try to populate it
            # concurrently, and several executors read and parse the same messages.
            if records_df.count():
                event_dfs = (
                    event_messages(records_df, topic) for topic in destinations
                )
                topics.publish(reduce(DataFrame.unionByName, event_dfs), write_id)

    return start_job(messages, publish_batch, checkpoint, interval)
