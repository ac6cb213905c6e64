"""Enrich entry pages with point-in-time attributes from a changing user dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.values import coalesce_label
from tillstream.schemas import (
    ARRIVAL,
    LONG,
    MESSAGE_ID,
    STRING,
    build_schema,
    build_string_schema,
)
from tillstream.sources.catalog import repartition_if_needed
from tillstream.sources.tables import AppendOnlyTable, KeyedTable
from tillstream.sources.workspace import cached
from tillstream.streaming.clock import DAY_US, JobClock, arrival_day
from tillstream.streaming.runner import DEFAULT_INTERVAL, start_job
from tillstream.streaming.versions import VersionedTable
from tillstream.warehouse import app_log
from tillstream.warehouse.activity import is_entry
from tillstream.warehouse.dimensions import (
    join_as_of_arrival,
    max_arrival_at_timestamp,
    initial_user_states,
    user_changes,
    user_table,
    filter_referenced_users,
)


class EnrichedEntries:
    """The enriched ``entries``, the versioned ``users`` lookup table, and the job's ``clock``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        entry_schema = build_schema(
            MESSAGE_ID,
            build_string_schema("user_id", "user_gender", "birthday", "origin"),
        )
        self.entries = AppendOnlyTable(spark, f"{path}/entries", entry_schema)
        self.users = VersionedTable(
            user_table(spark, f"{path}/users"), f"{path}/former_users"
        )
        self.clock = JobClock(spark, f"{path}/clock")


def start_entry_enrichment(
    log_messages: DataFrame,
    change_messages: DataFrame,
    users: DataFrame,
    output: EnrichedEntries,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    disorder_hours: int | None = None,
) -> StreamingQuery:
    """Append each entry with its user's state as of arrival, starting from the ``users`` snapshot.

    Either stream may lag the other arbitrarily. Output rows are never updated, so an entry is
    buffered until the change stream is complete past its arrival time: either the output's clock is
    declared complete, or changes have been read ``disorder_hours`` beyond that time.
    """
    buffer_schema = build_schema(ARRIVAL, user_id=STRING, day=LONG)
    key_cols = ["day", *MESSAGE_ID.names]
    buffer_table = KeyedTable(
        users.sparkSession,
        f"{checkpoint}/held",
        buffer_schema,
        key_cols,
        divide_by="day",
    )

    def enrich_batch(batch_df: DataFrame, write_id: str) -> None:
        logs_df, changes_df = (
            repartition_if_needed(batch_df.filter(col("side") == side))
            for side in ("log", "change")
        )
        output.users.merge(user_changes(changes_df))
        pages_df = app_log.pages(
            app_log.parse_candidate_records(logs_df, "page"), "arrived_at"
        )
        incoming_df = (
            pages_df.filter(is_entry())
            .withColumn("day", arrival_day())
            .select(*buffer_schema.names)
        )
        with output.clock.advancing(batch_df, ["change"], disorder_hours) as (
            _,
            complete_until_us,
        ):
            is_ready = unix_micros("arrived_at") < complete_until_us
            buffer_table.recover()
            buffered_df = buffer_table.read(
                day
                for day in buffer_table.divisions()
                if int(day) <= complete_until_us // DAY_US
            )
            with cached(
                incoming_df.unionByName(buffered_df.filter(is_ready)).distinct()
            ) as entries_df:
                if (ready_df := entries_df.filter(is_ready)).count():
                    user_states_df = initial_user_states(users).unionByName(
                        output.users.versions_for(ready_df)
                    )
                    output.entries.append(
                        _with_user_state(ready_df, user_states_df), write_id
                    )
                buffer_table.upsert(entries_df, delete_if=is_ready)

    combined_df = output.clock.beside(log=log_messages, change=change_messages)
    return start_job(combined_df, enrich_batch, checkpoint, interval)


def _with_user_state(entries_df: DataFrame, user_states_df: DataFrame) -> DataFrame:
    attributes = {
        "user_gender": col("gender"),
        "birthday": col("birthday"),
        "origin": when(col("arrived_at").isNull(), "snapshot").otherwise("change"),
    }
    referenced_users_df = filter_referenced_users(entries_df, user_states_df)
    joined_df = join_as_of_arrival(
        entries_df,
        "user_id",
        max_arrival_at_timestamp(),
        referenced_users_df,
        attributes,
    )
    return joined_df.withColumn("origin", coalesce_label("origin", "none"))
