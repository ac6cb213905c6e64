"""Sessionization by device and inactivity gap, merging sessions when a late view connects them."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.dates import DAY_MS, HOUR_MS, MINUTE_MS, floor_ms
from tillstream.operators.joins import filter_by_keys
from tillstream.schemas import LONG, STRING, build_schema
from tillstream.sources.tables import KeyedTable
from tillstream.streaming.runner import DEFAULT_INTERVAL, start_job
from tillstream.warehouse.activity import has_timestamp, has_device, view_fingerprint

SESSION = build_schema(
    mid=STRING, start_ts=LONG, end_ts=LONG, views=LONG, dwell_ms=LONG
)

_LONG_SESSION_THRESHOLD_MS = 6 * HOUR_MS
_LONG_SESSION_PARTITION = -1


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the session table, partitioned by end day (days since the Unix epoch).

    The few unusually long sessions have a dedicated partition. A view can only merge with those
    or with sessions that end within a few hours of it, so all other partitions are pruned.
    """
    schema = build_schema(SESSION, end_day=LONG, last_write=STRING)
    return KeyedTable(spark, path, schema, ["end_day", "mid", "start_ts"], "end_day")


def start_sessions(
    views: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    idle_minutes: int = 30,
) -> StreamingQuery:
    """Maintain one row per session, open or closed, accepting all late views but no duplicates."""
    table.settings.require(idle_minutes=idle_minutes)
    gap_ms = idle_minutes * MINUTE_MS
    valid_views = views.filter(has_device() & has_timestamp()).select(
        floor_ms("ts", HOUR_MS).alias("hour_ms"),
        "mid",
        "ts",
        "during_time",
        view_fingerprint(),
    )
    key_schema = valid_views.select("hour_ms", "fingerprint").schema
    seen_views = KeyedTable(
        views.sparkSession,
        f"{checkpoint}/counted",
        key_schema,
        key_schema.names,
        "hour_ms",
    )
    search_offsets_ms = (-gap_ms, gap_ms + _LONG_SESSION_THRESHOLD_MS)
    candidate_days = sequence(
        *(floor((col("ts") + float(ms)) / DAY_MS) for ms in search_offsets_ms)
    )

    def process_batch(batch_df: DataFrame, write_id: str) -> None:
        with seen_views.unseen(batch_df.distinct()) as new_views:
            days = table.divisions_of(
                new_views.select(explode(candidate_days).alias("end_day"))
            )
            if not days:
                return
            table.recover()
            stored_sessions = filter_by_keys(
                table.read([*days, _LONG_SESSION_PARTITION]), new_views.select("mid")
            )
            merged = _merge_sessions(
                _build_partial_sessions(new_views, gap_ms),
                stored_sessions,
                gap_ms,
                write_id,
            )
            table.upsert(_to_session_upserts(merged), delete_if=col("absorbed"))
            seen_views.insert(new_views)

    return start_job(valid_views, process_batch, checkpoint, interval)


def _build_partial_sessions(views: DataFrame, gap_ms: int) -> DataFrame:
    """Pre-aggregate each device's views into ``gap_ms`` buckets, which cannot span two sessions.

    This limits skew from busy devices: only one row per bucket reaches the merge window.
    """
    return (
        views.groupBy("mid", floor_ms("ts", gap_ms))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("views"),
            F.sum("during_time").alias("dwell_ms"),
        )
        .select(*SESSION.names)
    )


def _with_session_number(intervals: DataFrame, gap_ms: int) -> DataFrame:
    """Add ``session_no``, incremented when a row starts over ``gap_ms`` after all prior ends."""
    device_window = Window.partitionBy("mid").orderBy("start_ts", "end_ts")
    max_previous_end = F.max("end_ts").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "after_gap", col("start_ts") - max_previous_end > gap_ms
    )
    return flagged.withColumn("session_no", count_if("after_gap").over(device_window))


def _merge_sessions(
    partial_sessions: DataFrame, stored_sessions: DataFrame, gap_ms: int, write_id: str
) -> DataFrame:
    """Return the sessions created or extended by ``partial_sessions``.

    ``stored_keys`` lists the stored sessions that each one replaces. Those are more than ``gap_ms``
    apart, so the list holds at most one key per ``gap_ms`` of session duration.
    """
    is_stored = col("last_write").isNotNull()

    def idempotent_sum(name: str) -> Column:
        # On replay, a session already written by this batch includes the other rows' totals.
        written_total = F.max(when(col("last_write") == write_id, col(name)))
        return coalesce(written_total, F.sum(name)).alias(name)

    return (
        _with_session_number(
            partial_sessions.unionByName(stored_sessions, allowMissingColumns=True),
            gap_ms,
        )
        .groupBy("mid", "session_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            idempotent_sum("views"),
            idempotent_sum("dwell_ms"),
            collect_list(when(is_stored, struct("end_day", "start_ts"))).alias(
                "stored_keys"
            ),
            bool_or(~is_stored).alias("has_new_views"),
        )
        .filter("has_new_views")
        .withColumn("last_write", lit(write_id))
    )


def _to_session_upserts(merged: DataFrame) -> DataFrame:
    """Return an upsert per merged session and an ``absorbed`` tombstone per obsolete key."""
    is_long = col("end_ts") - col("start_ts") > _LONG_SESSION_THRESHOLD_MS
    partition = when(is_long, _LONG_SESSION_PARTITION).otherwise(
        floor(col("end_ts") / DAY_MS)
    )
    session_key = struct(partition.alias("end_day"), "start_ts")
    exploded = merged.withColumn(
        "key", explode(array_union(array(session_key), "stored_keys"))
    )
    return exploded.withColumns(
        {
            "absorbed": col("key") != session_key,
            "end_day": col("key.end_day"),
            "start_ts": col("key.start_ts"),
        }
    )
