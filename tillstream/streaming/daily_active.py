"""Count each device once per day, regardless of how late its entries arrive.

Deduplication state is stored in tables partitioned by day. No watermark is used, so late entries
are never dropped, and each batch reads only the partitions that its rows belong to.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.dates import UTC_ZONE, utc_day, utc_hour, to_local_ms
from tillstream.functions.values import total
from tillstream.schemas import (
    TIMESTAMP,
    LONG,
    PAGE_LOG,
    build_schema,
    select_fields,
    build_string_schema,
)
from tillstream.sources.tables import (
    AppendOnlyTable,
    KeyedTable,
    sorts_after,
    sorts_before,
)
from tillstream.sources.workspace import cached
from tillstream.sources.writes import side_by_side
from tillstream.streaming.clock import union_streams
from tillstream.streaming.runner import DEFAULT_INTERVAL, start_job
from tillstream.warehouse.activity import (
    DAY_AND_DEVICE,
    ENTRY_ORDER,
    first_entries,
    has_device,
    is_entry,
    require_time_zone,
)
from tillstream.warehouse.dimensions import ATTRIBUTES, DimensionSource

STAGES = ("page_views", "entry_pages", "first_entries")

_STAGE_COUNTS = build_schema(
    build_string_schema("batch", "dt"), **dict.fromkeys(STAGES, LONG)
)
_ENTRY = select_fields(PAGE_LOG, "arrival_no", "ts", "page_id", "arrived_at")


def stage_count_table(daily_active: KeyedTable) -> AppendOnlyTable:
    """Return the daily-active job's table of view counts per batch, day and stage."""
    path = f"{daily_active.folder.path}/_reports/stage_counts"
    return AppendOnlyTable(daily_active.spark, path, _STAGE_COUNTS)


def start_daily_active(
    views: DataFrame,
    read_dimensions: Callable[[], DimensionSource],
    table: KeyedTable,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    ages_on: str | None = None,
    zone: str = UTC_ZONE,
    dimension_changes: DataFrame | None = None,
) -> StreamingQuery:
    """Enrich and upsert the earliest entry per device and day, and record per-batch stage counts.

    An earlier entry that arrives late replaces the stored one. Days and hours are computed in
    ``zone``, which must not change for the lifetime of the table. If a ``dimension_changes`` stream
    is provided, stored entries that arrived at or after a change are re-enriched.
    """
    require_time_zone(table, zone)
    table.settings.require(enriched=True)
    day = utc_day(to_local_ms("ts", zone)).alias("dt")
    last_arrival_schema = build_schema(build_string_schema("dt"), arrived_at=TIMESTAMP)
    last_arrivals = KeyedTable(
        table.spark, f"{checkpoint}/last_arrivals", last_arrival_schema, ["dt"]
    )

    def enrich_entries(entries_df: DataFrame) -> DataFrame:
        return read_dimensions().used_by(entries_df).enrich(entries_df, ages_on)

    def project_for_cache(batch_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the day of every view, but the full row only for entries, to limit cache size."""
        entry = when(is_entry(), struct("*")).alias("entry")
        return batch_df.select(day, is_entry().alias("is_entry"), entry, *extra_cols)

    def upsert_first_entries(views_df: DataFrame, write_id: str) -> None:
        def write_stage_counts(new_df: DataFrame) -> None:
            input_flags_df = views_df.selectExpr(
                "dt", "1 AS page_views", "int(is_entry) AS entry_pages"
            )
            stage_flags_df = input_flags_df.unionByName(
                new_df.selectExpr("dt", "1 AS first_entries"), True
            )
            stage_count_table(table).append(
                _count_views_by_stage(stage_flags_df, write_id), write_id
            )

        with cached(first_entries(views_df.select("entry.*"), zone=zone)) as entries_df:
            entries_df.count()
            table.recover()
            # If the table is empty, every entry is new, so counting needs no user or province join.
            on_new_rows = (
                write_stage_counts
                if table.divisions()
                else lambda _: write_stage_counts(entries_df)
            )
            table.upsert(
                enrich_entries(entries_df),
                sorts_before(*ENTRY_ORDER),
                announce=on_new_rows,
            )

    def reenrich_stale_entries(changes_df: DataFrame) -> None:
        earliest_change_us = changes_df.agg(unix_micros(F.min("arrived_at"))).first()[0]
        if earliest_change_us is not None:
            arrived_since_change = col("arrived_at") >= timestamp_micros(
                lit(earliest_change_us)
            )
            table.recover()
            candidates_df = table.read(
                table.divisions_of(last_arrivals.read().filter(arrived_since_change))
            )
            with cached(
                candidates_df.filter(arrived_since_change).drop(*ATTRIBUTES.names)
            ) as entries_df:
                if entries_df.count():
                    table.upsert(enrich_entries(entries_df))

    def merge_batch(batch_df: DataFrame, write_id: str) -> None:
        with cached(project_for_cache(batch_df)) as views_df:
            upsert_first_entries(views_df, write_id)

    def merge_batch_with_changes(batch_df: DataFrame, write_id: str) -> None:
        with cached(project_for_cache(batch_df, "side", "arrived_at")) as projected_df:
            views_df, changes_df = (
                projected_df.filter(col("side") == side) for side in ("view", "change")
            )
            last_arrivals.recover()
            if last_arrivals.divisions():
                reenrich_stale_entries(changes_df)
            max_arrivals_df = views_df.groupBy("dt").agg(
                F.max("arrived_at").alias("arrived_at")
            )
            last_arrivals.upsert(max_arrivals_df, sorts_after("arrived_at"))
            upsert_first_entries(views_df, write_id)

    if dimension_changes is None:
        return start_job(views, merge_batch, checkpoint, interval)
    combined_df = union_streams(
        view=views, change=dimension_changes.select("arrived_at")
    )
    return start_job(combined_df, merge_batch_with_changes, checkpoint, interval)


class FirstArrivals:
    """Append-only output tables of :func:`start_first_arrivals`, stored under one path.

    ``entries`` has one row per day and device. ``repeats`` counts the duplicate entries suppressed
    per device in each batch, and ``stage_counts`` counts each batch's views per stage.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        entry_schema = build_schema(build_string_schema("dt", "mid", "hr"), _ENTRY)
        repeat_schema = build_schema(
            build_string_schema("dt", "mid"), arrived_at=TIMESTAMP, suppressed=LONG
        )
        self.entries = AppendOnlyTable(spark, f"{path}/entries", entry_schema, ["dt"])
        self.repeats = AppendOnlyTable(spark, f"{path}/repeats", repeat_schema)
        self.stage_counts = AppendOnlyTable(
            spark, f"{path}/stage_counts", _STAGE_COUNTS
        )


def start_first_arrivals(
    views: DataFrame,
    output: FirstArrivals,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Emit the first entry to arrive per device and day immediately, and never update it.

    Deduplication state is stored with the checkpoint. If it is lost, it is rebuilt from the ``mid``
    field of the stored daily partitions, so no device is counted twice.
    """
    key_schema = build_string_schema(*DAY_AND_DEVICE)
    seen_devices = KeyedTable(
        views.sparkSession,
        f"{checkpoint}/seen_devices",
        key_schema,
        key_schema.names,
        "dt",
    )
    seen_devices.load_once(output.entries.read_field("mid").toDF(*key_schema.names))

    def emit_first_entries(batch_df: DataFrame, write_id: str) -> None:
        with cached(_aggregate_views(batch_df)) as agg_df, seen_devices.unseen(
            agg_df.filter(has_device())
        ) as new_df:
            first_entries_df = new_df.select(*key_schema.names, "first.*").withColumn(
                "hr", utc_hour("ts")
            )
            counts_df = agg_df.unionByName(
                new_df.select(*key_schema.names, lit(1).alias("first_entries")),
                allowMissingColumns=True,
            )
            side_by_side(
                batch_df.sparkSession,
                partial(output.entries.append, first_entries_df, write_id),
                partial(
                    output.repeats.append, _count_repeat_entries(counts_df), write_id
                ),
                partial(
                    output.stage_counts.append,
                    _count_views_by_stage(counts_df, write_id),
                    write_id,
                ),
            )
            seen_devices.insert(new_df)

    return start_job(
        views.select("mid", "last_page_id", *_ENTRY.names),
        emit_first_entries,
        checkpoint,
        interval,
    )


def _aggregate_views(views: DataFrame) -> DataFrame:
    """Aggregate views by day and device, grouping non-entry views under a null ``mid``."""
    return views.groupBy(
        utc_day("ts").alias("dt"), when(is_entry(), col("mid")).alias("mid")
    ).agg(
        count("*").alias("page_views"),
        count_if(is_entry()).alias("entry_pages"),
        F.min(struct(*_ENTRY.names)).alias("first"),
    )


def _count_repeat_entries(counts_df: DataFrame) -> DataFrame:
    """Count the batch's suppressed duplicate entries per day and device."""
    suppressed = total("entry_pages") - total("first_entries")
    return (
        counts_df.filter(has_device())
        .groupBy(*DAY_AND_DEVICE)
        .agg(
            F.min("first.arrived_at").alias("arrived_at"),
            suppressed.alias("suppressed"),
        )
        .filter(col("suppressed") > 0)
    )


def _count_views_by_stage(counts_df: DataFrame, write_id: str) -> DataFrame:
    """Count the batch's views that passed each stage, per day."""
    grouped_by_day = counts_df.groupBy(lit(write_id).alias("batch"), "dt")
    return grouped_by_day.agg(*(total(stage).alias(stage) for stage in STAGES))
