"""Plans that build the daily-active table and report on active devices."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillstream.functions.dates import UTC_ZONE, DayRange, parse_day, previous_day
from tillstream.functions.values import coalesce_zero
from tillstream.plans.defaults import MIDDAY, REPORT_DAY
from tillstream.reports import audience, dashboard
from tillstream.schemas import ARRIVAL
from tillstream.sources.catalog import (
    backlog_options,
    read_table,
    read_topic,
    stream_backlog,
    stream_table,
)
from tillstream.sources.topics import FolderTopics
from tillstream.sources.workspace import new_work_dir
from tillstream.streaming.daily_active import (
    STAGES,
    FirstArrivals,
    start_daily_active,
    start_first_arrivals,
)
from tillstream.streaming.log_split import start_log_publisher
from tillstream.streaming.runner import AVAILABLE_NOW
from tillstream.warehouse import activity, app_log
from tillstream.warehouse.activity import DAY_AND_DEVICE
from tillstream.warehouse.dimensions import Dimensions


def dau_table_stream(
    spark: SparkSession,
    data_dir: str,
    ages_on: str = REPORT_DAY,
    output: str | None = None,
) -> DataFrame:
    """Update the enriched daily-active table from the page stream and return it."""
    output = output or new_work_dir(spark, "daily-active")
    table = activity.daily_active_table(spark, f"{output}/daily_active")
    start_daily_active(
        stream_backlog(spark, data_dir, "page_log"),
        partial(Dimensions.in_folder, spark, data_dir),
        table,
        f"{output}/checkpoint",
        AVAILABLE_NOW,
        ages_on,
    ).awaitTermination()
    return table.read().drop(*ARRIVAL.names)


def raw_log_to_dau_dashboard(
    spark: SparkSession,
    data_dir: str,
    ages_on: str = REPORT_DAY,
    output: str | None = None,
) -> DataFrame:
    """Run the activity pipeline: raw log, page topic, daily-active table, hourly counts."""
    output = output or new_work_dir(spark, "activity-chain")
    topics = FolderTopics(spark, f"{output}/topics")
    start_log_publisher(
        stream_backlog(spark, data_dir, "log_messages"),
        topics,
        f"{output}/publisher_checkpoint",
        AVAILABLE_NOW,
        destinations=[app_log.PAGE_TOPIC, app_log.REJECTS],
    ).awaitTermination()

    table = activity.daily_active_table(spark, f"{output}/daily_active")
    read_dimensions = partial(Dimensions.in_folder, spark, data_dir)
    pages = topics.subscribe(app_log.PAGE_TOPIC, **backlog_options(spark))
    start_daily_active(
        app_log.decode_page_messages(pages),
        read_dimensions,
        table,
        f"{output}/daily_active_checkpoint",
        AVAILABLE_NOW,
        ages_on,
    ).awaitTermination()
    return audience.compute_hourly_coverage(table.read(), read_dimensions())


def dau_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: str | None = None,
    last_day: str | None = None,
    enrich: bool = False,
    ages_on: str = REPORT_DAY,
    zone: str = UTC_ZONE,
    output: str | None = None,
) -> DataFrame:
    """Backfill a date range of the daily-active table from both the page history and the raw log.

    If the table already has user and province attributes, it is enriched regardless of ``enrich``.
    """
    output = output or new_work_dir(spark, "daily-active")
    table = activity.daily_active_table(spark, f"{output}/daily_active")
    enrich = enrich or activity.is_enriched(table)
    records = app_log.parse_candidate_records(
        read_topic(spark, data_dir, "log_messages"), "page"
    )
    activity.rebuild_daily_active(
        table,
        read_table(spark, data_dir, "page_log"),
        app_log.pages(records, "arrived_at"),
        days=DayRange(first_day, last_day),
        dimensions=Dimensions.in_folder(spark, data_dir) if enrich else None,
        ages_on=ages_on,
        zone=zone,
    )
    is_from_history = col("msg_partition") == activity.HISTORY_PARTITION
    origin = when(is_from_history, "page_log").otherwise("log_messages")
    return table.read().select(
        "dt", "mid", "hr", "user_id", "channel", "page_id", "ts", origin.alias("origin")
    )


def daily_table_upsert(
    spark: SparkSession,
    data_dir: str,
    split_at: str = MIDDAY,
    output: str | None = None,
) -> DataFrame:
    """Upsert each device's last page view per day in two batches, then replay the second batch."""
    table = activity.last_page_table(spark, output or new_work_dir(spark, "last-pages"))
    views = read_table(spark, data_dir, "page_log")
    is_before_split = col("arrived_at") < lit(split_at).cast("timestamp")
    for batch_filter in (is_before_split, ~is_before_split, ~is_before_split):
        activity.save_last_pages(table, views.filter(batch_filter))
    return table.read()


def _run_first_arrivals(
    views: DataFrame, output: str, checkpoint: str = "checkpoint"
) -> FirstArrivals:
    tables = FirstArrivals(views.sparkSession, output)
    start_first_arrivals(
        views, tables, f"{output}/{checkpoint}", AVAILABLE_NOW
    ).awaitTermination()
    return tables


def daily_first_entry_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each device once per day, as soon as its first entry arrives."""
    output = output or new_work_dir(spark, "first-arrivals")
    tables = _run_first_arrivals(stream_table(spark, data_dir, "page_log"), output)
    return tables.entries.read().drop("arrived_at")


def dau_stage_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum the micro-batch counts of page views, entries and first entries by day."""
    output = output or new_work_dir(spark, "first-arrivals")
    stage_counts = _run_first_arrivals(
        stream_backlog(spark, data_dir, "page_log"), output
    ).stage_counts
    return (
        stage_counts.read()
        .groupBy("dt")
        .agg(*(F.sum(stage).alias(stage) for stage in STAGES))
    )


def dau_state_restore(
    spark: SparkSession, data_dir: str, lost_at: str = MIDDAY, output: str | None = None
) -> DataFrame:
    """Simulate checkpoint loss at ``lost_at`` and restore first-entry state from stored output."""
    output = output or new_work_dir(spark, "first-arrivals")
    views = stream_table(spark, data_dir, "page_log")
    is_before_loss = col("arrived_at") < lit(lost_at).cast("timestamp")
    _run_first_arrivals(views.filter(is_before_loss), output, "lost_checkpoint")
    tables = _run_first_arrivals(views.filter(~is_before_loss), output)

    duplicate_counts = (
        tables.repeats.read()
        .filter(~is_before_loss)
        .groupBy(*DAY_AND_DEVICE)
        .agg(F.sum("suppressed").alias("suppressed"))
    )
    return (
        tables.entries.read()
        .join(duplicate_counts, DAY_AND_DEVICE, "left")
        .select(
            *DAY_AND_DEVICE,
            when(is_before_loss, "restored").otherwise("new").alias("origin"),
            coalesce_zero("suppressed").alias("suppressed"),
        )
    )


def dau_realtime(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Return total and hourly active devices for ``day``, plus the previous day's hourly counts."""
    date_range = DayRange(str(previous_day(day)), str(parse_day(day)))
    views = read_table(spark, data_dir, "page_log").filter(date_range.covers_ms("ts"))
    return dashboard.count_active_devices(activity.first_entries(views), day)


def dau_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active devices by channel, brand, new-device flag, province and gender."""
    first_entries = activity.first_entries(read_table(spark, data_dir, "page_log"))
    return audience.compute_segment_shares(
        Dimensions.in_folder(spark, data_dir).enrich(first_entries)
    )


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N device retention, with cohorts defined by first active day."""
    return audience.compute_retention(read_table(spark, data_dir, "page_log"))


def new_device_flag_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page view's new-device flag, cleared if the device was seen on an earlier day."""
    repaired = audience.repair_new_flags(read_table(spark, data_dir, "page_log"))
    return repaired.select("arrival_no", "mid", "is_new", "repaired")


def rolling_active_devices_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active devices from one stored sketch per day."""
    table = audience.device_sketch_table(
        spark, output or new_work_dir(spark, "device-sketches")
    )
    audience.save_device_sketches(table, read_table(spark, data_dir, "page_log"))
    return audience.estimate_rolling_reach(table.read())


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each device to its cluster of linked devices and users."""
    return audience.find_device_clusters(read_table(spark, data_dir, "page_log"))
