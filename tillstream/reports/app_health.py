"""App health and data quality metrics: clicks, launches, errors, late events and bot traffic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    max_by,
    struct,
    try_add,
    unix_millis,
    when,
)

from tillstream.functions.dates import DAY_MS, HOUR_MS, MINUTE_MS, floor_ms, utc_day
from tillstream.functions.json_text import integer_or_zero
from tillstream.functions.values import coalesce_label
from tillstream.operators.ordered import running_max, add_running_aggregates
from tillstream.warehouse import app_log
from tillstream.warehouse.activity import has_timestamp, has_device, deduplicate_views

DELAY_THRESHOLDS_MS = {"over_1m": MINUTE_MS, "over_1h": HOUR_MS, "over_24h": DAY_MS}


def click_through(messages: DataFrame) -> DataFrame:
    """Compute impressions, clicks and click-through rate per page, display type and slot."""
    by_slot = app_log.extract_impressions(messages).groupBy(
        coalesce_label("page_id").alias("page_id"),
        coalesce_label("display_type").alias("display_type"),
        coalesce_label("display_pos_id").alias("pos_id"),
    )
    counts = by_slot.agg(
        count("*").alias("impressions"), count_if("clicked").alias("clicks")
    )
    return counts.withColumn("click_rate", col("clicks") / col("impressions"))


def launch_health(messages: DataFrame) -> DataFrame:
    """Compute error rate, mean launch time and splash ad skips per app version and OS."""
    records = app_log.parse_records(messages, ["start"]).filter(
        col("common").isNotNull()
    )
    is_launch = app_log.has_section("start")
    loading_ms = integer_or_zero(col("start.loading_time"))
    ad_shown = is_launch & col("start.open_ad_id").isNotNull()
    ad_skipped = integer_or_zero(col("start.open_ad_skip_ms")) > 0
    events = records.select(
        app_log.text_digest(),
        coalesce_label("common.vc").alias("version_code"),
        coalesce_label("common.os").alias("operate_system"),
        col("is_error").alias("failed"),
        is_launch.alias("launched"),
        when(is_launch & (loading_ms > 0), loading_ms).alias("loading_ms"),
        ad_shown.alias("saw_ad"),
        (ad_shown & ad_skipped).alias("skipped_ad"),
    )
    return (
        events.distinct()
        .groupBy("version_code", "operate_system")
        .agg(
            count("*").alias("records"),
            count_if("failed").alias("errors"),
            (count_if("failed") / count("*")).alias("error_rate"),
            count_if("launched").alias("launches"),
            avg("loading_ms").alias("mean_loading_ms"),
            count_if("saw_ad").alias("ads"),
            count_if("skipped_ad").alias("ads_skipped"),
        )
    )


def summarize_lateness(views: DataFrame) -> DataFrame:
    """Summarize arrival delay and lag behind the running max event time, per arrival date."""
    timestamps = views.filter(has_timestamp()).select(
        "arrival_no", "ts", unix_millis("arrived_at").alias("arrived_ms")
    )
    delay = col("arrived_ms") - col("ts")
    event_time_lag = col("newest_ts") - col("ts")
    return (
        add_running_aggregates(
            timestamps, [], ["arrival_no"], newest_ts=running_max("ts")
        )
        .groupBy(utc_day("arrived_ms").alias("arrival_dt"))
        .agg(
            count("*").alias("views"),
            count_if(delay < 0).alias("ahead"),
            *(
                count_if(delay > threshold).alias(name)
                for name, threshold in DELAY_THRESHOLDS_MS.items()
            ),
            count_if(event_time_lag > 0).alias("out_of_order"),
            F.max(delay).alias("max_delay_ms"),
            F.max(event_time_lag).alias("max_disorder_ms"),
        )
    )


def detect_bursts(views: DataFrame, threshold: int = 10) -> DataFrame:
    """Find each device's peak view count in a one-minute sliding window.

    A device is ``flagged`` if its peak is at least ``threshold``.

    Each view increments the count at its event time and decrements it one minute later, in the
    next minute bucket. Each bucket can therefore be computed independently, which limits a window
    partition (one device and minute) to 120,000 rows.
    """
    view_counts = (
        deduplicate_views(views.filter(has_device() & has_timestamp()))
        .groupBy("mid", "ts")
        .agg(count("*").alias("views"))
    )
    expiry_ts = try_add("ts", lit(MINUTE_MS))
    increment = struct("ts", col("views").alias("change"))
    decrement = struct(expiry_ts.alias("ts"), (-col("views")).alias("change"))
    minute_window = Window.partitionBy("mid", floor_ms("ts", MINUTE_MS))
    prev_minute_views = -F.sum(least("change", lit(0))).over(minute_window)
    return (
        view_counts.select("mid", inline(array(increment, decrement)))
        .withColumn(
            "burst",
            prev_minute_views + F.sum("change").over(minute_window.orderBy("ts")),
        )
        .filter(col("change") > 0)
        .groupBy("mid")
        .agg(
            F.sum("change").alias("views"),
            F.max("burst").alias("peak_views"),
            max_by("ts", struct("burst", -col("ts"))).alias("peak_ts"),
            (F.max("burst") >= threshold).alias("flagged"),
        )
    )
