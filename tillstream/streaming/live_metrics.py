"""Live traffic, trending product and sales metrics that stay exact with duplicate or late data.

A watermark would drop rows that arrive days late. Instead, each job appends the deduplicated facts
it needs to a narrow, time-partitioned ledger table, and recomputes from it only the periods that a
batch affects. Both steps are idempotent, so replaying a batch has no effect.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    try_add,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.dates import HOUR_MS, MINUTE_MS, floor_ms, utc_day
from tillstream.functions.values import coalesce_label, total
from tillstream.operators.joins import filter_by_keys
from tillstream.operators.ranking import first_per_key, top_per_group
from tillstream.schemas import (
    ARRIVAL,
    INT,
    LONG,
    STRING,
    MONEY_TOTAL,
    build_schema,
    build_string_schema,
)
from tillstream.sources.tables import KeyedTable
from tillstream.streaming.runner import DEFAULT_INTERVAL, start_job
from tillstream.warehouse.activity import (
    has_timestamp,
    has_device,
    is_entry,
    view_fingerprint,
)
from tillstream.warehouse.orders import with_day_and_hour

TRAFFIC_WINDOW_MS = 10 * MINUTE_MS
TRENDING_WINDOW_MS = HOUR_MS
TRENDING_SLIDE_MS = 15 * MINUTE_MS

# Takes rows identifying ledger partitions; returns the facts stored there plus all new facts.
_FactExtractor = Callable[[DataFrame], DataFrame]


def _start_incremental_aggregation(
    facts_df: DataFrame,
    key_cols: Sequence[str],
    aggregate: Callable[[_FactExtractor, DataFrame], DataFrame],
    summary_table: KeyedTable,
    checkpoint: str,
    interval: str,
) -> StreamingQuery:
    """Upsert the aggregates for periods with new facts, then add those facts to the ledger.

    The ledger keeps the first fact per key and is partitioned by the first of ``key_cols``. Within
    a batch, duplicates are ordered by the remaining columns, from left to right.
    """
    ledger = KeyedTable(
        facts_df.sparkSession,
        f"{checkpoint}/ledger",
        facts_df.schema,
        key_cols,
        key_cols[0],
    )
    order_cols = [name for name in facts_df.columns if name not in key_cols]

    def update_aggregates(batch_df: DataFrame, _write_id: str) -> None:
        def read_facts(periods_df: DataFrame) -> DataFrame:
            return ledger.read(ledger.divisions_of(periods_df)).unionByName(new_df)

        deduplicated_df = (
            first_per_key(batch_df, key_cols, order_cols)
            if order_cols
            else batch_df.distinct()
        )
        with ledger.unseen(deduplicated_df) as new_df:
            summary_table.upsert(aggregate(read_facts, new_df))
            ledger.insert(new_df)

    return start_job(facts_df, update_aggregates, checkpoint, interval)


def traffic_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of traffic counts per window and channel, partitioned by window date."""
    key_schema = build_schema(dt=STRING, window_start_ms=LONG, channel=STRING)
    schema = build_schema(key_schema, views=LONG, entries=LONG, dwell_ms=LONG)
    return KeyedTable(spark, path, schema, key_schema.names, divide_by="dt")


def start_traffic_windows(
    views: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Aggregate distinct views, entries and dwell time per channel in ten-minute windows."""
    facts_df = views.filter(has_timestamp()).select(
        floor_ms("ts", HOUR_MS).alias("hour_ms"),
        floor_ms("ts", TRAFFIC_WINDOW_MS).alias("window_start_ms"),
        coalesce_label("channel").alias("channel"),
        is_entry().alias("is_entry"),
        "during_time",
        view_fingerprint(),
    )

    def aggregate_traffic(read_facts: _FactExtractor, new_df: DataFrame) -> DataFrame:
        return (
            filter_by_keys(read_facts(new_df), new_df.select("window_start_ms"))
            .groupBy(
                utc_day("window_start_ms").alias("dt"), "window_start_ms", "channel"
            )
            .agg(
                count("*").alias("views"),
                count_if("is_entry").alias("entries"),
                F.sum("during_time").alias("dwell_ms"),
            )
        )

    return _start_incremental_aggregation(
        facts_df, facts_df.columns, aggregate_traffic, table, checkpoint, interval
    )


def trending_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of product rankings per one-hour sliding window, partitioned by start date."""
    key_schema = build_schema(dt=STRING, window_start_ms=LONG, rank_no=INT)
    schema = build_schema(key_schema, page_item=STRING, devices=LONG)
    return KeyedTable(spark, path, schema, key_schema.names, divide_by="dt")


def _explode_slides(start_col: str, direction: int) -> Column:
    """Explode ``start_col`` into one row per slide in a window, going forward (1) or back (-1)."""
    offsets = range(0, TRENDING_WINDOW_MS, TRENDING_SLIDE_MS)
    return explode(
        array(*(try_add(start_col, lit(direction * offset)) for offset in offsets))
    )


def start_trending_products(
    views: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    k: int = 5,
) -> StreamingQuery:
    """Rank the top ``k`` products by distinct devices in one-hour windows sliding by 15 minutes."""
    table.settings.require(k=k)
    is_product = (col("page_id") == "product") & (col("page_item_type") == "sku_id")
    is_valid_view = (
        is_product & col("page_item").isNotNull() & has_device() & has_timestamp()
    )
    facts_df = views.filter(is_valid_view).select(
        floor_ms("ts", HOUR_MS).alias("hour_ms"),
        floor_ms("ts", TRENDING_SLIDE_MS).alias("slide_ms"),
        "page_item",
        "mid",
    )
    window_starts = _explode_slides("slide_ms", -1).alias("window_start_ms")

    def rank_products(read_facts: _FactExtractor, new_df: DataFrame) -> DataFrame:
        affected_windows_df = new_df.select(window_starts).distinct()
        slides_df = affected_windows_df.select(
            _explode_slides("window_start_ms", 1).alias("slide_ms")
        )
        candidates_df = read_facts(
            slides_df.select(floor_ms("slide_ms", HOUR_MS).alias("hour_ms"))
        )
        counts_df = (
            filter_by_keys(
                candidates_df.select("*", window_starts), affected_windows_df
            )
            .groupBy("window_start_ms", "page_item")
            .agg(count_distinct("mid").alias("devices"))
        )
        top_products_df = top_per_group(
            counts_df, ["window_start_ms"], [desc("devices"), "page_item"], k
        )
        return top_products_df.withColumn("dt", utc_day("window_start_ms"))

    return _start_incremental_aggregation(
        facts_df, facts_df.columns, rank_products, table, checkpoint, interval
    )


def sales_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of hourly sales and daily running totals (up to 24 rows per day)."""
    key_schema = build_string_schema("create_date", "create_hour")
    schema = build_schema(
        key_schema,
        order_count=LONG,
        amount=MONEY_TOTAL,
        day_order_count=LONG,
        day_amount=MONEY_TOTAL,
    )
    return KeyedTable(spark, path, schema, key_schema.names)


def start_running_sales(
    headers: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain hourly order counts and revenue; a late order also updates its day's running totals.

    If an order is inserted again for the same day, its original hour and amount are kept.
    """
    key_cols = ["create_date", "id"]
    arrival_cols = [name for name in ARRIVAL.names if name in headers.columns]
    facts_df = (
        with_day_and_hour(headers)
        .filter(col("create_date").isNotNull())
        .select(*key_cols, *arrival_cols, "create_hour", "total_amount")
    )
    running_total_window = Window.partitionBy("create_date").orderBy("create_hour")

    def aggregate_sales(read_facts: _FactExtractor, new_df: DataFrame) -> DataFrame:
        return (
            read_facts(new_df)
            .groupBy("create_date", "create_hour")
            .agg(count("*").alias("order_count"), total("total_amount").alias("amount"))
            .withColumn(
                "day_order_count", F.sum("order_count").over(running_total_window)
            )
            .withColumn("day_amount", F.sum("amount").over(running_total_window))
        )

    return _start_incremental_aggregation(
        facts_df, key_cols, aggregate_sales, table, checkpoint, interval
    )
