"""Plans that analyze sales by product, buyer and channel."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.dates import DayRange
from tillstream.operators.shape import cast_money_to_double, fill_numeric_nulls
from tillstream.plans.defaults import ITEM_TEXT, REPORT_DAY
from tillstream.reports import dashboard, sales
from tillstream.sources.catalog import read_orders, read_table, stream_backlog
from tillstream.sources.workspace import materialize_to_parquet, new_work_dir
from tillstream.streaming import live_metrics
from tillstream.streaming.runner import AVAILABLE_NOW
from tillstream.warehouse.dimensions import ATTRIBUTES, Dimensions, with_user
from tillstream.warehouse.orders import (
    WIDE_SOURCE_SCHEMA,
    HEADER_FIELDS,
    LINE_FIELDS,
    get_order_lines_for_days,
)

_SEARCH_COLUMNS = ["sku_name", "split_total_amount"]


def _query_item_sales(
    spark: SparkSession, data_dir: str, text: str, day: str, by: str
) -> DataFrame:
    lines = get_order_lines_for_days(
        *read_orders(spark, data_dir), ["user_id"], _SEARCH_COLUMNS, DayRange(day, day)
    )
    lines = with_user(lines, read_table(spark, data_dir, "user_info"), ages_on=day)
    return cast_money_to_double(dashboard.get_item_sales(lines, text, day, by))


def stats_by_item_gender(
    spark: SparkSession, data_dir: str, text: str = ITEM_TEXT, day: str = REPORT_DAY
) -> DataFrame:
    """Aggregate a day's sales of products matching `text` by buyer gender."""
    return _query_item_sales(spark, data_dir, text, day, "gender")


def stats_by_item_age(
    spark: SparkSession, data_dir: str, text: str = ITEM_TEXT, day: str = REPORT_DAY
) -> DataFrame:
    """Aggregate a day's sales of products matching `text` by buyer age band as of that day."""
    return _query_item_sales(spark, data_dir, text, day, "age")


def item_amount_top_buckets(
    spark: SparkSession,
    data_dir: str,
    text: str = ITEM_TEXT,
    day: str = REPORT_DAY,
    field: str = "user_id",
    buckets: int = dashboard.DEFAULT_BUCKETS,
) -> DataFrame:
    """Aggregate a day's sales of matching products for the most frequent values of `field`."""
    is_dimension_attribute = field in ATTRIBUTES.names
    required_columns = ["user_id", "province_id"] if is_dimension_attribute else [field]
    header_columns = [
        name for name in (*HEADER_FIELDS, "create_hour") if name in required_columns
    ]
    line_columns = [name for name in LINE_FIELDS if name in (field, *_SEARCH_COLUMNS)]
    lines = get_order_lines_for_days(
        *read_orders(spark, data_dir), header_columns, line_columns, DayRange(day, day)
    )
    if is_dimension_attribute:
        lines = Dimensions.in_folder(spark, data_dir).enrich(lines, ages_on=day)
    return cast_money_to_double(
        dashboard.get_item_sales_buckets(lines, text, day, field, buckets)
    )


def detail_by_item(
    spark: SparkSession,
    data_dir: str,
    text: str = ITEM_TEXT,
    day: str = REPORT_DAY,
    page_no: int = 1,
    page_size: int = dashboard.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return a page of a day's order lines matching `text`, highlighted and ranked by relevance."""
    lines = get_order_lines_for_days(
        *read_orders(spark, data_dir),
        header_columns=["user_id", "province_id", "total_amount"],
        line_columns=["create_time", "order_price", "sku_name", "sku_num"],
        days=DayRange(day, day),
    )
    # The lines are read twice (for statistics and hits), so materialize them to run the join once.
    hits = dashboard.search_item_details(
        materialize_to_parquet(lines), text, day, page_no, page_size
    ).hits
    # Enrich only the rows on the requested page.
    enriched_hits = Dimensions.in_folder(spark, data_dir).enrich(hits, ages_on=day)
    columns = ["hit_no", "detail_id", "total", "score", *dashboard.DETAIL_COLUMNS]
    return cast_money_to_double(
        fill_numeric_nulls(enriched_hits.select(*columns), WIDE_SOURCE_SCHEMA)
    )


def detail_by_item_export(
    spark: SparkSession,
    data_dir: str,
    text: str = ITEM_TEXT,
    page_size: int = dashboard.DEFAULT_PAGE_SIZE,
    output: str | None = None,
) -> DataFrame:
    """Export all order lines matching `text` as JSON, with page numbers and partitioned by day."""
    output = output or new_work_dir(spark, "item-export")
    lines = get_order_lines_for_days(
        *read_orders(spark, data_dir), line_columns=_SEARCH_COLUMNS
    )
    pages = cast_money_to_double(
        dashboard.paginate_item_details(lines, text, page_size)
    )
    pages.hint("rebalance", "create_date").write.partitionBy("create_date").json(output)
    return spark.read.schema(pages.schema).json(output).select(*pages.columns)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by day and province, with subtotals and grand total."""
    headers, provinces = (
        read_table(spark, data_dir, name) for name in ("order_info", "base_province")
    )
    return cast_money_to_double(sales.compute_revenue_rollup(headers, provinces))


def sales_running_total_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly sales and daily running totals from the order header stream."""
    output = output or new_work_dir(spark, "running-sales")
    table = live_metrics.sales_table(spark, f"{output}/totals")
    live_metrics.start_running_sales(
        stream_backlog(spark, data_dir, "order_info"),
        table,
        f"{output}/checkpoint",
        AVAILABLE_NOW,
    ).awaitTermination()
    return cast_money_to_double(table.read())


def top_products_by_province(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return the top `k` products by revenue for each day and province."""
    return cast_money_to_double(
        sales.get_best_sellers(*read_orders(spark, data_dir), k)
    )


def order_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the channel of its buyer's last entry page in the prior 24 hours."""
    headers, page_views = (
        read_table(spark, data_dir, name) for name in ("order_info", "page_log")
    )
    return cast_money_to_double(sales.attribute_orders_to_channels(headers, page_views))


def active_user_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily conversion rate of active users and the amount they spent."""
    page_views, headers = (
        read_table(spark, data_dir, name) for name in ("page_log", "order_info")
    )
    return cast_money_to_double(sales.compute_daily_conversion(page_views, headers))


def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return cast_money_to_double(
        sales.compute_rfm_scores(read_table(spark, data_dir, "order_info"))
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """For each product, return the `k` products most often bought in the same order."""
    return sales.find_products_bought_together(
        read_table(spark, data_dir, "order_detail"), k
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets in orders as candidates for product bundles."""
    return sales.find_frequent_bundles(read_table(spark, data_dir, "order_detail"))
