"""Plans for page traffic and search analytics."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.shape import cast_money_to_double
from tillstream.reports import app_health, catalogue_search, traffic
from tillstream.sources.catalog import read_orders, read_table, stream_backlog
from tillstream.sources.workspace import new_work_dir
from tillstream.streaming import live_metrics, sessions
from tillstream.streaming.runner import AVAILABLE_NOW


def page_traffic_windows_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the deduplicated page view stream by channel in ten-minute tumbling windows."""
    output = output or new_work_dir(spark, "traffic-windows")
    table = live_metrics.traffic_table(spark, f"{output}/windows")
    live_metrics.start_traffic_windows(
        stream_backlog(spark, data_dir, "page_log"),
        table,
        f"{output}/checkpoint",
        AVAILABLE_NOW,
    ).awaitTermination()
    return table.read().drop("dt")


def trending_products_stream(
    spark: SparkSession, data_dir: str, k: int = 5, output: str | None = None
) -> DataFrame:
    """Maintain the top ``k`` viewed products for each one-hour sliding window."""
    output = output or new_work_dir(spark, "trending-products")
    table = live_metrics.trending_table(spark, f"{output}/rankings")
    live_metrics.start_trending_products(
        stream_backlog(spark, data_dir, "page_log"),
        table,
        f"{output}/checkpoint",
        AVAILABLE_NOW,
        k,
    ).awaitTermination()
    return table.read().drop("dt")


def device_sessions_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize the page view stream by device with a 30-minute inactivity gap."""
    output = output or new_work_dir(spark, "sessions")
    table = sessions.session_table(spark, f"{output}/sessions")
    sessions.start_sessions(
        stream_backlog(spark, data_dir, "page_log"),
        table,
        f"{output}/checkpoint",
        AVAILABLE_NOW,
    ).awaitTermination()
    return table.read().select(*sessions.SESSION.names)


def visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each device's visits with page depth, dwell time, landing page and exit page."""
    return traffic.summarize_visits(read_table(spark, data_dir, "page_log"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions for a flow diagram."""
    return traffic.compute_page_transitions(read_table(spark, data_dir, "page_log"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per day at each funnel step: product, cart, checkout and payment."""
    return traffic.compute_funnel(read_table(spark, data_dir, "page_log"))


def dwell_time_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of dwell time per page and day."""
    return traffic.estimate_dwell_quantiles(read_table(spark, data_dir, "page_log"))


def heavy_products_approx(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: products with at least ``share`` of a day's product views."""
    return traffic.find_heavy_hitter_products(
        read_table(spark, data_dir, "page_log"), share
    )


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the product-to-product transition graph."""
    return traffic.compute_product_centrality(read_table(spark, data_dir, "page_log"))


def page_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of eventually reaching payment from each page and product page."""
    return traffic.compute_conversion_probability(
        read_table(spark, data_dir, "page_log")
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late and out-of-order page views per day."""
    return app_health.summarize_lateness(read_table(spark, data_dir, "page_log"))


def burst_devices(spark: SparkSession, data_dir: str, flag_from: int = 10) -> DataFrame:
    """Find each device's peak views per minute to detect bots and shared device IDs."""
    return app_health.detect_bursts(read_table(spark, data_dir, "page_log"), flag_from)


def top_search_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` search terms per day after normalizing case and whitespace."""
    return catalogue_search.get_top_search_terms(
        read_table(spark, data_dir, "page_log"), k
    )


def keyword_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute same-day sales of the products matching each search keyword."""
    views = read_table(spark, data_dir, "page_log")
    return cast_money_to_double(
        catalogue_search.compute_keyword_sales(views, *read_orders(spark, data_dir))
    )


def keyword_relevance_rank(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` most relevant product names for each search keyword."""
    views, lines = (
        read_table(spark, data_dir, name) for name in ("page_log", "order_detail")
    )
    return catalogue_search.rank_product_names_by_keyword(views, lines, k)
