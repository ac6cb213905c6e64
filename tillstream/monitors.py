"""Entry points for streaming jobs that monitor traffic, sales and orders alongside the warehouse.

Locations, ``interval`` and ``source_options`` work as they do in ``services``. Page views are read
from the page topic or Parquet files, and orders from the router's insert topics or Parquet files.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.sources.topics import SourceOptions, is_topic_source, open_messages
from tillstream.streaming import live_metrics, order_changes, order_join, sessions
from tillstream.streaming.inputs import open_headers, open_lines, open_views
from tillstream.streaming.runner import DEFAULT_INTERVAL


def watch_traffic(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    source_options: SourceOptions = None,
) -> StreamingQuery:
    """Aggregate page views into traffic counts per channel in ten-minute windows."""
    views = open_views(spark, source, source_options)
    table = live_metrics.traffic_table(spark, output)
    return live_metrics.start_traffic_windows(views, table, checkpoint, interval)


def watch_trending_products(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    k: int = 5,
    source_options: SourceOptions = None,
) -> StreamingQuery:
    """Track the top ``k`` products by page views in one-hour sliding windows."""
    views = open_views(spark, source, source_options)
    table = live_metrics.trending_table(spark, output)
    return live_metrics.start_trending_products(views, table, checkpoint, interval, k)


def watch_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    idle_minutes: int = 30,
    source_options: SourceOptions = None,
) -> StreamingQuery:
    """Group each device's page views into sessions that end after ``idle_minutes`` of inactivity."""
    views = open_views(spark, source, source_options)
    table = sessions.session_table(spark, output)
    return sessions.start_sessions(views, table, checkpoint, interval, idle_minutes)


def watch_sales(
    spark: SparkSession,
    headers: str,
    output: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    source_options: SourceOptions = None,
) -> StreamingQuery:
    """Aggregate order headers into hourly sales and a running total for each day."""
    orders = open_headers(spark, headers, source_options)
    table = live_metrics.sales_table(spark, output)
    return live_metrics.start_running_sales(orders, table, checkpoint, interval)


def watch_order_states(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    source_options: SourceOptions = None,
) -> StreamingQuery:
    """Maintain each order's current state from the raw CDC topic, using soft deletes."""
    messages = open_messages(spark, source, source_options)
    current_orders = order_changes.CurrentOrders(spark, output)
    return order_changes.start_current_orders(
        messages, current_orders, checkpoint, interval
    )


def watch_unpaid_orders(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    grace_minutes: int = 30,
    source_options: SourceOptions = None,
) -> StreamingQuery:
    """Alert on new orders in the raw CDC topic that are still unpaid after ``grace_minutes``."""
    messages = open_messages(spark, source, source_options)
    alerts = order_changes.alert_table(spark, output)
    return order_changes.start_unpaid_alerts(
        messages, alerts, checkpoint, interval, grace_minutes
    )


def watch_unpaired_orders(
    spark: SparkSession,
    headers: str,
    lines: str,
    output: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    wait_hours: int = order_join.WAIT_HOURS,
    disorder_hours: int | None = None,
    source_options: SourceOptions = None,
) -> StreamingQuery:
    """Report order headers and lines that expire without a join match.

    An unmatched row expires once both sources have advanced ``disorder_hours`` past its wait
    deadline. Without that bound on out-of-order data, rows expire only through declare-complete.
    """
    return order_join.start_expired_orders(
        open_headers(spark, headers, source_options),
        open_lines(spark, lines, source_options),
        order_join.ExpiredOrders(spark, output),
        checkpoint,
        interval,
        wait_hours,
        disorder_hours,
        reinserts=is_topic_source(headers),
    )
