"""Plans that build the wide order table and monitor order data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.dates import DayRange
from tillstream.operators.shape import cast_money_to_double
from tillstream.plans.defaults import ITEM_TEXT, REPORT_DAY
from tillstream.reports import dashboard, order_audit
from tillstream.schemas import ORDER_HEADER, ORDER_LINE
from tillstream.sources.catalog import (
    backlog_options,
    read_orders,
    read_topic,
    stream_backlog,
    stream_table,
)
from tillstream.sources.workspace import new_work_dir
from tillstream.streaming import order_changes, order_join
from tillstream.streaming.change_router import RouterOutput
from tillstream.streaming.runner import AVAILABLE_NOW
from tillstream.warehouse import orders
from tillstream.warehouse.dimensions import Dimensions
from tillstream.warehouse.orders import HEADER_TABLE, LINE_TABLE, OrderTables


def order_wide_stream(
    spark: SparkSession,
    data_dir: str,
    ages_on: str = REPORT_DAY,
    output: str | None = None,
) -> DataFrame:
    """Update the wide order table from the header and line streams and return it."""
    output = output or new_work_dir(spark, "order-wide")
    tables = OrderTables(spark, output)
    order_join.start_order_wide(
        stream_backlog(spark, data_dir, HEADER_TABLE),
        stream_backlog(spark, data_dir, LINE_TABLE),
        partial(Dimensions.in_folder, spark, data_dir),
        tables,
        f"{output}/checkpoint",
        AVAILABLE_NOW,
        ages_on,
    ).awaitTermination()
    return cast_money_to_double(tables.wide.read())


def order_wide_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: str | None = None,
    last_day: str | None = None,
    ages_on: str = REPORT_DAY,
    output: str | None = None,
) -> DataFrame:
    """Backfill the wide order table for a date range from all headers and lines and return it."""
    tables = OrderTables(spark, output or new_work_dir(spark, "order-wide"))
    dimensions = Dimensions.in_folder(spark, data_dir)
    days = DayRange(first_day, last_day)
    tables.rebuild(*read_orders(spark, data_dir), dimensions, days, ages_on)
    return cast_money_to_double(tables.wide.read())


def _run_order_pipeline(
    spark: SparkSession, data_dir: str, ages_on: str, output: str | None
) -> OrderTables:
    output = output or new_work_dir(spark, "order-chain")
    router_output = RouterOutput(spark, f"{output}/routed")
    order_changes.start_order_intake(
        stream_table(spark, data_dir, "db_messages"),
        Dimensions.in_folder(spark, data_dir),
        router_output,
        f"{output}/intake_checkpoint",
        AVAILABLE_NOW,
        ages_on,
    ).awaitTermination()

    tables = OrderTables(spark, output)
    order_changes.start_routed_order_wide(
        router_output.facts,
        tables,
        f"{output}/join_checkpoint",
        AVAILABLE_NOW,
        backlog_options(spark),
    ).awaitTermination()
    return tables


def _read_stored_lines(tables: OrderTables) -> DataFrame:
    return cast_money_to_double(tables.wide.read()).select(
        "detail_id",
        "order_id",
        "create_date",
        "split_total_amount",
        "user_gender",
        "province_name",
    )


def changes_to_order_wide(
    spark: SparkSession,
    data_dir: str,
    ages_on: str = REPORT_DAY,
    output: str | None = None,
) -> DataFrame:
    """Route CDC events to insert topics and live dimensions, then build the wide order table."""
    return _read_stored_lines(_run_order_pipeline(spark, data_dir, ages_on, output))


def changes_to_item_sales(
    spark: SparkSession,
    data_dir: str,
    text: str = ITEM_TEXT,
    ages_on: str = REPORT_DAY,
    output: str | None = None,
) -> DataFrame:
    """Run the order pipeline and report daily sales of matching products by gender and age."""
    wide_orders = _run_order_pipeline(spark, data_dir, ages_on, output).wide.read()
    return cast_money_to_double(dashboard.get_item_sales_history(wide_orders, text))


def changes_order_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: str | None = None,
    last_day: str | None = None,
    ages_on: str = REPORT_DAY,
    output: str | None = None,
) -> DataFrame:
    """Backfill a date range of wide orders from CDC events, including pairs the stream missed."""
    tables = OrderTables(spark, output or new_work_dir(spark, "order-wide"))
    snapshot = Dimensions.in_folder(spark, data_dir)
    days = DayRange(first_day, last_day)
    tables.rebuild_from_changes(
        read_topic(spark, data_dir, "db_messages"), snapshot, days, ages_on
    )
    return _read_stored_lines(tables)


def order_join_expired_stream(
    spark: SparkSession,
    data_dir: str,
    input_is_complete: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Report headers and lines that are still unmatched after the 24-hour join window.

    Input files may be out of order, so rows expire only when the input is declared complete.
    """
    output = output or new_work_dir(spark, "expired-orders")
    expired_orders = order_join.ExpiredOrders(spark, output)
    start_query = partial(
        order_join.start_expired_orders,
        stream_backlog(spark, data_dir, HEADER_TABLE),
        stream_backlog(spark, data_dir, LINE_TABLE),
        expired_orders,
        f"{output}/checkpoint",
        AVAILABLE_NOW,
    )
    expired_orders.clock.catch_up(start_query, input_is_complete)
    return expired_orders.rows.read().drop("day")


def order_current_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the CDC stream and return the current state of each order."""
    output = output or new_work_dir(spark, "current-orders")
    current_orders = order_changes.CurrentOrders(spark, f"{output}/orders")
    messages = stream_backlog(spark, data_dir, "db_messages")
    order_changes.start_current_orders(
        messages, current_orders, f"{output}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return cast_money_to_double(current_orders.read())


def unpaid_order_alerts_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each new order that is still unpaid after 30 minutes."""
    output = output or new_work_dir(spark, "unpaid-orders")
    alerts = order_changes.alert_table(spark, f"{output}/alerts")
    order_changes.start_unpaid_alerts(
        stream_table(spark, data_dir, "db_messages"),
        alerts,
        f"{output}/checkpoint",
        AVAILABLE_NOW,
    ).awaitTermination()
    return alerts.read()


def order_header_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode order header inserts from the CDC topic into typed rows with date and hour columns."""
    messages = read_topic(spark, data_dir, "db_messages")
    headers = orders.decode_inserts(messages, HEADER_TABLE, ORDER_HEADER)
    return cast_money_to_double(orders.with_day_and_hour(headers))


def order_line_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode order line inserts from the CDC topic into typed rows."""
    messages = read_topic(spark, data_dir, "db_messages")
    return cast_money_to_double(orders.decode_inserts(messages, LINE_TABLE, ORDER_LINE))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions and their durations."""
    return order_audit.summarize_status_transitions(
        read_topic(spark, data_dir, "db_messages")
    )


def order_match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order headers to their lines and flag unmatched rows on either side."""
    return cast_money_to_double(
        order_audit.compute_match_status(*read_orders(spark, data_dir))
    )


def order_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return header amounts that do not reconcile with the sum of the order's lines."""
    return cast_money_to_double(
        order_audit.find_amount_mismatches(*read_orders(spark, data_dir))
    )


def order_pairing_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays between headers and lines to help size the stream join window."""
    return cast_money_to_double(
        order_audit.summarize_join_delays(*read_orders(spark, data_dir))
    )


def net_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily order amounts into earned, unpaid, cancelled and refunded."""
    return cast_money_to_double(
        order_audit.compute_net_revenue(read_topic(spark, data_dir, "db_messages"))
    )
