"""End-to-end pipeline: four jobs that transform the two raw topics into the two serving tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.schemas import ORDER_HEADER, ORDER_LINE
from tillstream.sources.catalog import backlog_options
from tillstream.sources.topics import FolderTopics
from tillstream.streaming.change_router import (
    PointInTimeDimensions,
    RouterOutput,
    start_change_router,
)
from tillstream.streaming.daily_active import start_daily_active
from tillstream.streaming.log_split import start_log_publisher
from tillstream.streaming.order_changes import HEADER_TOPIC, LINE_TOPIC
from tillstream.streaming.order_join import start_order_wide
from tillstream.streaming.runner import AVAILABLE_NOW, DEFAULT_INTERVAL
from tillstream.warehouse import app_log, changes
from tillstream.warehouse.activity import daily_active_table
from tillstream.warehouse.dimensions import PROVINCE_TABLE, USER_TABLE, Dimensions
from tillstream.warehouse.orders import OrderTables

JOBS = ("log", "router", "daily_active", "orders")


class Warehouse:
    """The output tables and topics of the four jobs, under one root path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.events = FolderTopics(spark, f"{path}/events")
        self.routed = RouterOutput(spark, f"{path}/changes", keep_versions=True)
        self.daily_active = daily_active_table(spark, f"{path}/daily_active")
        self.orders = OrderTables(spark, f"{path}/orders")


def start_warehouse(
    log_messages: DataFrame,
    change_messages: DataFrame,
    read_routes: Callable[[], DataFrame],
    snapshot: Dimensions,
    output: Warehouse,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    ages_on: str | None = None,
    jobs: Sequence[str] = JOBS,
) -> list[StreamingQuery]:
    """Start the named ``jobs``, each with its own checkpoint directory under ``checkpoint``.

    Entries and orders are enriched with user and province as of their arrival, starting from
    ``snapshot``. If the change topic lags the log, devices are counted immediately and their
    attributes are corrected as it catches up. With ``AVAILABLE_NOW``, the jobs run sequentially.
    """
    if unknown_jobs := set(jobs) - set(JOBS):
        raise ValueError(
            f"there is no job {unknown_jobs.pop()!r}; choose from {', '.join(JOBS)}"
        )
    routed = output.routed
    read_options = backlog_options(log_messages.sparkSession)
    users, provinces = (
        routed.dimension_log.subscribe(changes.dimension_topic(table), **read_options)
        for table in (USER_TABLE, PROVINCE_TABLE)
    )
    job_launchers = {
        "log": partial(start_log_publisher, log_messages, output.events),
        "router": partial(start_change_router, change_messages, read_routes, routed),
        "daily_active": partial(
            start_daily_active,
            app_log.decode_page_messages(
                output.events.subscribe(app_log.PAGE_TOPIC, **read_options)
            ),
            partial(PointInTimeDimensions, routed, snapshot, same_topic=False),
            output.daily_active,
            ages_on=ages_on,
            dimension_changes=users.unionByName(provinces),
        ),
        "orders": partial(
            start_order_wide,
            changes.decode_rows(routed.facts.subscribe(HEADER_TOPIC), ORDER_HEADER),
            changes.decode_rows(routed.facts.subscribe(LINE_TOPIC), ORDER_LINE),
            partial(PointInTimeDimensions, routed, snapshot, same_topic=True),
            output.orders,
            ages_on=ages_on,
            reinserts=True,
        ),
    }
    queries = []
    for name in sorted(set(jobs), key=JOBS.index):
        queries.append(job_launchers[name](f"{checkpoint}/{name}_checkpoint", interval))
        if interval == AVAILABLE_NOW:
            queries[-1].awaitTermination()
    return queries
