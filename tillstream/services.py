"""Entry points for the streaming jobs and for queries against their output tables.

Inputs and outputs are given as paths or URIs. A message ``source`` is a Parquet path,
``<folder>#<topic>`` or ``kafka://<servers>#<topic>``. ``interval`` is the trigger interval, or
``available-now`` to process the backlog and stop. ``source_options`` are passed to the Spark
source, for example to limit the micro-batch size or set the starting offsets.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.functions.dates import UTC_ZONE, parse_day
from tillstream.operators.shape import cast_money_to_double
from tillstream.reports import dashboard, movies
from tillstream.sources.catalog import repartition_if_needed, stream_files
from tillstream.sources.tables import reread_if_replaced
from tillstream.sources.topics import (
    SourceOptions,
    is_topic_source,
    open_messages,
    open_topics,
)
from tillstream.sources.workspace import materialize_to_parquet
from tillstream.streaming.change_router import (
    RouterOutput,
    RoutingConfigStore,
    create_routing_table,
    start_change_router,
)
from tillstream.streaming.clock import JobClock
from tillstream.streaming.daily_active import stage_count_table, start_daily_active
from tillstream.streaming.document_edits import DocumentCollection, start_document_edits
from tillstream.streaming.entry_enrichment import (
    EnrichedEntries,
    start_entry_enrichment,
)
from tillstream.streaming.inputs import open_headers, open_lines, open_views
from tillstream.streaming.log_split import start_log_publisher, start_log_split
from tillstream.streaming.order_changes import (
    start_order_intake,
    start_routed_order_wide,
)
from tillstream.streaming.order_join import WAIT_HOURS, start_order_wide
from tillstream.streaming.runner import DEFAULT_INTERVAL
from tillstream.streaming.whole_warehouse import JOBS, Warehouse, start_warehouse
from tillstream.warehouse import erasure
from tillstream.warehouse.activity import daily_active_table
from tillstream.warehouse.dimensions import Dimensions, DimensionSource
from tillstream.warehouse.orders import OrderTables

MAX_RESULT_ROWS = 10_000


def split_log(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    source_options: SourceOptions = None,
) -> StreamingQuery:
    """Split the raw app log into typed page, display, action, start, error and reject tables."""
    messages = open_messages(spark, source, source_options)
    return start_log_split(messages, output, checkpoint, interval)


def publish_log(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    source_options: SourceOptions = None,
) -> StreamingQuery:
    """Split the raw app log and publish it as JSON messages to file-based or Kafka topics."""
    messages = open_messages(spark, source, source_options)
    return start_log_publisher(
        messages, open_topics(spark, output), checkpoint, interval
    )


def route_changes(
    spark: SparkSession,
    source: str,
    routes: str,
    output: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    apply_deletes: bool = False,
    facts_to: str | None = None,
    source_options: SourceOptions = None,
) -> StreamingQuery:
    """Route CDC events to fact topics and dimension tables, using a config editable at runtime."""
    return start_change_router(
        open_messages(spark, source, source_options),
        RoutingConfigStore(spark, routes).read,
        RouterOutput(spark, output),
        checkpoint,
        interval,
        apply_deletes,
        open_topics(spark, facts_to) if facts_to else None,
    )


def edit_routes(
    spark: SparkSession, routes: str, tables: str, kind: str, remove: bool = False
) -> DataFrame:
    """Add or remove 'fact' or 'dim' routes for comma-separated tables and return all routes."""
    config_store = RoutingConfigStore(spark, routes)
    update_routes = config_store.remove if remove else config_store.add
    update_routes(
        create_routing_table(spark, *((table, kind) for table in tables.split(",")))
    )
    return config_store.read()


def keep_daily_active(
    spark: SparkSession,
    source: str,
    dimensions: str,
    output: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    router_output: str | None = None,
    ages_on: str | None = None,
    zone: str = UTC_ZONE,
    source_options: SourceOptions = None,
) -> StreamingQuery:
    """Maintain the daily-active table from the page topic or from Parquet files of page views."""
    views = open_views(spark, source, source_options)
    read_dimensions = _make_dimension_reader(spark, dimensions, router_output)
    table = daily_active_table(spark, output)
    return start_daily_active(
        views, read_dimensions, table, checkpoint, interval, ages_on, zone
    )


def keep_order_wide(
    spark: SparkSession,
    headers: str,
    lines: str,
    dimensions: str,
    output: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    router_output: str | None = None,
    ages_on: str | None = None,
    wait_hours: int = WAIT_HOURS,
    source_options: SourceOptions = None,
) -> StreamingQuery:
    """Maintain the wide order table from the router's two insert topics or from Parquet files."""
    return start_order_wide(
        open_headers(spark, headers, source_options),
        open_lines(spark, lines, source_options),
        _make_dimension_reader(spark, dimensions, router_output),
        OrderTables(spark, output),
        checkpoint,
        interval,
        ages_on,
        wait_hours,
        reinserts=is_topic_source(headers),
    )


def take_in_orders(
    spark: SparkSession,
    source: str,
    dimensions: str,
    output: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    ages_on: str | None = None,
    source_options: SourceOptions = None,
) -> StreamingQuery:
    """Ingest new orders from the raw CDC topic and publish their lines and enriched headers."""
    messages = open_messages(spark, source, source_options)
    snapshot = Dimensions.in_folder(spark, dimensions)
    routed_output = RouterOutput(spark, output)
    return start_order_intake(
        messages, snapshot, routed_output, checkpoint, interval, ages_on
    )


def join_orders(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    source_options: SourceOptions = None,
) -> StreamingQuery:
    """Keep the wide order table from the output of take-in-orders."""
    topics = RouterOutput(spark, source).facts
    tables = OrderTables(spark, output)
    return start_routed_order_wide(topics, tables, checkpoint, interval, source_options)


def enrich_entries(
    spark: SparkSession,
    source: str,
    changes: str,
    dimensions: str,
    output: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    disorder_hours: int | None = None,
    source_options: SourceOptions = None,
    changes_options: SourceOptions = None,
) -> StreamingQuery:
    """Append each app entry in the raw log, enriched with its user's CDC state as of arrival time.

    An entry is buffered until the CDC stream has advanced ``disorder_hours`` past it; use 0 for a
    topic that is read in order. If ``disorder_hours`` is unset, it is buffered until
    declare-complete is run.
    """
    return start_entry_enrichment(
        open_messages(spark, source, source_options),
        open_messages(spark, changes, changes_options),
        Dimensions.in_folder(spark, dimensions).users,
        EnrichedEntries(spark, output),
        checkpoint,
        interval,
        disorder_hours,
    )


def declare_complete(
    spark: SparkSession, output: str, until: str | None = None
) -> None:
    """Mark a buffering job's input as complete up to ``until``, or fully complete if omitted."""
    JobClock(spark, f"{output}/clock").declare_complete(until)


def run_warehouse(
    spark: SparkSession,
    log: str,
    changes: str,
    routes: str,
    dimensions: str,
    output: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    jobs: str = ",".join(JOBS),
    ages_on: str | None = None,
    source_options: SourceOptions = None,
) -> tuple[StreamingQuery, ...]:
    """Run the log splitter, change router, daily-active job and order join, or a subset of them."""
    queries = start_warehouse(
        open_messages(spark, log, source_options),
        open_messages(spark, changes, source_options),
        RoutingConfigStore(spark, routes).read,
        Dimensions.in_folder(spark, dimensions),
        Warehouse(spark, output),
        checkpoint,
        interval,
        ages_on,
        jobs.split(","),
    )
    return tuple(queries)


def keep_documents(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    initial: str | None = None,
    source_options: SourceOptions = None,
) -> StreamingQuery:
    """Apply edit requests from Parquet files to a movie collection, optionally seeded from a table."""
    collection = DocumentCollection(spark, output)
    if initial is not None:
        collection.documents.load_once(
            spark.read.schema(schemas.MOVIE).parquet(initial)
        )
    requests = stream_files(
        spark, source, schemas.MOVIE_REQUEST, **(source_options or {})
    )
    return start_document_edits(requests, collection, checkpoint, interval)


def compact_table(spark: SparkSession, table: str, kind: str) -> list[str | None]:
    """Compact a stopped job's table to one row per key, for external readers.

    ``kind`` is ``daily_active``, ``dimensions`` or ``documents``.
    """
    tables = {
        "daily_active": daily_active_table(spark, table),
        "dimensions": RouterOutput(spark, table).dimensions,
        "documents": DocumentCollection(spark, table).documents,
    }
    if kind not in tables:
        raise ValueError(
            f"there is no kind of table {kind!r}; choose from {', '.join(tables)}"
        )
    revised_partitions = tables[kind].revised_divisions()
    tables[kind].rewrite(revised_partitions)
    return revised_partitions


def erase_deleted_users(
    spark: SparkSession, changes: str, daily_active: str, orders: str
) -> dict[str, list[object]]:
    """Find the deleted users in a raw CDC table and erase them from both serving tables."""
    messages = repartition_if_needed(
        spark.read.schema(schemas.MESSAGE).parquet(changes)
    )
    users = materialize_to_parquet(erasure.deleted_users(messages))
    return {
        "daily_active": erasure.erase_users(
            daily_active_table(spark, daily_active), users
        ),
        "orders": erasure.erase_users(OrderTables(spark, orders).wide, users),
    }


@reread_if_replaced
def active_devices(spark: SparkSession, table: str, day: str) -> dict[str, object]:
    """Query a daily-active table for a day's total and hourly counts for it and the previous day."""
    result = {"dauTotal": 0, "dauTd": {}, "dauYd": {}}
    counts = dashboard.count_active_devices(daily_active_table(spark, table), day)
    for series, hour, device_count in sorted(counts.collect()):
        if series == "dauTotal":
            result[series] = device_count
        else:
            result[series][hour] = device_count
    return result


def active_field(
    spark: SparkSession, table: str, day: str, field: str = "mid"
) -> DataFrame:
    """Read one field of a day's rows from a daily-active table, as strings."""
    return daily_active_table(spark, table).read_field(field, [parse_day(day)])


def read_daily_active_stage_counts(spark: SparkSession, table: str) -> DataFrame:
    """Read the view, entry and first-entry counts reported by each daily-active micro-batch."""
    return stage_count_table(daily_active_table(spark, table)).read()


@reread_if_replaced
def item_sales(
    spark: SparkSession, table: str, text: str, day: str, by: str
) -> list[dict[str, object]]:
    """Query a wide order table for a day's sales of products matching ``text``, by age or gender."""
    sales = cast_money_to_double(
        dashboard.get_item_sales(OrderTables(spark, table).wide, text, day, by)
    )
    return [
        {"name": name, "value": amount} for _, name, amount in sorted(sales.collect())
    ]


@reread_if_replaced
def item_buckets(
    spark: SparkSession,
    table: str,
    text: str,
    day: str,
    field: str,
    buckets: int = dashboard.DEFAULT_BUCKETS,
) -> list[dict[str, object]]:
    """Query a wide order table for a day's sales of products matching ``text``, by ``field``."""
    wide_table = OrderTables(spark, table).wide
    return _collect_result(
        dashboard.get_item_sales_buckets(
            wide_table, text, day, field, _validate_result_size(buckets)
        ),
        "rank_no",
    )


@reread_if_replaced
def item_details(
    spark: SparkSession,
    table: str,
    text: str,
    day: str,
    page_no: int = 1,
    page_size: int = dashboard.DEFAULT_PAGE_SIZE,
) -> dict[str, object]:
    """Search a day's lines in a wide order table and return the hit count and one page of hits."""
    wide_table = OrderTables(spark, table).wide
    page = dashboard.search_item_details(
        wide_table, text, day, page_no, _validate_result_size(page_size)
    )
    hits = (
        cast_money_to_double(page.hits)
        .orderBy("hit_no")
        .select(*dashboard.DETAIL_COLUMNS)
    )
    return {
        "total": page.total.first()[0],
        "detail": [hit.asDict() for hit in hits.collect()],
    }


@reread_if_replaced
def get_document(
    spark: SparkSession, collection: str, document_id: str
) -> dict[str, object] | None:
    """Return the current version of a document in a live collection, or None if not found."""
    documents = DocumentCollection(spark, collection).documents.read()
    return next(
        iter(_collect_result(documents.filter(documents["id"] == document_id), "id")),
        None,
    )


@reread_if_replaced
def search_documents(
    spark: SparkSession,
    collection: str,
    text: str,
    min_score: float = 0.0,
    start: int = 0,
    k: int = 10,
) -> dict[str, object]:
    """Search a live collection for ``text`` and return the hit count and the top-rated hits."""
    documents = DocumentCollection(spark, collection).documents.read()
    page = movies.search_movies(
        documents, text, min_score, start, _validate_result_size(k)
    )
    hits = _collect_result(page.hits.drop("total"), desc("score"), "id")
    return {"total": page.total.first()[0], "hits": hits}


@reread_if_replaced
def rank_actors(
    spark: SparkSession, collection: str, k: int = 10
) -> list[dict[str, object]]:
    """Return the top ``k`` actors by mean score in a live collection."""
    documents = DocumentCollection(spark, collection).documents.read()
    return _collect_result(
        movies.get_top_rated_actors(documents, _validate_result_size(k)), "rank_no"
    )


def _validate_result_size(rows: int) -> int:
    if rows > MAX_RESULT_ROWS:
        raise ValueError(
            f"an answer holds at most {MAX_RESULT_ROWS} rows; ask for pages or export"
        )
    return rows


def _collect_result(rows: DataFrame, *order: Column | str) -> list[dict[str, object]]:
    return [
        row.asDict(recursive=True)
        for row in cast_money_to_double(rows).orderBy(*order).collect()
    ]


def _make_dimension_reader(
    spark: SparkSession, data_dir: str, router_output: str | None
) -> Callable[[], DimensionSource]:
    """Return a reader for the snapshots in ``data_dir``, updated from ``router_output`` if given."""
    read_snapshot = partial(Dimensions.in_folder, spark, data_dir)
    if router_output is None:
        return read_snapshot
    routed_output = RouterOutput(spark, router_output)
    return lambda: routed_output.live_dimensions(read_snapshot())
