"""Streaming jobs that process order changes from the raw CDC topic in arrival order."""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.functions.dates import MINUTE_MS
from tillstream.functions.json_text import to_json_message
from tillstream.operators.joins import lookup
from tillstream.operators.ranking import last_per_key
from tillstream.schemas import (
    ARRIVAL,
    BOOLEAN,
    INT,
    LONG,
    ORDER_HEADER,
    STRING,
    build_schema,
    select_fields,
)
from tillstream.sources.catalog import repartition_if_needed
from tillstream.sources.tables import AppendOnlyTable, KeyedTable, sorts_after
from tillstream.sources.topics import FolderTopics, SourceOptions
from tillstream.sources.workspace import cached
from tillstream.sources.writes import side_by_side
from tillstream.streaming.change_router import RouterOutput, create_routing_table
from tillstream.streaming.order_join import (
    InsertedIds,
    start_order_wide,
    with_id_bucket,
)
from tillstream.streaming.runner import DEFAULT_INTERVAL, start_job
from tillstream.warehouse import changes
from tillstream.warehouse.changes import ARRIVAL_ORDER, DELETE, INSERT, UPDATE
from tillstream.warehouse.dimensions import (
    ATTRIBUTES,
    PROVINCE_TABLE,
    USER_TABLE,
    Dimensions,
    DimensionVersions,
)
from tillstream.warehouse.orders import HEADER_TABLE, LINE_TABLE, OrderTables

# Destination topics for inserts into the two order tables.
HEADER_TOPIC = "DWD_ORDER_INFO_I"
LINE_TOPIC = "DWD_ORDER_DETAIL_I"

ORDER_STATE = select_fields(
    ORDER_HEADER,
    "id",
    "user_id",
    "province_id",
    "order_status",
    "total_amount",
    "create_time",
    "operate_time",
)

_ENRICHED_HEADER = build_schema(ORDER_HEADER, ATTRIBUTES)


def start_order_intake(
    messages: DataFrame,
    snapshot: Dimensions,
    output: RouterOutput,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    ages_on: str | None = None,
) -> StreamingQuery:
    """Publish new order headers and lines, and maintain the dimensions (order pipeline stage 1).

    Each header is enriched with its user and province as of its arrival, starting from
    ``snapshot``, so stage 2 may lag arbitrarily.
    """
    spark = messages.sparkSession
    inserted_ids = InsertedIds(spark, f"{checkpoint}/inserted_ids")
    routes = create_routing_table(
        spark,
        (HEADER_TABLE, "fact"),
        (LINE_TABLE, "fact"),
        (USER_TABLE, "dim"),
        (PROVINCE_TABLE, "dim"),
    )
    is_insert = col("fact_topic").isin(HEADER_TOPIC, LINE_TOPIC)
    row_id = col("row_id").try_cast(LONG)
    outcome = when(is_insert & row_id.isNull(), "no_id").otherwise(col("outcome"))
    is_quarantined = col("outcome").isin(*changes.QUARANTINED_OUTCOMES)
    # Other changes, such as order updates, produce no output, so skip rebuilding and caching their JSON.
    has_output = is_insert | col("dimension").isNotNull() | is_quarantined

    def route_batch(batch_df: DataFrame, write_id: str) -> None:
        classified_df = changes.classify_changes(
            repartition_if_needed(batch_df), routes
        )
        classified_df = classified_df.withColumns(
            {"id": row_id, "outcome": outcome}
        ).filter(has_output)
        with cached(changes.clear_unquarantined_text(classified_df)) as classified_df:
            dimension_changes_df = changes.dimension_messages(classified_df)
            output.dimensions.recover()
            dimension_states_df = output.dimensions.read().unionByName(
                dimension_changes_df.drop("op")
            )
            inserts_df = classified_df.filter(is_insert & col("id").isNotNull())
            inserts_df = inserts_df.drop("raw", "change_type", "outcome", "dimension")
            # Publish facts first, because updating the dimensions overwrites the versions they need.
            # A replay never republishes them, so the remaining writes can finish in any order.
            with ExitStack() as id_commit_stack:
                first_inserts_df = id_commit_stack.enter_context(
                    inserted_ids.first_of(inserts_df)
                )
                versions = DimensionVersions.following(snapshot, dimension_states_df)
                publish_facts(
                    changes.fact_messages(first_inserts_df), versions, write_id
                )
                side_by_side(
                    batch_df.sparkSession,
                    id_commit_stack.close,
                    partial(output.update_dimensions, dimension_changes_df),
                    partial(
                        output.quarantine.append,
                        changes.filter_quarantined(classified_df),
                        write_id,
                    ),
                )

    def publish_facts(
        facts_df: DataFrame, versions: DimensionVersions, write_id: str
    ) -> None:
        is_header = col("topic") == HEADER_TOPIC
        outgoing_df = facts_df.filter(~is_header).drop("op")
        with cached(
            changes.decode_rows(facts_df.filter(is_header), ORDER_HEADER)
        ) as headers_df:
            if headers_df.count():
                outgoing_df = outgoing_df.unionByName(
                    _header_messages(versions.enrich(headers_df, ages_on))
                )
            output.facts.publish(outgoing_df, write_id)

    return start_job(messages, route_batch, checkpoint, interval)


def _header_messages(enriched: DataFrame) -> DataFrame:
    return enriched.select(
        *ARRIVAL_ORDER,
        lit(HEADER_TOPIC).alias("topic"),
        col("id").cast(STRING).alias("msg_key"),
        to_json_message(*_ENRICHED_HEADER.names).alias("msg_value"),
    )


def start_routed_order_wide(
    topics: FolderTopics,
    output: OrderTables,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    source_options: SourceOptions = None,
) -> StreamingQuery:
    """Decode and join the header and line topics into the wide table (order pipeline stage 2)."""
    options = source_options or {}
    headers_df = changes.decode_rows(
        topics.subscribe(HEADER_TOPIC, **options), _ENRICHED_HEADER
    )
    lines_df = changes.decode_rows(
        topics.subscribe(LINE_TOPIC, **options), schemas.ORDER_LINE
    )
    return start_order_wide(headers_df, lines_df, None, output, checkpoint, interval)


class CurrentOrders:
    """The latest state of each order. Deletes leave tombstones so older changes cannot undo them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = build_schema(ORDER_STATE, ARRIVAL, deleted=BOOLEAN, id_run=INT)
        self.table = KeyedTable(spark, path, schema, ["id_run", "id"], "id_run")

    def read(self) -> DataFrame:
        """Return the current state of all non-deleted orders."""
        return self.table.read().filter(~col("deleted")).select(*ORDER_STATE.names)


def start_current_orders(
    messages: DataFrame,
    output: CurrentOrders,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Merge each batch's order inserts, updates and deletes into the stored table."""

    def merge_batch(batch_df: DataFrame, _write_id: str) -> None:
        changes_df = changes.parse_keyed_changes(
            repartition_if_needed(batch_df), HEADER_TABLE, ORDER_STATE
        )
        latest_df = with_id_bucket(last_per_key(changes_df, ["id"], ARRIVAL_ORDER))
        output.table.upsert(
            latest_df.withColumn("deleted", col("op") == DELETE),
            sorts_after(*ARRIVAL_ORDER),
        )

    return start_job(messages, merge_batch, checkpoint, interval)


def alert_table(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Return the table of unpaid-order alerts."""
    return AppendOnlyTable(
        spark, path, build_schema(order_id=LONG, user_id=LONG, deadline_ms=LONG)
    )


def start_unpaid_alerts(
    messages: DataFrame,
    alerts: AppendOnlyTable,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    grace_minutes: int = 30,
) -> StreamingQuery:
    """Emit one alert per new order that is not paid, cancelled or deleted within the grace period.

    The current time is the latest arrival time of any message. Between batches, only orders whose
    deadline has not passed are retained, in a state table stored with the checkpoint.
    """
    spark = messages.sparkSession
    change_schema = select_fields(ORDER_HEADER, "id", "user_id", "order_status")
    pending_schema = build_schema(select_fields(ORDER_HEADER, "id", "user_id"), ARRIVAL)
    inserted_ids = InsertedIds(spark, f"{checkpoint}/inserted_ids")
    pending_table = KeyedTable(
        spark, f"{checkpoint}/pending_orders", pending_schema, ["id"]
    )
    grace_us = grace_minutes * MINUTE_MS * 1000

    def check_deadlines(batch_df: DataFrame, write_id: str) -> None:
        now_us = batch_df.agg(F.max(unix_micros("arrived_at"))).first()[0]
        is_overdue = unix_micros("arrived_at") + grace_us < lit(now_us)
        changes_df = changes.parse_keyed_changes(
            repartition_if_needed(batch_df), HEADER_TABLE, change_schema
        )
        inserts_df = changes_df.filter(col("op") == INSERT).withColumn(
            "table_name", lit(HEADER_TABLE)
        )
        with cached(changes_df), inserted_ids.first_of(inserts_df) as first_inserts_df:
            unpaid_df = first_inserts_df.filter(col("order_status") == "unpaid").select(
                *pending_schema.names
            )
            pending_df = unpaid_df.unionByName(pending_table.read()).distinct()
            with cached(_mark_resolved(pending_df, changes_df, grace_us)) as pending_df:
                new_alerts_df = pending_df.filter(is_overdue & ~col("settled")).select(
                    col("id").alias("order_id"),
                    "user_id",
                    (unix_millis("arrived_at") + grace_minutes * MINUTE_MS).alias(
                        "deadline_ms"
                    ),
                )
                alerts.append(new_alerts_df, write_id)
                pending_table.upsert(pending_df, delete_if=is_overdue | col("settled"))

    return start_job(messages, check_deadlines, checkpoint, interval)


def _mark_resolved(
    pending_df: DataFrame, changes_df: DataFrame, grace_us: int
) -> DataFrame:
    is_paid_or_cancelled = (col("op") == UPDATE) & col("order_status").isin(
        "paid", "cancelled"
    )
    resolutions_df = changes_df.filter(
        is_paid_or_cancelled | (col("op") == DELETE)
    ).select("id", struct(*ARRIVAL_ORDER).alias("ending"))
    is_after_insert = col("ending") > struct(*ARRIVAL_ORDER)
    is_within_grace = (
        unix_micros("ending.arrived_at") <= unix_micros("arrived_at") + grace_us
    )
    settled_df = lookup(resolutions_df, pending_df, "id", "inner").filter(
        is_after_insert & is_within_grace
    )
    settled_flags_df = settled_df.select("id", lit(True).alias("settled")).distinct()
    return pending_df.join(settled_flags_df, "id", "left").withColumn(
        "settled", col("settled").isNotNull()
    )
