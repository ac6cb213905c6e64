"""Streaming join of order headers and lines that arrive separately and in any order.

Rows are buffered in a table partitioned by arrival day. Each batch reads only the partitions within
the join window of its own rows, so its cost is independent of history size and expired rows are no
longer read. There is no watermark, so late data is never dropped.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    unix_micros,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.dates import HOUR_MS, is_valid_timestamp
from tillstream.operators.joins import lookup, filter_by_keys
from tillstream.operators.ranking import first_per_key
from tillstream.schemas import INT, LONG, STRING, build_schema
from tillstream.sources.tables import KeyedTable
from tillstream.sources.workspace import cached, checkpoint_eagerly
from tillstream.sources.writes import side_by_side
from tillstream.streaming.clock import (
    DAY_US,
    HOUR_US,
    JobClock,
    arrival_day,
    union_streams,
)
from tillstream.streaming.runner import DEFAULT_INTERVAL, start_job
from tillstream.warehouse.changes import ARRIVAL_ORDER
from tillstream.warehouse.dimensions import DimensionSource
from tillstream.warehouse.orders import (
    LINE_FIELDS,
    OrderTables,
    to_wide_rows,
    with_day_and_hour,
)

WAIT_HOURS = 24

_ROW_KEY = ["side", "id"]
_ID_RANGE_BITS = 22
_NUM_ID_BUCKETS = 256


def with_id_bucket(df: DataFrame) -> DataFrame:
    """Add the ``id_run`` bucket column, used to partition a table whose ids increase over time.

    About four million consecutive ids share a bucket, so recent rows touch few partitions.
    """
    bucket = pmod(shiftright("id", _ID_RANGE_BITS), lit(_NUM_ID_BUCKETS))
    return df.withColumn("id_run", bucket.cast(INT))


class InsertedIds:
    """Deduplication state holding every inserted id, since duplicates can arrive at any time."""

    def __init__(
        self, spark: SparkSession, path: str, kind: str = "table_name"
    ) -> None:
        schema = build_schema(id_run=INT, **{kind: STRING}, id=LONG)
        self._table = KeyedTable(spark, path, schema, schema.names, "id_run")

    @contextmanager
    def first_of(self, inserts: DataFrame) -> Iterator[DataFrame]:
        """Yield the first insert for each unseen ``id`` of each kind.

        Ids are recorded only after the block succeeds, so a retried batch yields them again.
        """
        earliest = first_per_key(
            with_id_bucket(inserts), self._table.key, ARRIVAL_ORDER
        )
        with self._table.unseen(earliest) as new_inserts:
            yield new_inserts.drop("id_run")
            self._table.insert(new_inserts)


def _get_arrival_columns(df: DataFrame) -> list[str]:
    """Return the arrival columns: a timestamp for tables, plus partition and offset for topics."""
    return [name for name in ARRIVAL_ORDER if name in df.columns]


def _placed(df: DataFrame, order_id_col: str, *extra_cols: Column) -> DataFrame:
    join_key = col(order_id_col).alias("order_id")
    return df.select(
        "id",
        join_key,
        *_get_arrival_columns(df),
        arrival_day().alias("day"),
        *extra_cols,
    )


def _join_buffer_table(
    stream_df: DataFrame, checkpoint: str, wait_hours: int
) -> KeyedTable:
    path = f"{checkpoint}/waiting"
    key = ["day", *_ROW_KEY]
    table = KeyedTable(
        stream_df.sparkSession, path, stream_df.schema, key, divide_by="day"
    )
    table.settings.require(wait_hours=wait_hours)
    return table


def _deduplicate_batch(
    batch_df: DataFrame, checkpoint: str, reinserts: bool
) -> AbstractContextManager[DataFrame]:
    """Cache the first row per id. With ``reinserts``, also drop ids seen in earlier batches."""
    if reinserts:
        return InsertedIds(
            batch_df.sparkSession, f"{checkpoint}/inserted_ids", "side"
        ).first_of(batch_df)
    return cached(first_per_key(batch_df, _ROW_KEY, _get_arrival_columns(batch_df)))


def _get_candidate_days(days: Iterable[int], wait_hours: int) -> set[int]:
    window_days = -(-wait_hours // 24)
    return {
        day + offset for day in days for offset in range(-window_days, window_days + 1)
    }


def _within_join_window(wait_hours: int) -> Column:
    arrival_gap_us = F.abs(unix_micros("arrived_at") - unix_micros("partner_at"))
    return (arrival_gap_us <= wait_hours * HOUR_US).eqNullSafe(True)


def start_order_wide(
    headers: DataFrame,
    lines: DataFrame,
    read_dimensions: Callable[[], DimensionSource] | None,
    output: OrderTables,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    ages_on: str | None = None,
    wait_hours: int = WAIT_HOURS,
    reinserts: bool = False,
) -> StreamingQuery:
    """Write one wide row per line that arrives within ``wait_hours`` of its header.

    The output is insert-only. Each batch is enriched from ``read_dimensions``; if it is None, the
    headers must already contain those attributes. Headers without a valid ``create_time`` are
    quarantined. Rows are deduplicated by id, keeping the first. Set ``reinserts`` for topics, where
    an id can be inserted again with different values long after its join window has closed.
    """
    stream_df = union_streams(
        header=_placed(headers, "id", struct("*").alias("header")),
        line=_placed(lines, "order_id", struct(*LINE_FIELDS).alias("line")),
    )
    join_buffer = _join_buffer_table(stream_df, checkpoint, wait_hours)

    def process_batch(batch_df: DataFrame, _write_id: str) -> None:
        with _deduplicate_batch(batch_df, checkpoint, reinserts) as new_rows:
            if not (days := join_buffer.divisions_of(new_rows)):
                return
            join_buffer.compact(days)
            candidates = new_rows.withColumn("is_new", lit(True))
            if not join_buffer.divisions():
                join_and_write(candidates)
                return
            buffered_rows = join_buffer.read(
                _get_candidate_days(days, wait_hours)
            ).withColumn("is_new", lit(False))
            candidates = candidates.unionByName(
                filter_by_keys(buffered_rows, new_rows.select("order_id"))
            )
            with cached(
                first_per_key(
                    candidates, _ROW_KEY, [*_get_arrival_columns(batch_df), "is_new"]
                )
            ) as candidates:
                # Materialize the cache so Spark has size statistics. Truncate the lineage, since
                # writing to the buffer table would invalidate every cache that depends on it.
                candidates.count()
                join_and_write(checkpoint_eagerly(candidates))

    def join_and_write(candidates: DataFrame) -> None:
        all_headers = candidates.filter(col("side") == "header")
        valid_headers = all_headers.filter(is_valid_timestamp("header.create_time"))
        valid_lines = candidates.filter(
            (col("side") == "line") & col("order_id").isNotNull()
        )

        orders = with_day_and_hour(valid_headers.select("order_id", "header.*")).drop(
            "id", "create_time"
        )
        if read_dimensions is not None:
            orders = read_dimensions().used_by(orders).enrich(orders, ages_on)
        line_items = valid_lines.select(
            col("id").alias("detail_id"), "order_id", "arrived_at", "line.*"
        )
        orders = orders.withColumnRenamed("arrived_at", "partner_at")
        joined = lookup(line_items, orders, "order_id", "inner")

        header_arrivals = valid_headers.select(
            "order_id", col("arrived_at").alias("partner_at")
        )
        unmatched_lines = lookup(valid_lines, header_arrivals, "order_id").filter(
            ~_within_join_window(wait_hours)
        )
        side_by_side(
            candidates.sparkSession,
            partial(
                output.wide.insert_new,
                to_wide_rows(joined.filter(_within_join_window(wait_hours))),
            ),
            partial(output.quarantine_undated, all_headers.select("header.*")),
            partial(
                join_buffer.insert,
                valid_headers.unionByName(unmatched_lines.drop("partner_at")).filter(
                    "is_new"
                ),
            ),
        )

    return start_job(stream_df, process_batch, checkpoint, interval)


class ExpiredOrders:
    """Expired unmatched ``rows``, partitioned by arrival day, and the ``clock`` driving expiry."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = build_schema(
            side=STRING, row_id=LONG, order_id=LONG, expired_ms=LONG, day=LONG
        )
        self.rows = KeyedTable(
            spark, f"{path}/rows", schema, ["day", "side", "row_id"], "day"
        )
        self.clock = JobClock(spark, f"{path}/clock")


def start_expired_orders(
    headers: DataFrame,
    lines: DataFrame,
    output: ExpiredOrders,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    wait_hours: int = WAIT_HOURS,
    disorder_hours: int | None = None,
    reinserts: bool = False,
) -> StreamingQuery:
    """Report each unmatched header and line once both streams are complete past its join window.

    The output's clock tracks completeness. It is either advanced explicitly or trails the slower
    stream by ``disorder_hours``.
    """
    stream_df = output.clock.beside(
        header=_placed(headers, "id"), line=_placed(lines, "order_id")
    )
    join_buffer = _join_buffer_table(stream_df, checkpoint, wait_hours)
    wait_us = wait_hours * HOUR_US
    deadline = unix_micros("arrived_at") + wait_us

    def process_batch(batch_df: DataFrame, _write_id: str) -> None:
        with (
            cached(batch_df),
            output.clock.advancing(batch_df, ["header", "line"], disorder_hours) as (
                previous_us,
                now_us,
            ),
            _deduplicate_batch(
                batch_df.dropna(subset="id"), checkpoint, reinserts
            ) as new_rows,
        ):
            join_buffer.insert_new(new_rows)
            # Late rows whose deadline has already passed are checked immediately.
            start_us = new_rows.agg(least(F.min(deadline), lit(previous_us))).first()[0]
            first_day, last_day = (
                (time_us - wait_us) // DAY_US for time_us in (start_us, now_us)
            )
            days = [
                day
                for day in map(int, join_buffer.divisions())
                if first_day <= day <= last_day
            ]
            if start_us < now_us and days:
                expiring_rows = join_buffer.read(days).filter(
                    deadline.between(start_us, now_us - 1)
                )
                buffered_rows = join_buffer.read(_get_candidate_days(days, wait_hours))
                output.rows.insert_new(
                    _find_unmatched_rows(expiring_rows, buffered_rows, wait_hours)
                )

    return start_job(stream_df, process_batch, checkpoint, interval)


def _find_unmatched_rows(
    expiring_rows: DataFrame, buffered_rows: DataFrame, wait_hours: int
) -> DataFrame:
    """Return ``expiring_rows`` that are first for their id and unmatched in ``buffered_rows``."""
    group_key = coalesce("order_id", "id").alias("group")
    related_rows = filter_by_keys(
        buffered_rows.select("*", group_key), expiring_rows.select(group_key)
    )
    candidates = first_per_key(
        related_rows, _ROW_KEY, _get_arrival_columns(buffered_rows)
    )
    headers, lines = (
        candidates.filter(col("side") == side) for side in ("header", "line")
    )
    header_arrivals = headers.select("order_id", col("arrived_at").alias("partner_at"))
    joined = lookup(lines, header_arrivals, "order_id", "inner").filter(
        _within_join_window(wait_hours)
    )
    matched_keys = joined.selectExpr(
        "stack(2, 'header', order_id, 'line', id) AS (side, id)"
    ).distinct()
    unmatched_rows = filter_by_keys(
        candidates, expiring_rows.select(*_ROW_KEY, "arrived_at")
    ).join(matched_keys, _ROW_KEY, "left_anti")
    expired_ms = unix_millis("arrived_at") + wait_hours * HOUR_MS
    return unmatched_rows.withColumns({"row_id": col("id"), "expired_ms": expired_ms})
