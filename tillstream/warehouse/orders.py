"""Join order headers and lines into a denormalized wide table with one row per order line.

The source replays rows unchanged, so rows with the same id are exact duplicates and count once.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillstream.functions.dates import (
    DayRange,
    is_valid_timestamp,
    extract_day,
    extract_hour,
)
from tillstream.operators.joins import lookup
from tillstream.operators.shape import fill_numeric_nulls
from tillstream.schemas import (
    INT,
    LONG,
    MESSAGE_ID,
    ORDER_HEADER,
    ORDER_LINE,
    STRING,
    build_schema,
    select_fields,
    build_string_schema,
)
from tillstream.sources.tables import KeyedTable
from tillstream.sources.workspace import materialize_to_parquet
from tillstream.sources.writes import side_by_side
from tillstream.warehouse.changes import (
    ARRIVAL_ORDER,
    INSERT,
    first_inserts,
    parse_table_changes,
)
from tillstream.warehouse.dimensions import Dimensions, DimensionVersions

HEADER_TABLE = "order_info"
LINE_TABLE = "order_detail"

# Both tables have create_time: the wide row keeps the line's and derives its date from the header's.
HEADER_FIELDS = [
    name for name in ORDER_HEADER.names if name not in ("id", "create_time")
]
LINE_FIELDS = [name for name in ORDER_LINE.names if name not in ("id", "order_id")]

WIDE_SOURCE_SCHEMA = build_schema(
    build_schema(detail_id=LONG, order_id=LONG),
    select_fields(ORDER_LINE, *(name for name in LINE_FIELDS if name != "create_time")),
    select_fields(ORDER_HEADER, *(name for name in ORDER_HEADER.names if name != "id")),
)
ORDER_WIDE = build_schema(
    WIDE_SOURCE_SCHEMA,
    build_string_schema("create_date", "create_hour"),
    build_string_schema(
        "province_name",
        "province_area_code",
        "province_3166_2_code",
        "province_iso_code",
    ),
    user_age=INT,
    user_gender=STRING,
)
REJECTED_HEADER = build_schema(ORDER_HEADER, reason=STRING)


def decode_inserts(messages: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Decode all inserts for ``table`` into typed rows, filling numeric nulls with 0."""
    inserts = parse_table_changes(messages, table, schema).filter(col("op") == INSERT)
    return fill_numeric_nulls(inserts, schema).select(*MESSAGE_ID.names, *schema.names)


def with_day_and_hour(headers: DataFrame) -> DataFrame:
    """Add ``create_date`` and ``create_hour``; both are null unless ``create_time`` is valid."""
    return headers.withColumns(
        {
            "create_date": extract_day("create_time"),
            "create_hour": extract_hour("create_time"),
        }
    )


def deduplicate_headers(headers: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate headers, selecting ``id`` as ``order_id`` plus ``columns``."""
    return headers.select(col("id").alias("order_id"), *columns).distinct()


def deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate lines, selecting ``id`` as ``detail_id`` plus ``order_id`` and ``columns``."""
    return lines.select(col("id").alias("detail_id"), "order_id", *columns).distinct()


def get_orders_for_days(
    headers: DataFrame, *columns: str, days: DayRange = DayRange()
) -> DataFrame:
    """Return distinct headers with a valid ``create_time`` in ``days``, adding ``create_date``."""
    in_range = days.covers_text("create_time") & is_valid_timestamp("create_time")
    return deduplicate_headers(
        with_day_and_hour(headers.filter(in_range)), "create_date", *columns
    )


def get_order_lines_for_days(
    headers: DataFrame,
    lines: DataFrame,
    header_columns: Sequence[str] = (),
    line_columns: Sequence[str] = (),
    days: DayRange = DayRange(),
) -> DataFrame:
    """Return the distinct lines of orders created within ``days``, regardless of arrival time.

    Intended for reports that need few columns. Lines are deduplicated after the join, once they
    have been filtered to the date range.
    """
    orders = get_orders_for_days(headers, *header_columns, days=days)
    lines = lines.select(col("id").alias("detail_id"), "order_id", *line_columns)
    return lookup(lines, orders, "order_id", "inner").distinct()


def to_wide_rows(enriched: DataFrame) -> DataFrame:
    """Conform joined and enriched lines to the wide table schema.

    Numeric nulls are filled with 0 only after the joins, so that a null id cannot match id 0.
    """
    renamed = enriched.withColumnRenamed("province_3166_2", "province_3166_2_code")
    return fill_numeric_nulls(renamed, WIDE_SOURCE_SCHEMA).select(*ORDER_WIDE.names)


def build_wide_orders(
    headers: DataFrame,
    lines: DataFrame,
    dimensions: Dimensions,
    days: DayRange = DayRange(),
    ages_on: str | None = None,
) -> DataFrame:
    """Build the wide order rows for ``days``.

    Deduplication and header enrichment run before the join to avoid shuffling wide rows.
    """
    orders = get_orders_for_days(headers, *HEADER_FIELDS, "create_hour", days=days)
    enriched = dimensions.enrich(orders, ages_on)
    return to_wide_rows(
        lookup(deduplicate_lines(lines, *LINE_FIELDS), enriched, "order_id", "inner")
    )


class OrderTables:
    """The date-partitioned wide order table and the quarantine for headers with no valid date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        key_columns = ["create_date", "detail_id"]
        self.wide = KeyedTable(
            spark, f"{path}/wide", ORDER_WIDE, key_columns, "create_date"
        )
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", REJECTED_HEADER, ["id"]
        )

    def quarantine_undated(self, headers: DataFrame) -> None:
        """Quarantine headers with a missing or invalid ``create_time``, skipping duplicates."""
        invalid_headers = (
            headers.filter(~is_valid_timestamp("create_time"))
            .select(*ORDER_HEADER.names)
            .distinct()
        )
        self.quarantine.insert_new(
            invalid_headers.withColumn("reason", lit("invalid_create_time"))
        )

    def rebuild(
        self,
        headers: DataFrame,
        lines: DataFrame,
        dimensions: Dimensions,
        days: DayRange = DayRange(),
        ages_on: str | None = None,
    ) -> None:
        """Overwrite the wide table partitions for ``days``.

        Includes headers and lines that arrived too far apart to match in the streaming join.
        """
        self._replace(
            days, build_wide_orders(headers, lines, dimensions, days, ages_on), headers
        )

    def rebuild_from_changes(
        self,
        messages: DataFrame,
        snapshot: Dimensions,
        days: DayRange = DayRange(),
        ages_on: str | None = None,
    ) -> None:
        """Rebuild ``days`` from raw CDC messages, applying dimension changes on top of ``snapshot``.

        Each header is enriched with user and province attributes as of its arrival, so rows
        previously written by the order pipeline are reproduced unchanged.
        """
        headers = materialize_to_parquet(
            first_inserts(messages, HEADER_TABLE, ORDER_HEADER)
        )
        orders = get_orders_for_days(
            headers, *HEADER_FIELDS, "create_hour", *ARRIVAL_ORDER, days=days
        )
        versions = DimensionVersions.from_changes(snapshot, messages)
        enriched = versions.enrich(orders, ages_on).drop(*ARRIVAL_ORDER)
        lines = first_inserts(messages, LINE_TABLE, ORDER_LINE).withColumnRenamed(
            "id", "detail_id"
        )
        self._replace(
            days, to_wide_rows(lookup(lines, enriched, "order_id", "inner")), headers
        )

    def _replace(
        self, days: DayRange, wide_orders: DataFrame, headers: DataFrame
    ) -> None:
        side_by_side(
            headers.sparkSession,
            partial(self.wide.overwrite, wide_orders, days),
            partial(self.quarantine_undated, headers),
        )
