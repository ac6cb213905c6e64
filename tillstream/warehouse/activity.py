"""Page views, entries, and the daily-active table: each device's first entry of each day."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, struct, xxhash64

from tillstream import schemas
from tillstream.functions.dates import (
    UTC_ZONE,
    DayRange,
    utc_day,
    utc_hour,
    to_local_ms,
)
from tillstream.operators.ranking import first_per_key, last_per_key
from tillstream.operators.shape import conform_to_schema, single_row_frame
from tillstream.schemas import (
    LONG,
    STRING,
    build_schema,
    select_fields,
    build_string_schema,
)
from tillstream.sources.tables import KeyedTable
from tillstream.sources.topics import partition_for
from tillstream.warehouse.app_log import PAGE_TOPIC, event_json
from tillstream.warehouse.dimensions import ATTRIBUTES, Dimensions

DAY_AND_DEVICE = ["dt", "mid"]

# Order entries by event time, breaking ties by source partition and offset.
ENTRY_ORDER = ["ts", "msg_partition", "msg_offset"]

# Synthetic partition for the decoded page history; sorts before the log topic's partitions.
HISTORY_PARTITION = -1

_VIEW_WITH_ARRIVAL = build_schema(schemas.ARRIVAL, schemas.PAGE_VIEW)

DAILY_ACTIVE = build_schema(
    build_string_schema("dt"),
    schemas.DEVICE,
    select_fields(
        schemas.PAGE,
        "page_id",
        "page_item",
        "page_item_type",
        "source_type",
        "during_time",
    ),
    ATTRIBUTES,
    build_schema(hr=STRING, ts=LONG),
    schemas.ARRIVAL,
)
LAST_PAGE = build_schema(
    build_string_schema("dt"),
    select_fields(
        schemas.PAGE_LOG,
        *("mid", "arrival_no", "user_id", "page_id", "page_item", "during_time", "ts"),
    ),
)


def is_entry() -> Column:
    """Return whether a view starts a visit: ``last_page_id`` is null, not just an empty string."""
    return F.col("last_page_id").isNull()


def has_device() -> Column:
    """Return whether a view has a device id."""
    return F.col("mid").isNotNull()


def has_timestamp() -> Column:
    """Return whether a view has an event timestamp."""
    return F.col("ts") > 0


def entries(views: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Return entry views that have a device id, adding day ``dt`` and hour ``hr`` in ``zone``."""
    entry_views = views.filter(is_entry() & has_device())
    local_ms = to_local_ms("ts", zone)
    return entry_views.withColumns({"dt": utc_day(local_ms), "hr": utc_hour(local_ms)})


def deduplicate_views(views: DataFrame) -> DataFrame:
    """Deduplicate page views, keeping the lowest ``arrival_no`` of each."""
    return views.groupBy(*schemas.PAGE_VIEW.names).agg(
        F.min("arrival_no").alias("arrival_no")
    )


def view_fingerprint() -> Column:
    """Return a 128-bit hash of a view's fields, for use as a compact deduplication key."""
    # xxhash64 skips nulls, so each field is followed by a null indicator.
    hash_inputs = [
        col for name in schemas.PAGE_VIEW.names for col in (name, isnull(name))
    ]
    hashes = (xxhash64(lit(salt), *hash_inputs).alias(salt) for salt in ("high", "low"))
    return struct(*hashes).alias("fingerprint")


def first_entries(*sources: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Return the earliest entry per device and day.

    Each source contains either page history views, which have an ``arrival_no``, or views from the
    log topic, which have a partition and an offset.
    """
    conformed_sources = (
        conform_to_schema(
            views.withColumnRenamed("arrival_no", "msg_offset"),
            _VIEW_WITH_ARRIVAL,
            msg_partition=HISTORY_PARTITION,
        )
        for views in sources
    )
    entry_views = entries(reduce(DataFrame.union, conformed_sources), zone)
    return first_per_key(entry_views, DAY_AND_DEVICE, ENTRY_ORDER)


def daily_active_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the daily-active table, partitioned by day."""
    return KeyedTable(spark, path, DAILY_ACTIVE, DAY_AND_DEVICE, "dt")


def require_time_zone(table: KeyedTable, zone: str) -> None:
    """Pin the table to one time zone, so that all jobs use the same day boundaries."""
    # Have Spark reject an invalid zone before it is persisted in the table settings.
    single_row_frame(table.spark, to_local_ms(lit(0), zone)).first()
    table.settings.require(zone=zone)


def is_enriched(table: KeyedTable) -> bool:
    """Return whether any job has written user and province attributes to the daily-active table."""
    return table.settings.recorded("enriched") is not None


def rebuild_daily_active(
    table: KeyedTable,
    *sources: DataFrame,
    days: DayRange = DayRange(),
    dimensions: Dimensions | None = None,
    ages_on: str | None = None,
    zone: str = UTC_ZONE,
) -> None:
    """Overwrite the daily-active partitions for ``days``.

    Without ``dimensions`` the attributes are null, which raises ValueError for an enriched table.
    """
    require_time_zone(table, zone)
    in_range = days.covers_ms(to_local_ms("ts", zone))
    daily_entries = first_entries(
        *(views.filter(in_range) for views in sources), zone=zone
    )
    if dimensions is not None:
        table.settings.require(enriched=True)
        daily_entries = dimensions.enrich(daily_entries, ages_on)
    elif is_enriched(table):
        raise ValueError(
            f"{table.folder.path} holds users and provinces, which would be lost"
        )
    table.overwrite(conform_to_schema(daily_entries, DAILY_ACTIVE), days)


def last_page_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of the last page viewed per device and day."""
    return KeyedTable(spark, path, LAST_PAGE, DAY_AND_DEVICE, "dt")


def save_last_pages(table: KeyedTable, views: DataFrame) -> None:
    """Upsert the last view to arrive per device and day, always replacing the stored row."""
    device_views = views.filter(has_device()).withColumn("dt", utc_day("ts"))
    table.upsert(last_per_key(device_views, DAY_AND_DEVICE, ["arrival_no"]))


def page_messages(
    views: DataFrame, num_partitions: int, keyed: bool = True
) -> DataFrame:
    """Convert page history views to page topic messages, using ``arrival_no`` as the offset.

    If ``keyed``, messages are partitioned by device; otherwise they are distributed evenly.
    """
    key = F.col("mid") if keyed else lit(None).cast(STRING)
    return views.select(
        partition_for(key, F.col("arrival_no"), num_partitions).alias("msg_partition"),
        F.col("arrival_no").alias("msg_offset"),
        lit(PAGE_TOPIC).alias("topic"),
        key.alias("msg_key"),
        event_json(schemas.PAGE_VIEW).alias("msg_value"),
        "arrived_at",
    )
