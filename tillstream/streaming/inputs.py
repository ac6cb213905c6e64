"""Typed input streams for the shop, each read from a JSON message topic or from Parquet files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstream import schemas
from tillstream.sources.topics import SourceOptions, open_rows
from tillstream.warehouse.app_log import decode_page_messages
from tillstream.warehouse.changes import decode_rows


def open_views(
    spark: SparkSession, source: str, options: SourceOptions = None
) -> DataFrame:
    """Return the stream of page views."""
    return open_rows(spark, source, schemas.PAGE_LOG, decode_page_messages, options)


def open_headers(
    spark: SparkSession, source: str, options: SourceOptions = None
) -> DataFrame:
    """Return the stream of inserted order headers."""
    decode = partial(decode_rows, schema=schemas.ORDER_HEADER)
    return open_rows(spark, source, schemas.ORDER_INFO, decode, options)


def open_lines(
    spark: SparkSession, source: str, options: SourceOptions = None
) -> DataFrame:
    """Return the stream of inserted order lines."""
    decode = partial(decode_rows, schema=schemas.ORDER_LINE)
    return open_rows(spark, source, schemas.ORDER_DETAIL, decode, options)
