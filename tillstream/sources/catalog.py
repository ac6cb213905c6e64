"""Input tables in a data directory, each a Parquet file or directory named ``<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream import schemas
from tillstream.operators.shape import partition_count
from tillstream.sources.workspace import task_slots

INPUT_SCHEMAS = {
    "log_messages": schemas.MESSAGE,
    "db_messages": schemas.MESSAGE,
    "route_config": schemas.ROUTE,
    "saved_offsets": schemas.CONSUMER_OFFSET,
    "page_log": schemas.PAGE_LOG,
    "order_info": schemas.ORDER_INFO,
    "order_detail": schemas.ORDER_DETAIL,
    "user_info": schemas.USER,
    "base_province": schemas.PROVINCE,
    "movies": schemas.MOVIE,
    "movie_requests": schemas.MOVIE_REQUEST,
}

BATCH_BYTES_SETTING = "spark.tillstream.batchBytesPerTask"
_DEFAULT_BATCH_BYTES = 512 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_orders(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the order header and order line tables."""
    return read_table(spark, data_dir, "order_info"), read_table(
        spark, data_dir, "order_detail"
    )


def read_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw messages, repartitioning if needed so that parsing uses every core."""
    return repartition_if_needed(read_table(spark, data_dir, name))


def repartition_if_needed(messages: DataFrame) -> DataFrame:
    """Repartition raw messages only if there are fewer input partitions than cores.

    Parsing a message costs far more than shuffling it, and topic partitions are few and skewed.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if partition_count(messages) >= cores:
        return messages
    return messages.repartition(*schemas.MESSAGE_ID.names)


def stream_files(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream."""
    # The file source rejects a single file path but accepts a glob that matches only that file.
    parent, slash, name = path.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and not re.search(r"[*?\[{,]", name):
        path = f"{parent}{slash}{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema."""
    return stream_files(spark, table_path(data_dir, name), INPUT_SCHEMAS[name])


def backlog_options(spark: SparkSession) -> dict[str, str]:
    """Return source options that split a file backlog into micro-batches small enough to cache."""
    bytes_per_task = int(spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)))
    return {"maxBytesPerTrigger": str(bytes_per_task * task_slots(spark))}


def stream_backlog(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table in size-limited micro-batches, so a failure replays only one batch.

    Files may not be in arrival order, so use this for jobs that tolerate out-of-order rows.
    """
    return stream_files(
        spark, table_path(data_dir, name), INPUT_SCHEMAS[name], **backlog_options(spark)
    )
