"""Plans that profile the input data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.reports import profiles
from tillstream.sources.catalog import read_table, read_topic

# Join and grouping keys that the jobs use for each table.
SHUFFLE_KEYS = {
    "page_log": ["mid", "user_id", "page_item"],
    "order_info": ["id", "user_id"],
    "order_detail": ["id", "order_id", "sku_id"],
    "movie_requests": ["id"],
}


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types in both raw topics to detect schema drift."""
    logs, changes = (
        read_topic(spark, data_dir, name) for name in ("log_messages", "db_messages")
    )
    return profiles.profile_fields(logs.unionByName(changes))


def hot_keys(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Find skewed shuffle key values that account for at least `share` of a table's rows."""
    hot_keys_per_table = (
        profiles.find_hot_keys(read_table(spark, data_dir, table), keys, share).select(
            lit(table).alias("table_name"), "*"
        )
        for table, keys in SHUFFLE_KEYS.items()
    )
    return reduce(DataFrame.unionByName, hot_keys_per_table)
