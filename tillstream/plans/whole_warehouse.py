"""End-to-end plans covering both serving tables: daily active devices and wide orders."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream.operators.shape import cast_money_to_double
from tillstream.plans import daily_active, orders
from tillstream.plans.defaults import REPORT_DAY
from tillstream.reports.dashboard import build_daily_overview
from tillstream.schemas import STRING
from tillstream.sources.catalog import read_table, read_topic, stream_backlog
from tillstream.sources.workspace import materialize_to_parquet, new_work_dir
from tillstream.streaming.daily_active import stage_count_table
from tillstream.streaming.runner import AVAILABLE_NOW
from tillstream.streaming.whole_warehouse import Warehouse, start_warehouse
from tillstream.warehouse import erasure
from tillstream.warehouse.dimensions import Dimensions


def whole_warehouse_stream(
    spark: SparkSession,
    data_dir: str,
    ages_on: str = REPORT_DAY,
    output: str | None = None,
) -> DataFrame:
    """Run all four streaming jobs from the two raw topics and report daily activity and sales."""
    output = output or new_work_dir(spark, "warehouse")
    tables = Warehouse(spark, output)
    start_warehouse(
        stream_backlog(spark, data_dir, "log_messages"),
        stream_backlog(spark, data_dir, "db_messages"),
        partial(read_table, spark, data_dir, "route_config"),
        Dimensions.in_folder(spark, data_dir),
        tables,
        output,
        AVAILABLE_NOW,
        ages_on,
    )
    stage_counts = stage_count_table(tables.daily_active).read()
    overview = build_daily_overview(
        stage_counts, tables.daily_active.read(), tables.orders.wide.read()
    )
    return cast_money_to_double(overview)


def deleted_user_erasure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build both serving tables and erase the personal data of deleted users.

    Return the table name, key and personal fields of every row after erasure.
    """
    output = output or new_work_dir(spark, "erasure")
    daily_active.dau_table_stream(spark, data_dir, output=output)
    orders.order_wide_backfill(spark, data_dir, output=f"{output}/orders")
    tables = Warehouse(spark, output)
    users = materialize_to_parquet(
        erasure.deleted_users(read_topic(spark, data_dir, "db_messages"))
    )

    result_dfs = []
    for name, table in {
        "dau": tables.daily_active,
        "order_wide": tables.orders.wide,
    }.items():
        erasure.erase_users(table, users)
        id_columns = (col(column).cast(STRING) for column in (*table.key, "user_id"))
        result_dfs.append(
            table.read().select(lit(name), *id_columns, "user_gender", "user_age")
        )
    output_columns = ["table_name", "dt", "row_id", *erasure.PERSONAL_FIELDS]
    return reduce(DataFrame.union, result_dfs).toDF(*output_columns)
