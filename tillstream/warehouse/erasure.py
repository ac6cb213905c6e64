"""Erase personal data from the serving tables for users deleted in the source database."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillstream.operators.joins import lookup
from tillstream.operators.ranking import last_per_key
from tillstream.schemas import STRING
from tillstream.sources.tables import KeyedTable
from tillstream.warehouse.changes import ARRIVAL_ORDER
from tillstream.warehouse.dimensions import user_changes

PERSONAL_FIELDS = ("user_id", "user_gender", "user_age")


def deleted_users(messages: DataFrame) -> DataFrame:
    """Return the ``id`` of each user whose latest change in the raw CDC topic is a delete."""
    return (
        last_per_key(user_changes(messages), ["id"], ARRIVAL_ORDER)
        .filter("deleted")
        .select("id")
    )


def erase_users(table: KeyedTable, users: DataFrame) -> list[object]:
    """Set the personal fields of ``users`` to null and return the rewritten date partitions.

    No rows are deleted, so counts and sums are preserved. A partition is rewritten if any of its
    files references one of the users, even in a superseded row. The operation is idempotent, and
    rerunning it completes an interrupted run.
    """
    erasure_keys = users.select(
        col("id").cast(STRING).alias("_user"), lit(True).alias("_erased")
    )

    def flag_for_erasure(df: DataFrame) -> DataFrame:
        return lookup(
            df.withColumn("_user", col("user_id").cast(STRING)), erasure_keys, "_user"
        )

    def redact_personal_fields(df: DataFrame) -> DataFrame:
        redacted_columns = {
            name: when(col("_erased").isNull(), col(name)) for name in PERSONAL_FIELDS
        }
        return flag_for_erasure(df).withColumns(redacted_columns)

    table.recover()
    partitions = sorted(
        table.divisions_of(flag_for_erasure(table.read_files()).filter("_erased")),
        key=str,
    )
    table.rewrite(partitions, redact_personal_fields)
    return partitions
