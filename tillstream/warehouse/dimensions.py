"""User and province dimensions: fact enrichment, CDC upserts and version history."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    lit,
    struct,
    unix_millis,
)
from pyspark.sql.types import StructType

from tillstream.functions.dates import age_years
from tillstream.operators.joins import as_of_join, lookup, filter_by_keys
from tillstream.operators.ordered import (
    following,
    previous_non_null,
    running_count,
    add_running_aggregates,
)
from tillstream.operators.ranking import last_per_key
from tillstream.operators.shape import conform_to_schema
from tillstream.schemas import (
    ARRIVAL,
    BOOLEAN,
    INT,
    LONG,
    MESSAGE_ID,
    PROVINCE,
    STRING,
    USER,
    build_schema,
    build_string_schema,
)
from tillstream.sources.catalog import table_path
from tillstream.sources.tables import KeyedTable, sorts_after
from tillstream.sources.workspace import checkpoint_eagerly
from tillstream.warehouse.changes import (
    ARRIVAL_ORDER,
    DELETE,
    decode_keyed_rows,
    dimension_topic,
    parse_keyed_changes,
)

USER_TABLE = "user_info"
PROVINCE_TABLE = "base_province"
USER_STATE = build_schema(USER, build_schema(deleted=BOOLEAN), ARRIVAL)
ATTRIBUTES = build_schema(
    build_schema(user_gender=STRING, user_age=INT),
    build_string_schema(
        "province_name", "province_iso_code", "province_3166_2", "province_area_code"
    ),
)

_JOIN_KEY = "_dimension_id"


class DimensionSource(Protocol):
    """Provider of user and province dimensions for a streaming job's micro-batches."""

    def used_by(self, batch: DataFrame) -> Dimensions | DimensionVersions:
        """Return the dimension data needed to enrich ``batch``."""


@dataclass(frozen=True)
class Dimensions:
    """Snapshot of the user and province dimensions, with one row per id.

    Ids are strings in the app log and numeric in orders, so join keys are cast to strings.
    """

    users: DataFrame
    provinces: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, users_path: str, provinces_path: str
    ) -> Dimensions:
        """Read the current user and province tables from Parquet."""
        return cls(
            spark.read.schema(USER).parquet(users_path),
            spark.read.schema(PROVINCE).parquet(provinces_path),
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Dimensions:
        """Read the current user and province tables from ``data_dir``."""
        return cls.read(
            spark,
            *(table_path(data_dir, table) for table in (USER_TABLE, PROVINCE_TABLE)),
        )

    def used_by(self, batch: DataFrame) -> Dimensions:
        """Filter the potentially large user dimension to the users referenced by ``batch``."""
        return Dimensions(filter_referenced_users(batch, self.users), self.provinces)

    def enrich(self, facts: DataFrame, ages_on: str | None = None) -> DataFrame:
        """Add user and province attributes to each fact, with nulls for unmatched ids."""
        return with_province(with_user(facts, self.users, ages_on), self.provinces)


@dataclass(frozen=True)
class DimensionVersions:
    """All user and province versions, each with the arrival columns of its change event.

    Initial snapshot rows have null arrival columns. If ``same_topic`` is set, facts are ordered
    relative to changes using their offsets; otherwise only timestamps are compared.
    """

    users: DataFrame
    provinces: DataFrame
    same_topic: bool = True

    @classmethod
    def following(
        cls, snapshot: Dimensions, routed_messages: DataFrame
    ) -> DimensionVersions:
        """Build versions from ``snapshot`` and subsequent routed dimension messages."""

        def build_versions(
            initial: DataFrame, table: str, schema: StructType
        ) -> DataFrame:
            messages = routed_messages.filter(col("topic") == dimension_topic(table))
            changes = decode_keyed_rows(messages, schema)
            return changes.unionByName(
                initial.select(*schema.names), allowMissingColumns=True
            )

        return cls(
            build_versions(snapshot.users, USER_TABLE, USER),
            build_versions(snapshot.provinces, PROVINCE_TABLE, PROVINCE),
        )

    @classmethod
    def from_changes(
        cls, snapshot: Dimensions, messages: DataFrame
    ) -> DimensionVersions:
        """Build versions from ``snapshot`` and subsequent raw CDC ``messages``."""

        def build_versions(
            initial: DataFrame, table: str, schema: StructType
        ) -> DataFrame:
            changes = checkpoint_eagerly(
                parse_keyed_changes(messages, table, schema).drop("op")
            )
            return changes.unionByName(
                initial.select(*schema.names), allowMissingColumns=True
            )

        return cls(
            build_versions(snapshot.users, USER_TABLE, USER),
            build_versions(snapshot.provinces, PROVINCE_TABLE, PROVINCE),
        )

    def used_by(self, batch: DataFrame) -> Dimensions:
        """Return the latest version of every province and of each user referenced by ``batch``."""
        return Dimensions(
            last_per_key(
                filter_referenced_users(batch, self.users), ["id"], ARRIVAL_ORDER
            ),
            last_per_key(self.provinces, ["id"], ARRIVAL_ORDER),
        )

    def enrich(self, facts: DataFrame, ages_on: str | None = None) -> DataFrame:
        """Add user and province attributes as of each fact's arrival."""
        arrival = (
            struct(*ARRIVAL_ORDER) if self.same_topic else max_arrival_at_timestamp()
        )
        users = filter_referenced_users(facts, self.users)
        facts = join_as_of_arrival(
            facts, "user_id", arrival, users, _user_attributes(ages_on)
        )
        return join_as_of_arrival(
            facts, "province_id", arrival, self.provinces, _province_attributes()
        )


def max_arrival_at_timestamp() -> Column:
    """Build an arrival key that sorts a fact from another topic after same-timestamp changes."""
    max_position = lit(2**31 - 1).alias("msg_partition"), lit(2**63 - 1).alias(
        "msg_offset"
    )
    return struct("arrived_at", *max_position)


def _user_attributes(ages_on: str | None) -> dict[str, Column]:
    return {"user_gender": col("gender"), "user_age": age_years("birthday", ages_on)}


def _province_attributes() -> dict[str, Column]:
    return {
        "province_name": col("name"),
        "province_iso_code": col("iso_code"),
        "province_3166_2": col("iso_3166_2"),
        "province_area_code": col("area_code"),
    }


def _with_join_key(df: DataFrame, id_column: str) -> DataFrame:
    return df.withColumn(_JOIN_KEY, col(id_column).cast(STRING))


def _join_dimension(
    facts: DataFrame,
    id_column: str,
    dimension: DataFrame,
    attributes: dict[str, Column],
) -> DataFrame:
    lookup_table = (
        _with_join_key(dimension, "id")
        .withColumns(attributes)
        .select(_JOIN_KEY, *attributes)
    )
    return lookup(_with_join_key(facts, id_column), lookup_table, _JOIN_KEY).drop(
        _JOIN_KEY
    )


def filter_referenced_users(batch: DataFrame, users: DataFrame) -> DataFrame:
    """Filter ``users`` (a snapshot or version history) to the ids referenced by ``batch``."""
    return filter_by_keys(
        users, batch.select(col("user_id").try_cast(LONG).alias("id"))
    )


def with_user(
    facts: DataFrame, users: DataFrame, ages_on: str | None = None
) -> DataFrame:
    """Add ``user_gender`` and ``user_age``, computing age as of ``ages_on`` (default: today)."""
    return _join_dimension(facts, "user_id", users, _user_attributes(ages_on))


def with_province(facts: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add the province name, ISO code, ISO 3166-2 code and area code to each fact."""
    return _join_dimension(facts, "province_id", provinces, _province_attributes())


def join_as_of_arrival(
    facts: DataFrame,
    id_column: str,
    arrival: Column,
    versions: DataFrame,
    attributes: dict[str, Column],
) -> DataFrame:
    """Add ``attributes`` from the latest version at or before each fact's ``arrival``."""
    return as_of_join(
        _with_join_key(facts, id_column),
        _with_join_key(versions, "id").withColumns(attributes),
        on=_JOIN_KEY,
        row_time=arrival,
        version_time=struct(*ARRIVAL_ORDER),
        values=list(attributes),
        row_id=MESSAGE_ID.names,
    ).drop(_JOIN_KEY)


def user_changes(messages: DataFrame) -> DataFrame:
    """Return the user state after each change; deletes keep the last row, flagged ``deleted``."""
    changes = parse_keyed_changes(messages, USER_TABLE, USER)
    return changes.withColumn("deleted", col("op") == DELETE).select(*USER_STATE.names)


def initial_user_states(users: DataFrame) -> DataFrame:
    """Convert a user snapshot to initial states that sort before all changes."""
    return conform_to_schema(users, USER_STATE, deleted=False)


def user_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the user dimension table. Seed it once with :func:`initial_user_states`."""
    return KeyedTable(spark, path, USER_STATE, ["id"])


def merge_user_changes(
    table: KeyedTable, messages: DataFrame, drop_deleted: bool = False
) -> None:
    """Upsert the latest change per user, ignoring changes that are no newer than the stored row.

    Users are soft-deleted so that late-arriving facts still match, unless ``drop_deleted`` is set.
    """
    table.upsert(
        last_per_key(user_changes(messages), ["id"], ARRIVAL_ORDER),
        replace_if=sorts_after(*ARRIVAL_ORDER),
        delete_if=col("deleted") if drop_deleted else None,
    )


def user_history(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Build SCD Type 2 user history with version numbers and validity intervals.

    No-op changes do not create a new version.
    """
    states = initial_user_states(users).unionByName(
        checkpoint_eagerly(user_changes(messages))
    )
    tracked_fields = struct("gender", "birthday", "deleted")
    versions = (
        add_running_aggregates(
            states, ["id"], ARRIVAL_ORDER, before=previous_non_null(tracked_fields)
        )
        .filter(~tracked_fields.eqNullSafe(col("before")))
        .drop("before")
        .withColumn("valid_from_ms", unix_millis("arrived_at"))
    )
    numbered_versions = add_running_aggregates(
        versions,
        ["id"],
        ARRIVAL_ORDER,
        version_no=running_count(),
        valid_to_ms=following("valid_from_ms"),
    )
    return numbered_versions.select(
        "id",
        col("version_no").cast("int"),
        "gender",
        "birthday",
        "deleted",
        "valid_from_ms",
        "valid_to_ms",
    )


def find_missing_dimension_ids(
    fact_tables: Mapping[str, DataFrame], dimensions: Dimensions
) -> DataFrame:
    """Return user and province ids referenced by each fact table but missing from the dimensions."""
    foreign_keys = create_map(
        lit(USER_TABLE),
        col("user_id").cast(STRING),
        lit(PROVINCE_TABLE),
        col("province_id").cast(STRING),
    )
    referenced_ids = (
        df.select(
            lit(name).alias("fact_table"),
            explode(foreign_keys).alias("dim_table", "id"),
        )
        for name, df in fact_tables.items()
    )
    dimension_ids = (
        df.select(lit(name).alias("dim_table"), col("id").cast(STRING))
        for name, df in (
            (USER_TABLE, dimensions.users),
            (PROVINCE_TABLE, dimensions.provinces),
        )
    )
    return (
        reduce(DataFrame.unionByName, referenced_ids)
        .filter(col("id").isNotNull())
        .groupBy("fact_table", "dim_table", "id")
        .agg(count("*").alias("fact_rows"))
        .join(
            reduce(DataFrame.unionByName, dimension_ids),
            ["dim_table", "id"],
            "left_anti",
        )
        .select("fact_table", "dim_table", col("id").alias("missing_id"), "fact_rows")
    )
