"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    desc,
    get,
    least,
    sort_array,
    struct,
)

from tillstream.operators.ordered import running_last, add_running_aggregates
from tillstream.operators.ranking import top_per_group
from tillstream.sources.workspace import checkpoint_eagerly

_RECENT_VERSIONS = 32


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join any number of ``rows`` to a lookup ``table`` that has few rows per key.

    No broadcast hint is used: Spark broadcasts a side if it is small enough, and otherwise
    shuffles both and splits skewed partitions across tasks.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [
        _isolate_shuffle_key(key) == _isolate_shuffle_key(alias)
        for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``table`` with a semi join on all columns of ``keys``.

    Use this before looking up a batch in a much larger table. Spark cannot broadcast the left side
    of an outer or anti join, and would shuffle the whole table. Here it can broadcast the keys,
    provided it knows they are small, as it does for a materialized cache.
    """
    return lookup(table, keys.distinct(), keys.columns, "left_semi")


def _isolate_shuffle_key(key: str) -> Column:
    """Wrap the join key in an identity expression so the join gets its own shuffle.

    Spark splits a skewed partition only if the join shares its shuffles with no other operator.
    With a plain key, an upstream or downstream aggregation on that key would share the shuffle.
    """
    return least(key, key)


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    on: str,
    row_time: Column,
    version_time: Column,
    values: Sequence[str],
    row_id: Sequence[str],
) -> DataFrame:
    """Add ``values`` from the key's latest version at or before each row's time, or nulls if none.

    Times can be any sortable type and must be unique among a key's versions; a null version time
    sorts first. Rows are first joined to the most recent versions of their key. Only rows older
    than all of those are unioned with the version history and forward-filled, so the cost per key
    scales with rows plus versions. ``row_id`` lets rows with equal key and time span tasks.
    """
    history = versions.filter(col(on).isNotNull()).select(
        on, version_time.alias("_time"), struct(*values).alias("_version")
    )
    ranked = top_per_group(history, [on], [desc("_time")], _RECENT_VERSIONS)
    newest_first = sort_array(collect_list(struct("rank_no", "_time", "_version")))
    recent_versions = checkpoint_eagerly(
        ranked.groupBy(on).agg(newest_first.alias("_recent"))
    )
    candidates = F.filter(
        "_recent",
        lambda version: version["_time"].isNull() | (version["_time"] <= row_time),
    )
    joined = lookup(rows, recent_versions, on).withColumn(
        "_current", get(candidates, 0)["_version"]
    )
    may_be_truncated = array_size("_recent").eqNullSafe(_RECENT_VERSIONS)
    if (hot_keys := recent_versions.filter(may_be_truncated).select(on)).isEmpty():
        return joined.select(*rows.columns, "_current.*")

    is_unresolved = col("_current").isNull() & may_be_truncated
    unresolved = joined.filter(is_unresolved).select(
        *rows.columns, row_time.alias("_time")
    )
    merged = unresolved.unionByName(
        lookup(history, hot_keys, on, "left_semi"), allowMissingColumns=True
    )
    merged = merged.withColumn("_asks", col("_version").isNull())
    filled = add_running_aggregates(
        merged, [on], ["_time", "_asks", *row_id], _current=running_last("_version")
    )
    parts = joined.filter(~is_unresolved), filled.filter("_asks")
    return DataFrame.union(
        *(part.select(*rows.columns, "_current.*") for part in parts)
    )
