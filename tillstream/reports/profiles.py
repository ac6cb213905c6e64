"""Input data profiling, for detecting schema drift and tuning skew settings."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    map_entries,
    parse_json,
    struct,
    to_json,
    transform,
    try_variant_get,
    unix_millis,
    when,
)

from tillstream.functions.json_text import JSON_OBJECT_TYPE, json_type, parse_json_value
from tillstream.functions.values import coalesce_label
from tillstream.schemas import STRING
from tillstream.sources.workspace import materialize_to_parquet

_LEVELS_PER_PASS = 4
_FIELD_KEY = ["topic", "table_name", "path", "json_type"]
_FIELD_AGGREGATES = {
    "occurrences": F.sum,
    "first_seen_ms": F.min,
    "last_seen_ms": F.max,
}


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count the occurrences of each message field by JSON type, at any nesting depth.

    Array elements share the path ``<field>[]``. The jobs ignore unknown fields and replace
    mistyped values with defaults, so this is the only place that shows whether and when a
    producer renamed a field or started quoting a number.
    """
    arrived_ms = unix_millis("arrived_at")
    object_messages = messages.filter(col("msg_value").rlike(r"\A\s*\{"))
    pending = object_messages.withColumn("value", parse_json_value("msg_value")).select(
        "topic",
        coalesce_label(try_variant_get("value", "$.table", "string")).alias(
            "table_name"
        ),
        *(lit(None).cast(STRING).alias(name) for name in ("path", "json_type")),
        *(
            initial.alias(name)
            for name, initial in zip(
                _FIELD_AGGREGATES, (lit(1), arrived_ms, arrived_ms)
            )
        ),
        "value",
    )
    pass_results = []
    while not pass_results or not pending.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            pending = _flatten_one_level(pending)
        pass_results.append(
            materialize_to_parquet(
                _aggregate_field_stats(pending, to_json("value").alias("deeper"))
            )
        )
        pending = pass_results[-1].dropna(subset="deeper")
        pending = pending.withColumns(
            {"value": parse_json("deeper"), "json_type": lit(None).cast(STRING)}
        )
    return _aggregate_field_stats(
        reduce(DataFrame.unionByName, pass_results).dropna(subset="json_type")
    )


def _aggregate_field_stats(fields: DataFrame, *extra_keys: Column) -> DataFrame:
    return fields.groupBy(*_FIELD_KEY, *extra_keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in _FIELD_AGGREGATES.items())
    )


def _flatten_one_level(fields: DataFrame) -> DataFrame:
    """Return each field with a null ``value``, plus one row per direct child.

    Only children that are objects or arrays keep their ``value`` for further flattening.
    """
    path = col("path")

    def build_child(child_path: Column, value: Column) -> Column:
        return struct(
            child_path.alias("path"),
            json_type(value).alias("json_type"),
            value.alias("value"),
        )

    entries = map_entries(
        try_variant_get("value", "$", JSON_OBJECT_TYPE.simpleString())
    )
    elements = try_variant_get("value", "$", "array<variant>")
    children = coalesce(
        transform(
            entries,
            lambda entry: build_child(
                concat_ws(".", path, entry["key"]), entry["value"]
            ),
        ),
        transform(
            elements, lambda element: build_child(concat(path, lit("[]")), element)
        ),
        array(),
    )
    parent = struct("path", "json_type", lit(None).cast("variant").alias("value"))
    flattened = fields.select(
        "topic",
        "table_name",
        *_FIELD_AGGREGATES,
        inline(array_append(children, parent)),
    )
    is_container = col("json_type").isin("object", "array")
    return flattened.withColumn("value", when(is_container, col("value")))


def find_hot_keys(df: DataFrame, keys: Sequence[str], min_share: float) -> DataFrame:
    """Return each key column's values, including null, that cover at least ``min_share`` of rows."""
    string_keys = df.select(*(col(key).cast(STRING) for key in keys))
    return (
        string_keys.unpivot([], list(keys), "key_name", "key_value")
        .groupBy("key_name", "key_value")
        .agg(count("*").alias("row_count"))
        .withColumn("share", col("row_count") / df.agg(count("*")).scalar())
        .filter(col("share") >= min_share)
    )
