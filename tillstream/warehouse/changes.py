"""Parse, classify and route change data capture (CDC) messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    lit,
    to_json,
    try_element_at,
    upper,
    when,
)
from pyspark.sql.types import StructType

from tillstream.functions.json_text import (
    JSON_OBJECT_TYPE,
    extract_object_lossless,
    json_object,
    may_lose_precision,
    may_contain_string,
    cast_fields,
)
from tillstream.functions.values import coalesce_label
from tillstream.operators.joins import lookup
from tillstream.operators.ranking import first_per_key
from tillstream.schemas import (
    ARRIVAL,
    LONG,
    MESSAGE_ID,
    STRING,
    build_schema,
    select_fields,
    build_string_schema,
)

INSERT, UPDATE, DELETE = "I", "U", "D"

# Maps each row-level change type to its operation code.
OPERATIONS = {
    "insert": INSERT,
    "bootstrap-insert": INSERT,
    "update": UPDATE,
    "delete": DELETE,
}

ARRIVAL_ORDER = ARRIVAL.names
DIMENSION_PREFIX = "DIM:"
QUARANTINED_OUTCOMES = ("malformed", "no_data", "no_id")


def to_operation_code(change_type: Column) -> Column:
    """Map a change type to ``I``, ``U`` or ``D``, or to null if it is not a row-level change."""
    map_args = [lit(item) for pair in OPERATIONS.items() for item in pair]
    return try_element_at(create_map(*map_args), change_type)


def dimension_topic(table: str) -> str:
    """Return the destination topic for a dimension table's changes."""
    return DIMENSION_PREFIX + table.upper()


def parse_table_changes(
    messages: DataFrame, table: str, schema: StructType
) -> DataFrame:
    """Parse one table's changes into typed rows with arrival columns and operation code ``op``.

    Quoted numbers are accepted, invalid values become null, and fields not in ``schema`` are
    ignored.
    """
    envelope_schema = build_schema(
        type=STRING, table=STRING, data=build_string_schema(*schema.names)
    )
    change = col("change")
    return (
        messages.filter(may_contain_string("msg_value", table))
        .withColumn("change", json_object("msg_value", envelope_schema))
        .filter((change["table"] == table) & change["type"].isin(*OPERATIONS))
        .filter(change["data"].isNotNull())
        .select(
            *ARRIVAL_ORDER,
            to_operation_code(change["type"]).alias("op"),
            *cast_fields(change["data"], schema),
        )
    )


def parse_keyed_changes(
    messages: DataFrame, table: str, schema: StructType
) -> DataFrame:
    """Parse one table's changes, dropping rows with a null ``id``."""
    return parse_table_changes(messages, table, schema).filter(col("id").isNotNull())


def first_inserts(messages: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Return the earliest insert for each id in ``table``, with its arrival columns."""
    inserts = parse_keyed_changes(messages, table, schema).filter(col("op") == INSERT)
    return first_per_key(inserts.drop("op"), ["id"], ARRIVAL_ORDER)


def decode_rows(messages: DataFrame, schema: StructType) -> DataFrame:
    """Decode routed messages into typed rows with arrival columns, dropping null ids.

    Each message value is a JSON row without the CDC envelope.
    """
    parsed = _with_parsed_row(messages, schema)
    return parsed.select(*ARRIVAL_ORDER, *cast_fields(col("row"), schema)).dropna(
        subset="id"
    )


def decode_keyed_rows(messages: DataFrame, schema: StructType) -> DataFrame:
    """Decode routed messages like :func:`decode_rows`, but read ``id`` from the message key.

    This lets Spark filter by id before parsing the JSON.
    """
    value_schema = select_fields(
        schema, *(name for name in schema.names if name != "id")
    )
    keyed = messages.withColumn("id", col("msg_key").try_cast(LONG)).dropna(subset="id")
    parsed = _with_parsed_row(keyed, value_schema)
    return parsed.select(*ARRIVAL_ORDER, "id", *cast_fields(col("row"), value_schema))


def _with_parsed_row(messages: DataFrame, schema: StructType) -> DataFrame:
    return messages.withColumn(
        "row", json_object("msg_value", build_string_schema(*schema.names))
    )


def classify_changes(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Parse each message and assign its routing ``outcome`` based on ``routes``.

    The outcome is the first of ``malformed``, ``ignored_type``, ``unlisted``, ``no_data`` and
    ``no_id`` that applies, otherwise ``fact``, ``dim`` or ``both``. ``fact_topic`` and
    ``dimension`` hold the destinations, if any. A missing id only prevents dimension routing.
    """
    change = col("change")
    envelope_schema = build_schema(type=STRING, table=STRING, data=JSON_OBJECT_TYPE)
    envelope = json_object("msg_value", envelope_schema, variant_first=True)
    parsed = messages.withColumn("change", envelope).select(
        *ARRIVAL_ORDER,
        "msg_value",
        change.isNull().alias("malformed"),
        change["table"].alias("table_name"),
        change["type"].alias("change_type"),
        to_operation_code(change["type"]).alias("op"),
        change["data"].alias("fields"),
        try_element_at(change["data"], lit("id")).try_cast(STRING).alias("row_id"),
    )
    route_flags = (
        routes.filter(col("kind").isin("fact", "dim"))
        .groupBy("table_name")
        .agg(*(bool_or(col("kind") == kind).alias(kind) for kind in ("fact", "dim")))
    )
    is_fact = col("fact")
    is_dim = col("dim")
    has_id = col("row_id").isNotNull()
    outcome = (
        when(col("malformed"), "malformed")
        .when(col("op").isNull(), "ignored_type")
        .when(is_fact.isNull(), "unlisted")
        .when(col("fields").isNull(), "no_data")
        .when(is_dim & ~has_id, "no_id")
        .when(is_fact & is_dim, "both")
        .when(is_fact, "fact")
        .otherwise("dim")
    )
    has_row = col("op").isNotNull() & col("fields").isNotNull()
    table = upper("table_name")
    lossless_data = when(
        has_row & may_lose_precision("msg_value"),
        extract_object_lossless("msg_value", "data"),
    )
    return lookup(parsed, route_flags, "table_name").select(
        *ARRIVAL_ORDER,
        "table_name",
        "change_type",
        "op",
        "row_id",
        lossless_data.otherwise(to_json("fields")).alias("data"),
        outcome.alias("outcome"),
        when(has_row & is_fact, concat_ws("_", lit("DWD"), table, "op")).alias(
            "fact_topic"
        ),
        when(has_row & is_dim & has_id, concat(lit(DIMENSION_PREFIX), table)).alias(
            "dimension"
        ),
        col("msg_value").alias("raw"),
    )


def _to_routed_messages(changes: DataFrame, topic_column: str) -> DataFrame:
    return changes.filter(col(topic_column).isNotNull()).select(
        *ARRIVAL_ORDER,
        col(topic_column).alias("topic"),
        col("row_id").alias("msg_key"),
        col("data").alias("msg_value"),
        "op",
    )


def fact_messages(changes: DataFrame) -> DataFrame:
    """Convert classified fact changes to messages for ``DWD_<TABLE>_<op>``."""
    return _to_routed_messages(changes, "fact_topic")


def dimension_messages(changes: DataFrame) -> DataFrame:
    """Convert classified dimension changes to messages for ``DIM:<TABLE>``, keyed by row id."""
    return _to_routed_messages(changes, "dimension")


def clear_unquarantined_text(changes: DataFrame) -> DataFrame:
    """Set ``raw`` to null for non-quarantined messages to reduce cache size."""
    is_quarantined = col("outcome").isin(*QUARANTINED_OUTCOMES)
    return changes.withColumn("raw", when(is_quarantined, col("raw")))


def filter_quarantined(changes: DataFrame) -> DataFrame:
    """Return messages quarantined for manual review, with the reason and raw payload."""
    return changes.filter(col("outcome").isin(*QUARANTINED_OUTCOMES)).select(
        *MESSAGE_ID.names, col("outcome").alias("reason"), "raw"
    )


def routing_audit(changes: DataFrame) -> DataFrame:
    """Count classified messages by table, change type and outcome; each is counted once."""
    labels = [
        coalesce_label(name).alias(name) for name in ("table_name", "change_type")
    ]
    return changes.groupBy(*labels, "outcome").agg(count("*").alias("messages"))
