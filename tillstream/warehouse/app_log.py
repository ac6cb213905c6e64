"""Parsing of the raw app log's nested JSON records into flat events."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, posexplode, sha2, unhex, when
from pyspark.sql.types import ArrayType, StructType

from tillstream import schemas
from tillstream.functions.json_text import (
    extract_object_lossless,
    integer_or_zero,
    to_json_message,
    json_object,
    may_contain_string,
)
from tillstream.operators.ranking import first_per_key
from tillstream.schemas import (
    BOOLEAN,
    INT,
    LONG,
    MESSAGE_ID,
    STRING,
    build_schema,
    build_string_schema,
)

# Output names that downstream consumers depend on.
PAGE_TOPIC = "DWD_PAGE_LOG_TOPIC"
DISPLAY_TOPIC = "DWD_PAGE_DISPLAY_TOPIC"
ACTION_TOPIC = "DWD_PAGE_ACTION_TOPIC"
START_TOPIC = "DWD_START_LOG_TOPIC"
ERROR_TOPIC = "DWD_ERROR_LOG_TOPIC"
REJECTS = "REJECTS"

DISPLAY = build_string_schema(
    "display_type",
    "display_item",
    "display_item_type",
    "display_order",
    "display_pos_id",
)
ACTION = build_schema(
    build_string_schema("action_id", "action_item", "action_item_type"), action_ts=LONG
)
START = build_schema(
    build_string_schema("entry", "open_ad_id"),
    loading_time_ms=LONG,
    open_ad_ms=LONG,
    open_ad_skip_ms=LONG,
)

# Maps column names to the app's JSON field names, where they differ.
_APP_FIELD_NAMES = {
    "user_id": "uid",
    "province_id": "ar",
    "channel": "ch",
    "model": "md",
    "operate_system": "os",
    "version_code": "vc",
    "brand": "ba",
    "page_item": "item",
    "page_item_type": "item_type",
    "display_item": "item",
    "display_item_type": "item_type",
    "display_order": "order",
    "display_pos_id": "pos_id",
    "action_item": "item",
    "action_item_type": "item_type",
    "action_ts": "ts",
    "loading_time_ms": "loading_time",
}

# Maps column names to the field names in published topics, where they differ.
_TOPIC_FIELD_NAMES = {"source_type": "sourceType"}


def _to_raw_schema(schema: StructType) -> StructType:
    return build_string_schema(
        *(_APP_FIELD_NAMES.get(name, name) for name in schema.names)
    )


_SECTION_SCHEMAS = {
    "page": _to_raw_schema(schemas.PAGE),
    "displays": ArrayType(_to_raw_schema(DISPLAY)),
    "actions": ArrayType(_to_raw_schema(ACTION)),
    "start": _to_raw_schema(START),
}


def _flatten(
    section: str, schema: StructType, field_mapping: dict[str, str]
) -> list[Column]:
    """Flatten a struct to ``schema``. Strings are unchanged; missing or invalid numbers are 0."""
    columns = []
    for field in schema:
        value = col(f"{section}.{field_mapping.get(field.name, field.name)}")
        columns.append(
            (integer_or_zero(value) if field.dataType == LONG else value).alias(
                field.name
            )
        )
    return columns


def parse_records(
    messages: DataFrame, sections: Sequence[str] = tuple(_SECTION_SCHEMAS)
) -> DataFrame:
    """Parse each ``msg_value`` into ``common``, ``is_error``, ``ts`` and the given ``sections``.

    A section that is missing or has the wrong type is null. ``reason`` holds the rejection reason
    for messages that no event stream can use, and is null otherwise.
    """
    section_schemas = {name: _SECTION_SCHEMAS[name] for name in sections}
    schema = build_schema(
        common=_to_raw_schema(schemas.DEVICE),
        err=build_string_schema("msg"),
        ts=STRING,
        **section_schemas,
    )
    parsed = col("parsed")
    reason = when(parsed.isNull(), "malformed").when(
        parsed["err"].isNull() & parsed["common"].isNull(), "no_common"
    )
    return messages.withColumn("parsed", json_object("msg_value", schema)).select(
        *messages.columns,
        *(f"parsed.{name}" for name in ("common", *section_schemas)),
        parsed["err"].isNotNull().alias("is_error"),
        integer_or_zero(parsed["ts"]).alias("ts"),
        reason.alias("reason"),
    )


def parse_candidate_records(
    messages: DataFrame, section: str, *extra_sections: str
) -> DataFrame:
    """Parse ``section`` and ``extra_sections``, only from messages that may contain ``section``."""
    sections = [name for name in (*extra_sections, section) if name != "err"]
    return parse_records(
        messages.filter(may_contain_string("msg_value", section)), sections
    )


def has_section(section: str) -> Column:
    """Return whether a record has ``common`` and ``section``. Always false for error reports."""
    return col("common").isNotNull() & ~col("is_error") & col(section).isNotNull()


def _page_context() -> list[Column]:
    device_cols = _flatten("common", schemas.DEVICE, _APP_FIELD_NAMES)
    return [*device_cols, *_flatten("page", schemas.PAGE, _APP_FIELD_NAMES)]


def _explode_page_section(
    records: DataFrame, section: str, schema: StructType, *keep: str
) -> DataFrame:
    exploded = records.filter(has_section("page")).select(
        "*", posexplode(section).alias("place", "element")
    )
    return exploded.select(
        *MESSAGE_ID.names,
        (col("place") + 1).alias("pos"),
        *_page_context(),
        *_flatten("element", schema, _APP_FIELD_NAMES),
        "ts",
        *keep,
    )


def pages(records: DataFrame, *keep: str) -> DataFrame:
    """Return one row per page view. In all extractors, ``keep`` lists pass-through columns."""
    return records.filter(has_section("page")).select(
        *MESSAGE_ID.names, *_page_context(), "ts", *keep
    )


def displays(records: DataFrame, *keep: str) -> DataFrame:
    """Return one row per impression, with its page and 1-based position ``pos`` in the record."""
    return _explode_page_section(records, "displays", DISPLAY, *keep)


def actions(records: DataFrame, *keep: str) -> DataFrame:
    """Return one row per action, with its page, position ``pos``, and page and action times."""
    return _explode_page_section(records, "actions", ACTION, *keep)


def starts(records: DataFrame, *keep: str, require_page: bool = False) -> DataFrame:
    """Return one row per app launch. Most have no page; ``require_page`` filters those out."""
    launches = records.filter(has_section("start")).select(
        *MESSAGE_ID.names,
        *_flatten("common", schemas.DEVICE, _APP_FIELD_NAMES),
        *_flatten("start", START, _APP_FIELD_NAMES),
        "ts",
        col("page").isNotNull().alias("has_page"),
        *keep,
    )
    return launches.filter("has_page") if require_page else launches


def errors(records: DataFrame, *keep: str) -> DataFrame:
    """Return one row per error report, with the error object as JSON and the raw message."""
    error_json = extract_object_lossless("msg_value", "err").alias("err")
    return records.filter("is_error").select(
        *MESSAGE_ID.names, error_json, col("msg_value").alias("raw"), *keep
    )


def rejects(records: DataFrame, *keep: str) -> DataFrame:
    """Return one row per message to quarantine, with its rejection ``reason`` and raw payload."""
    return records.filter(col("reason").isNotNull()).select(
        *MESSAGE_ID.names, "reason", col("msg_value").alias("raw"), *keep
    )


@dataclass(frozen=True)
class EventStream:
    """An output stream of the log: its extractor, schema and required record ``sections``."""

    extract: Callable[..., DataFrame]
    schema: StructType
    sections: Sequence[str] = ()


_PAGE_ELEMENT_BASE_SCHEMA = build_schema(
    MESSAGE_ID, build_schema(pos=INT), schemas.DEVICE, schemas.PAGE
)

EVENT_STREAMS = {
    PAGE_TOPIC: EventStream(
        pages, build_schema(MESSAGE_ID, schemas.PAGE_VIEW), ["page"]
    ),
    DISPLAY_TOPIC: EventStream(
        displays,
        build_schema(_PAGE_ELEMENT_BASE_SCHEMA, DISPLAY, ts=LONG),
        ["page", "displays"],
    ),
    ACTION_TOPIC: EventStream(
        actions,
        build_schema(_PAGE_ELEMENT_BASE_SCHEMA, ACTION, ts=LONG),
        ["page", "actions"],
    ),
    START_TOPIC: EventStream(
        starts,
        build_schema(MESSAGE_ID, schemas.DEVICE, START, ts=LONG, has_page=BOOLEAN),
        ["page", "start"],
    ),
    ERROR_TOPIC: EventStream(errors, build_schema(MESSAGE_ID, err=STRING, raw=STRING)),
    REJECTS: EventStream(rejects, schemas.REJECTED_MESSAGE),
}


def event_json(schema: StructType) -> Column:
    """Serialize an event to JSON for publishing, excluding the source message id columns."""
    fields = [name for name in schema.names if name not in MESSAGE_ID.names]
    return to_json_message(
        *(col(name).alias(_TOPIC_FIELD_NAMES.get(name, name)) for name in fields)
    )


def event_messages(records: DataFrame, topic: str) -> DataFrame:
    """Build the messages for ``topic``, keyed by device and keeping the source arrival metadata."""
    stream = EVENT_STREAMS[topic]
    key = col("mid") if "mid" in stream.schema.names else lit(None).cast(STRING)
    return stream.extract(records, "arrived_at").select(
        *schemas.ARRIVAL.names,
        lit(topic).alias("topic"),
        key.alias("msg_key"),
        event_json(stream.schema).alias("msg_value"),
    )


def decode_page_messages(messages: DataFrame) -> DataFrame:
    """Decode page topic messages into page views, keeping each message's arrival metadata."""
    schema = build_string_schema(
        *(_TOPIC_FIELD_NAMES.get(name, name) for name in schemas.PAGE_VIEW.names)
    )
    return (
        messages.withColumn("view", json_object("msg_value", schema))
        .filter(col("view").isNotNull())
        .select(
            *schemas.ARRIVAL.names,
            *_flatten("view", schemas.PAGE_VIEW, _TOPIC_FIELD_NAMES),
        )
    )


def text_digest() -> Column:
    """Return the SHA-256 of a message, used to deduplicate without shuffling the payload."""
    return unhex(sha2("msg_value", 256)).alias("digest")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records by message payload, keeping the lowest partition and offset."""
    return first_per_key(
        records.select("*", text_digest()), ["digest"], MESSAGE_ID.names
    )


def extract_impressions(messages: DataFrame) -> DataFrame:
    """Return the impressions of deduplicated messages.

    ``clicked`` is true if the same record contains a click on the displayed item.
    """
    records = parse_candidate_records(messages, "displays", "page", "actions")
    clicks = F.filter("actions", lambda action: action["action_id"] == "click")

    def matches_impression(click: Column) -> Column:
        same_item = click["item"] == col("display_item")
        return same_item & (click["item_type"] == col("display_item_type"))

    impressions = displays(
        deduplicate_records(records.withColumn("clicks", clicks)), "clicks"
    )
    clicked = exists("clicks", matches_impression).eqNullSafe(True)
    return impressions.withColumn("clicked", clicked).drop("clicks")
