"""CRUD operations on a document collection keyed by ``id``.

Each request has a ``request_no`` sequence number, an ``op`` and the document columns. Requests are
reduced to one row per id before joining the collection, so frequently edited ids do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    max_by,
    sha2,
    struct,
    when,
)

from tillstream.functions.values import coalesce_zero
from tillstream.operators.joins import lookup, filter_by_keys
from tillstream.operators.ordered import running_last, add_running_aggregates
from tillstream.operators.ranking import last_per_key

PUT = "put"
POST = "post"
UPDATE = "update"
DELETE = "delete"
GET = "get"


def _fields(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name != "id"]


def _filter_by_op(requests: DataFrame, *ops: str) -> DataFrame:
    return requests.filter(col("op").isin(*ops))


def _filter_keyed_requests(requests: DataFrame, *ops: str) -> DataFrame:
    return _filter_by_op(requests, *ops).filter(col("id").isNotNull())


def _last_value_where(value: Column | str, condition: Column) -> Column:
    return max_by(value, when(condition, col("request_no")))


def _writes_field(field: str) -> Column:
    return (col("op") == PUT) | ((col("op") == UPDATE) & col(field).isNotNull())


def _last_writes(fields: Sequence[str]) -> list[Column]:
    """Return each field's last written value, in a struct to tell a null write from no write."""
    return [
        _last_value_where(struct(name), _writes_field(name)).alias(f"_new_{name}")
        for name in fields
    ]


def _resolve_field_values(fields: Sequence[str]) -> list[Column]:
    return [coalesce(f"_new_{name}", struct(name))[name].alias(name) for name in fields]


def put_documents(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Upsert the latest put per id and return the collection with each document's ``outcome``."""
    fields = _fields(documents)
    latest_puts = last_per_key(
        _filter_keyed_requests(requests, PUT), ["id"], ["request_no"]
    )
    merged = documents.select("id", struct(*fields).alias("old")).join(
        latest_puts.select("id", struct(*fields).alias("new")), "id", "full"
    )
    outcome = (
        when(col("new").isNull(), "kept")
        .when(col("old").isNull(), "created")
        .otherwise("replaced")
    )
    latest_values = coalesce("new", "old")
    return merged.select(
        "id",
        *(latest_values[name].alias(name) for name in fields),
        outcome.alias("outcome"),
    )


def posted_documents(requests: DataFrame, write_id: str) -> DataFrame:
    """Return the post requests, each with a deterministically generated ``id``.

    The id is a hash of ``write_id`` and ``request_no``, so a retried task or write generates the
    same ids, while the same requests with a different ``write_id`` create new documents.
    """
    generated_id = sha2(concat_ws(":", lit(write_id), "request_no"), 224)
    return _filter_by_op(requests, POST).withColumn("id", generated_id)


def update_documents(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply partial updates and return the collection with an ``updates`` count per document."""
    fields = _fields(documents)
    patches = (
        _filter_keyed_requests(requests, UPDATE)
        .groupBy("id")
        .agg(count("*").alias("updates"), *_last_writes(fields))
    )
    return documents.join(patches, "id", "left").select(
        "id", *_resolve_field_values(fields), coalesce_zero("updates").alias("updates")
    )


def find_unmatched_updates(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return update requests with no matching document in the collection."""
    return lookup(
        _filter_by_op(requests, UPDATE), documents.select("id"), "id", "left_anti"
    )


def update_where(
    documents: DataFrame, condition: Column, **values: Column
) -> DataFrame:
    """Set ``values`` on documents that match ``condition`` and flag them as ``updated``."""
    flagged = documents.withColumn("updated", condition.eqNullSafe(True))
    return flagged.withColumns(
        {
            name: when(col("updated"), value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def delete_documents(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove documents whose id matches a delete request."""
    return documents.join(
        _filter_keyed_requests(requests, DELETE).select("id").distinct(),
        "id",
        "left_anti",
    )


def get_documents(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up the document for each get request and add a ``found`` flag."""
    get_requests = _filter_by_op(requests, GET).select("request_no", "id")
    results = lookup(get_requests, documents.withColumn("found", lit(True)), "id")
    return results.withColumn("found", col("found").isNotNull())


def _exists_after_request() -> Column:
    """Return true for a put, false for a delete, and null for an update (existence unchanged)."""
    return when(col("op") != UPDATE, col("op") == PUT)


def net_changes(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the final field values and an ``exists`` flag per id with a put, update or delete.

    Requests are aggregated rather than replayed: a put writes every field, so each field takes its
    last written value, and the last put or delete determines whether the document exists.
    """
    fields = _fields(documents)
    changes = (
        _filter_keyed_requests(requests, PUT, UPDATE, DELETE)
        .groupBy("id")
        .agg(
            _last_value_where(_exists_after_request(), col("op") != UPDATE).alias(
                "_left"
            ),
            *_last_writes(fields),
        )
    )
    merged = changes.join(documents.withColumn("_stored", lit(True)), "id", "left")
    exists = coalesce("_left", "_stored", lit(False))
    return merged.select("id", *_resolve_field_values(fields), exists.alias("exists"))


def failed_updates(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``request_no`` and ``id`` for each update whose document is missing at request time."""
    writes = _filter_keyed_requests(requests, PUT, UPDATE, DELETE).select(
        "request_no", "op", "id"
    )
    running_state = add_running_aggregates(
        writes, ["id"], ["request_no"], _left=running_last(_exists_after_request())
    )
    updates = _filter_by_op(running_state, UPDATE)
    joined = lookup(updates, documents.select("id", lit(True).alias("_stored")), "id")
    return joined.filter(~coalesce("_left", "_stored", lit(False))).select(
        "request_no", "id"
    )


def get_documents_as_of_request(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each get request's document with all earlier writes applied, and a ``found`` flag."""
    fields = _fields(documents)
    get_requests = _filter_by_op(requests, GET)
    writes = filter_by_keys(
        _filter_keyed_requests(requests, PUT, UPDATE, DELETE), get_requests.select("id")
    )
    latest_values = {
        f"_new_{name}": running_last(when(_writes_field(name), struct(name)))
        for name in fields
    }
    running_state = add_running_aggregates(
        get_requests.unionByName(writes),
        ["id"],
        ["request_no"],
        _left=running_last(when(col("op") != GET, _exists_after_request())),
        **latest_values,
    )
    gets_with_state = _filter_by_op(running_state, GET).drop(*fields)
    results = lookup(gets_with_state, documents.withColumn("_stored", lit(True)), "id")
    found = coalesce("_left", "_stored", lit(False))
    values = (
        when(found, value).alias(name)
        for name, value in zip(fields, _resolve_field_values(fields))
    )
    return results.select("request_no", "id", *values, found.alias("found"))
