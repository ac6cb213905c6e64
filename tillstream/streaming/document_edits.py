"""Maintain a document collection from an ordered stream of requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstream.operators.joins import filter_by_keys
from tillstream.schemas import BOOLEAN, LONG, MOVIE, STRING, build_schema
from tillstream.sources.tables import AppendOnlyTable, KeyedTable
from tillstream.sources.workspace import cached
from tillstream.sources.writes import side_by_side
from tillstream.streaming.runner import DEFAULT_INTERVAL, start_job
from tillstream.warehouse.documents import (
    get_documents_as_of_request,
    failed_updates,
    net_changes,
)


class DocumentCollection:
    """Tables for ``documents``, responses to get requests (``answers``) and ``failed`` updates."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = MOVIE
    ) -> None:
        self.documents = KeyedTable(spark, f"{path}/documents", schema, ["id"])
        response_schema = build_schema(
            build_schema(request_no=LONG), schema, found=BOOLEAN
        )
        self.answers = AppendOnlyTable(spark, f"{path}/answers", response_schema)
        self.failed = AppendOnlyTable(
            spark, f"{path}/failed", build_schema(request_no=LONG, id=STRING)
        )


def start_document_edits(
    requests: DataFrame,
    collection: DocumentCollection,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Process put, partial update, delete and get requests in ``request_no`` order.

    Replaying a batch yields the same documents but could produce different get responses and failed
    updates, so those two outputs are written first, and only once.
    """

    def apply_requests(batch_df: DataFrame, write_id: str) -> None:
        collection.documents.recover()
        with cached(batch_df):
            if not batch_df.count():
                return
            documents_df = filter_by_keys(
                collection.documents.read(), batch_df.select("id")
            )
            side_by_side(
                batch_df.sparkSession,
                lambda: collection.answers.append(
                    get_documents_as_of_request(documents_df, batch_df), write_id
                ),
                lambda: collection.failed.append(
                    failed_updates(documents_df, batch_df), write_id
                ),
            )
            collection.documents.upsert(
                net_changes(documents_df, batch_df), delete_if=~col("exists")
            )

    return start_job(requests, apply_requests, checkpoint, interval)
