"""Streaming job monitoring: input row counts and durations for each micro-batch."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class BatchReport:
    """Metrics for one completed micro-batch.

    ``input_rows`` counts rows per scan, so a job that scans its batch twice, such as the
    unpaid-order alerts, counts each row twice.
    """

    job_id: str
    batch_no: int
    started_at: str
    seconds: float
    input_rows: int


def monitor_jobs(
    *queries: StreamingQuery, poll_seconds: int = 1
) -> Iterator[BatchReport]:
    """Yield a report for each batch until all ``queries`` terminate, propagating any failure."""
    last_batch_ids = dict.fromkeys(queries, -1)
    while last_batch_ids:
        for query in list(last_batch_ids):
            terminated = query.awaitTermination(poll_seconds)
            for progress in query.recentProgress:
                # An idle query also reports progress, using the id of its next batch.
                if (
                    progress.batchId > last_batch_ids[query]
                    and "addBatch" in progress.durationMs
                ):
                    last_batch_ids[query] = progress.batchId
                    yield BatchReport(
                        job_id=query.id,
                        batch_no=progress.batchId,
                        started_at=progress.timestamp,
                        seconds=progress.batchDuration / 1000,
                        input_rows=progress.numInputRows,
                    )
            if terminated:
                del last_batch_ids[query]
