"""Streaming job startup: trigger, checkpoint and Spark configuration."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.sources.tables import reread_if_replaced

DEFAULT_INTERVAL = "5 seconds"

# Sentinel interval: process all available data, then stop.
AVAILABLE_NOW = "available-now"

BatchHandler = Callable[[DataFrame, str], None]

_MICRO_BATCH_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # Let AQE partition a cached batch by its size rather than by the shuffle partition count.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def start_job(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Call ``handler(batch_df, write_id)`` for every micro-batch of ``stream_df``.

    Progress is committed to ``checkpoint`` only after ``handler`` returns. A failed batch stops
    the job and is replayed after a restart, with the same rows and the same ``write_id``.
    That id is unique to the batch, even across checkpoints. A batch is also retried if another
    job compacts a table while it is being read.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each job runs in a cloned session, so these settings do not affect other jobs.
        spark = batch_df.sparkSession
        for name, value in _MICRO_BATCH_CONF.items():
            spark.conf.set(name, value)
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        reread_if_replaced(handler)(batch_df, f"{query_id}-{batch_id:010d}")

    trigger = (
        {"availableNow": True}
        if interval == AVAILABLE_NOW
        else {"processingTime": interval}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", str(checkpoint)).start()
