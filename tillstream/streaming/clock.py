"""Track the arrival time up to which a job's sources are complete.

Backlog files can be read in any order, so reading a row does not imply that older rows have been
read. The clock therefore advances only on an explicit completeness declaration, or when the job is
configured with a maximum out-of-orderness. Rows behind the clock are never dropped.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    floor,
    inline,
    lit,
    struct,
    unix_micros,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.dates import DAY_MS, HOUR_MS
from tillstream.operators.shape import single_row_frame
from tillstream.schemas import TIMESTAMP, LONG, STRING, build_schema
from tillstream.sources.tables import AppendOnlyTable, KeyedTable

HOUR_US = 1000 * HOUR_MS
DAY_US = 1000 * DAY_MS

_MIN_TIME_US = -(2**62)
_MAX_TIMESTAMP = "9000-01-01T00:00:00Z"
_TICK = "tick"


def arrival_day() -> Column:
    """Return a row's UTC arrival date as days since the Unix epoch."""
    return floor(unix_millis("arrived_at") / DAY_MS)


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union the streams, adding a ``side`` column that identifies each row's source."""
    tagged_dfs = (df.withColumn("side", lit(side)) for side, df in streams.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


class JobClock:
    """Persistent completeness declarations and arrival-time high-water marks for one job."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._ticks = AppendOnlyTable(
            spark, f"{path}/ticks", build_schema(arrived_at=TIMESTAMP)
        )
        self._marks = KeyedTable(
            spark, f"{path}/marks", build_schema(side=STRING, at_us=LONG), ["side"]
        )

    def declare_complete(self, until: str | None = None) -> None:
        """Declare that the job has read all input arriving before ``until`` (default: all input)."""
        tick = lit(until or _MAX_TIMESTAMP).cast(TIMESTAMP).alias("arrived_at")
        self._ticks.append(single_row_frame(self._spark, tick), uuid4().hex)

    def catch_up(
        self, start: Callable[[], StreamingQuery], input_is_complete: bool
    ) -> None:
        """Process the backlog and, if the input is complete, run again to flush pending rows."""
        start().awaitTermination()
        if input_is_complete:
            self.declare_complete()
            start().awaitTermination()

    def beside(self, **streams: DataFrame) -> DataFrame:
        """Combine the streams with the completeness declarations using :func:`union_streams`.

        Each declaration triggers a micro-batch.
        """
        return union_streams(**streams, **{_TICK: self._ticks.stream()})

    @contextmanager
    def advancing(
        self, batch_df: DataFrame, sides: Sequence[str], disorder_hours: int | None
    ) -> Iterator[tuple[int, int]]:
        """Yield the times up to which ``sides`` are complete before and after the batch.

        Both are in epoch microseconds. The new time is persisted only if the block succeeds.
        """
        high_water_marks = dict(self._marks.read().collect())
        previous_us = high_water_marks.pop(_TICK, _MIN_TIME_US)
        max_arrivals = dict(
            batch_df.groupBy("side").agg(F.max(unix_micros("arrived_at"))).collect()
        )
        current_us = max(previous_us, max_arrivals.pop(_TICK, previous_us))
        high_water_marks |= {
            side: max(ts, high_water_marks.get(side, ts))
            for side, ts in max_arrivals.items()
        }
        if disorder_hours is not None and high_water_marks.keys() >= set(sides):
            current_us = max(
                current_us,
                min(high_water_marks[side] for side in sides)
                - disorder_hours * HOUR_US,
            )
        yield previous_us, current_us
        # Cap the persisted time so that rows delivered after an end of input are buffered again.
        high_water_marks[_TICK] = min(
            current_us, max(high_water_marks.values(), default=_MIN_TIME_US) + 1
        )
        rows = array(
            *(
                struct(lit(side), lit(ts).cast(LONG))
                for side, ts in high_water_marks.items()
            )
        )
        self._marks.upsert(
            single_row_frame(self._spark, inline(rows)).toDF("side", "at_us")
        )
