"""Route change data capture (CDC) messages to fact topics and dimension tables."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.operators.ranking import last_per_key
from tillstream.operators.shape import single_row_frame
from tillstream.sources.catalog import repartition_if_needed
from tillstream.sources.tables import AppendOnlyTable, KeyedTable, sorts_after
from tillstream.sources.topics import FolderTopics, Topics
from tillstream.sources.workspace import cached
from tillstream.sources.writes import side_by_side
from tillstream.streaming.runner import DEFAULT_INTERVAL, start_job
from tillstream.streaming.versions import VersionedTable
from tillstream.warehouse import changes
from tillstream.warehouse.dimensions import (
    PROVINCE_TABLE,
    USER_TABLE,
    Dimensions,
    DimensionVersions,
)


def create_routing_table(spark: SparkSession, *routes: tuple[str, str]) -> DataFrame:
    """Build a routing table from ``(table_name, kind)`` pairs; ``kind`` is ``fact`` or ``dim``."""
    for table, kind in routes:
        if kind not in ("fact", "dim"):
            raise ValueError(
                f"{table} cannot be routed as {kind!r}; use 'fact' or 'dim'"
            )
    rows = array(*(struct(lit(table), lit(kind)) for table, kind in routes))
    return single_row_frame(spark, inline(rows)).toDF(*schemas.ROUTE.names)


class RoutingConfigStore:
    """A routing table that can be edited while the router runs.

    Edits are append-only, so the router never reads a partially written table. The store can also
    read a plain Parquet table of table names and kinds.
    """

    _EDIT = schemas.build_schema(
        schemas.ROUTE, listed=schemas.BOOLEAN, edit_no=schemas.LONG
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._edits = AppendOnlyTable(spark, path, self._EDIT)

    def read(self) -> DataFrame:
        """Return the currently active routes."""
        latest = last_per_key(self._edits.read(), schemas.ROUTE.names, ["edit_no"])
        return latest.filter(~col("listed").eqNullSafe(False)).select(
            *schemas.ROUTE.names
        )

    def add(self, routes: DataFrame) -> None:
        """Enable ``routes``, starting with the next micro-batch."""
        self._record(routes, listed=True)

    def remove(self, routes: DataFrame) -> None:
        """Disable ``routes``, starting with the next micro-batch."""
        self._record(routes, listed=False)

    def _record(self, routes: DataFrame, listed: bool) -> None:
        edit_no = len(self._edits.folder.names("write="))
        if not edit_no and not self._edits.read().isEmpty():
            raise ValueError(
                f"{self._edits.folder.path} is a plain table, which cannot take edits"
            )
        edit = routes.withColumns({"listed": lit(listed), "edit_no": lit(edit_no)})
        self._edits.append(edit, f"edit-{edit_no:06d}")


class RouterOutput:
    """The router's output tables and topics, stored under one base path.

    ``facts`` has one topic per table and operation. ``dimension_log`` is the full dimension change
    log, and ``dimensions`` holds the latest message per dimension and row ID. ``keep_versions``
    also retains superseded messages for :class:`PointInTimeDimensions`.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_versions: bool = False
    ) -> None:
        self.facts = FolderTopics(spark, f"{path}/facts")
        self.dimension_log = FolderTopics(spark, f"{path}/dimension_log")
        self.dimensions = KeyedTable(
            spark, f"{path}/dimensions", schemas.MESSAGE, ["topic", "msg_key"], "topic"
        )
        self.versions = (
            VersionedTable(self.dimensions, f"{path}/former") if keep_versions else None
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{path}/quarantine", schemas.REJECTED_MESSAGE
        )

    def update_dimensions(
        self, messages: DataFrame, apply_deletes: bool = False
    ) -> None:
        """Upsert the latest message for each dimension row.

        Unless ``apply_deletes`` is set, deleted rows are kept so late-arriving facts can still join.
        """
        if self.versions is None:
            self.dimensions.upsert(
                last_per_key(messages, self.dimensions.key, changes.ARRIVAL_ORDER),
                replace_if=sorts_after(*changes.ARRIVAL_ORDER),
                delete_if=col("op") == changes.DELETE if apply_deletes else None,
            )
        elif apply_deletes:
            raise ValueError(
                "deletes cannot be applied to dimensions that keep their versions"
            )
        else:
            self.versions.merge(messages)

    def live_dimensions(self, snapshot: Dimensions) -> DimensionVersions:
        """Combine ``snapshot`` with each row's latest change, without reading the change log."""
        topics = map(changes.dimension_topic, (USER_TABLE, PROVINCE_TABLE))
        return DimensionVersions.following(snapshot, self.dimensions.read(topics))


@dataclass(frozen=True)
class PointInTimeDimensions:
    """A router's user and province dimensions as of each fact's arrival time, however old."""

    routed: RouterOutput
    snapshot: Dimensions
    same_topic: bool

    def used_by(self, batch: DataFrame) -> DimensionVersions:
        """Return current versions and those superseded since the batch's earliest arrival date."""
        messages = self.routed.versions.versions_for(batch)
        versions = DimensionVersions.following(self.snapshot, messages)
        return replace(versions, same_topic=self.same_topic)


def start_change_router(
    messages: DataFrame,
    read_routes: Callable[[], DataFrame],
    output: RouterOutput,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    apply_deletes: bool = False,
    fact_topics: Topics | None = None,
) -> StreamingQuery:
    """Start the CDC router, reloading the routes with ``read_routes`` for each micro-batch.

    Dimensions are updated first, so consumers can immediately look up the rows a message refers
    to. Facts are published to ``fact_topics`` (e.g. Kafka) if given, otherwise to ``output``.
    """

    def route_batch(batch: DataFrame, write_id: str) -> None:
        classified = changes.classify_changes(
            repartition_if_needed(batch), read_routes()
        )
        with cached(changes.clear_unquarantined_text(classified)) as classified:
            if not classified.count():
                return
            dimension_changes = changes.dimension_messages(classified)
            output.update_dimensions(dimension_changes, apply_deletes)
            facts = changes.fact_messages(classified)
            side_by_side(
                batch.sparkSession,
                partial(output.dimension_log.publish, dimension_changes, write_id),
                partial((fact_topics or output.facts).publish, facts, write_id),
                partial(
                    output.quarantine.append,
                    changes.filter_quarantined(classified),
                    write_id,
                ),
            )

    return start_job(messages, route_batch, checkpoint, interval)
