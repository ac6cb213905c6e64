"""Row version history, partitioned so that lookups for recent facts never scan old versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillstream.operators.joins import lookup, filter_by_keys
from tillstream.operators.ranking import last_per_key
from tillstream.schemas import LONG, MESSAGE_ID, build_schema
from tillstream.sources.tables import KeyedTable, sorts_after
from tillstream.sources.workspace import cached
from tillstream.streaming.clock import arrival_day
from tillstream.warehouse.changes import ARRIVAL_ORDER


class VersionedTable:
    """The ``current`` version of each key, plus ``former`` versions partitioned by day superseded.

    Each version carries the arrival metadata of its change. Changes may be merged in any order.
    """

    def __init__(self, current: KeyedTable, history_path: str) -> None:
        self.current = current
        schema = build_schema(current.schema, replaced=LONG)
        key = ["replaced", *MESSAGE_ID.names]
        self.former = KeyedTable(
            current.spark, history_path, schema, key, divide_by="replaced"
        )

    def merge(self, changes: DataFrame) -> None:
        """Merge ``changes``, archiving superseded versions first so that a retry loses no data."""
        key = self.current.key
        arrival = struct(*ARRIVAL_ORDER)
        self.current.recover()
        with cached(changes.select(*self.current.schema.names)) as changes:
            if not changes.count():
                return
            versions = filter_by_keys(
                self.current.read(), changes.select(*key)
            ).unionByName(changes)
            latest_arrivals = versions.groupBy(*key).agg(
                F.max(arrival).alias("newest"), F.max(arrival_day()).alias("replaced")
            )
            superseded = lookup(versions, latest_arrivals, key).filter(
                arrival < col("newest")
            )
            self.former.insert_new(superseded.distinct())
            latest_changes = last_per_key(changes, key, ARRIVAL_ORDER)
            self.current.upsert(latest_changes, sorts_after(*ARRIVAL_ORDER))

    def versions_for(self, facts: DataFrame) -> DataFrame:
        """Return every version that may have been current when any of ``facts`` arrived."""
        first_day = facts.agg(F.min(arrival_day())).first()[0]
        # List current before former, so a version superseded concurrently is found at least once.
        current = self.current.read()
        if first_day is None:
            return current
        days = [day for day in self.former.divisions() if int(day) >= first_day]
        return current.unionByName(self.former.read(days).drop("replaced"))
