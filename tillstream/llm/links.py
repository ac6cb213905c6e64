"""Compute link counts and connected components from per-tile matches without materializing pairs.

Exact duplicates are first merged by ``key`` and represented in a tile by their smallest ``id`` and
their number of ``copies``. A tile emits one row per matched member or external probe, containing
its link count and a ``root`` node in the same component.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit

from tillstream.operators.graphs import connected_components
from tillstream.operators.joins import lookup
from tillstream.sources.workspace import materialize_to_parquet

MATCHES_SCHEMA = "key binary, id long, n_links long, root long"
MATCHES_ARROW_SCHEMA = pa.schema(
    {"key": pa.binary(), "id": pa.int64(), "n_links": pa.int64(), "root": pa.int64()}
)


class DuplicateGroup(NamedTuple):
    """A group of rows treated as identical during comparison."""

    key: bytes
    id: int
    copies: int


class TileLinks:
    """Tracks link counts and local components for a tile: one task's bounded list of members."""

    def __init__(self, members: Sequence[DuplicateGroup]) -> None:
        self._members = members
        self._places = {member.key: i for i, member in enumerate(members)}
        self._copies = np.array([member.copies for member in members], np.int64)
        self._roots = np.array([member.id for member in members], np.int64)
        self._links = np.zeros(len(members), np.int64)

    def link(self, source: DuplicateGroup, match_indices: np.ndarray) -> Iterator[dict]:
        """Link ``source`` to the matched members; yield its match row if it is an external probe."""
        if not match_indices.size:
            return
        n_links = int(self._copies[match_indices].sum())
        self._links[match_indices] += source.copies
        source_index = self._places.get(source.key)
        roots = self._roots[
            (
                match_indices
                if source_index is None
                else np.append(match_indices, source_index)
            )
        ]
        root = roots.min()
        if root != roots.max():
            self._roots[np.isin(self._roots, roots[roots != root])] = root
        if source_index is None:
            yield {"key": source.key, "id": source.id, "n_links": n_links, "root": root}
        else:
            self._links[source_index] += n_links

    def findings(self) -> Iterator[dict]:
        """Yield a match row for each member with at least one link."""
        for member, n_links, root in zip(self._members, self._links, self._roots):
            if n_links:
                yield {
                    "key": member.key,
                    "id": member.id,
                    "n_links": n_links,
                    "root": root,
                }


def merge_duplicates(df: DataFrame, *shared_cols: str) -> DataFrame:
    """Deduplicate to one row per non-null ``key``. ``shared_cols`` must be constant per key."""
    shared_aggs = (first(name).alias(name) for name in shared_cols)
    by_key = df.filter(col("key").isNotNull()).groupBy("key")
    return by_key.agg(F.min("id").alias("id"), count("*").alias("copies"), *shared_aggs)


def assign_components(
    df: DataFrame, deduplicated: DataFrame, matches: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to (``id``, ``key``) rows. Null keys have no links."""
    duplicate_links = deduplicated.select(
        "key", "id", (col("copies") - 1).alias("n_links")
    )
    link_counts = (
        duplicate_links.unionByName(matches.drop("root"))
        .groupBy("key")
        .agg(F.min("id").alias("node"), F.sum("n_links").alias("n_links"))
    )
    nodes = materialize_to_parquet(
        lookup(df.filter(col("key").isNotNull()), link_counts, "key").drop("key")
    )
    labelled = lookup(nodes, _compute_components(nodes, matches), "node")
    return labelled.unionByName(df.filter(col("key").isNull()), True).select(
        *df.drop("key").columns,
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("smallest", "node", "id").alias("component_id"),
    )


def _compute_components(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Map each node to the smallest id in its connected component.

    A duplicate only needs an edge to its ``node`` if its id also appears in another row.
    """
    duplicate_ids = nodes.groupBy("id").count().filter("count > 1")
    shared_id_edges = lookup(nodes, duplicate_ids, "id", "left_semi").select(
        "node", "id"
    )
    edges = matches.select("root", "id").union(shared_id_edges).toDF("source", "target")
    components = materialize_to_parquet(connected_components(edges))
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return lookup(components, min_nodes, "component").select("node", "smallest")
