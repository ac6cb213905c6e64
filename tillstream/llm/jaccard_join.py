"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count shingles across the corpus, prune sets with too few shared shingles, and merge duplicates,
   including near-duplicates that differ only in shingles that occur nowhere else.
2. Sort the remaining sets to colocate similar ones, and partition them into cells of bounded size.
3. Send each set as a probe to every other cell where an equal-sized or smaller set shares one of
   its prefix tokens (prefix filtering).
4. Index each cell in a task, then query it with the cell's own sets and the streamed probes.

Any other large group of near-duplicates spans many cells. Its links are counted without
materializing the pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    size,
    struct,
    transform,
    xxhash64,
)

from tillstream.llm import links
from tillstream.llm.set_index import SetIndex, TokenSet
from tillstream.llm.shards import SHARD_BYTES
from tillstream.llm.shingle_sets import build_shared_shingle_sets
from tillstream.llm.tasks import Batches, select_id_and_text, map_batches
from tillstream.operators.joins import lookup
from tillstream.operators.ordered import (
    running_count,
    running_sum,
    add_running_aggregates,
)
from tillstream.sources.workspace import materialize_and_free_shuffle

# Token budget per set in a cell. Shorter sets still count as this many tokens.
_SET_TOKENS = 256
_MATCHES_PER_BATCH = 10_000


def find_similar_documents(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    cell_sets: int = 4096,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Each text becomes a set of distinct shingles of ``shingle_words`` words; a shorter text becomes
    a single shingle. Two documents are linked if their Jaccard similarity is at least
    ``similarity``. A component is identified by its smallest document id. ``cell_sets`` and
    ``shard_bytes`` limit task memory and do not affect the result.

    A null, empty or blank text has no shingles or links. Rows with a null id are dropped, and other
    columns are ignored. Rows that share an id are compared as separate documents, then aggregated
    into one row with their maximum shingle and link counts, and their components are merged.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            f"cannot join {shingle_words}-word shingles at similarity {similarity}"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = select_id_and_text(documents).filter(col("doc_id").isNotNull())
    shingle_sets = materialize_and_free_shuffle(
        build_shared_shingle_sets(texts, shingle_words, threshold, shard_bytes)
    )
    members = materialize_and_free_shuffle(
        _assign_cells(links.merge_duplicates(shingle_sets, "size", "tokens"), cell_sets)
    )

    probes = lookup(
        _find_candidate_cells(members, threshold),
        members.drop("cell"),
        "number",
        "inner",
    )
    partitioned = (
        members.withColumn("visits", lit(False))
        .unionByName(probes.withColumn("visits", lit(True)))
        .repartition("cell")
        .sortWithinPartitions("cell", "visits", "number")
    )
    matches = materialize_and_free_shuffle(
        map_batches(
            partitioned, partial(_search_cells, threshold), links.MATCHES_SCHEMA
        )
    )
    labelled = links.assign_components(shingle_sets.drop("tokens"), members, matches)
    return labelled.groupBy(col("id").alias("doc_id")).agg(
        F.max("size").alias("n_shingles"),
        F.min("component_id").alias("component_id"),
        F.max("n_links").alias("n_links"),
    )


def _assign_cells(shingle_sets: DataFrame, cell_sets: int) -> DataFrame:
    """Number the sets in MinHash order to colocate similar ones, then partition them into cells."""
    min_hash = array_min(transform("tokens", lambda token: xxhash64(token)))
    hashed = shingle_sets.withColumn("min_hash", min_hash)
    sort_cols = ["min_hash", "size", "key"]
    padded_size = greatest(size("tokens"), lit(_SET_TOKENS))
    numbered = add_running_aggregates(
        hashed, [], sort_cols, number=running_count(), end=running_sum(padded_size)
    )
    cell = floor((col("end") - 1) / (cell_sets * _SET_TOKENS))
    return numbered.withColumn("cell", cell).drop("min_hash", "end")


def _prefix_tokens(min_overlap: Fraction) -> Column:
    """Return the prefix that a match covering a ``min_overlap`` fraction of the set must hit."""
    min_shared = ceil(col("size") * min_overlap.numerator / min_overlap.denominator)
    return F.slice(
        "tokens", 1, greatest(size("tokens") - min_shared + 1, lit(0)).cast("int")
    )


def _find_candidate_cells(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set ``number`` with each other ``cell`` it must probe, using a cell-level join."""
    probes_by_token = (
        members.select(
            "cell", "number", "size", explode(_prefix_tokens(threshold)).alias("token")
        )
        .groupBy("token", col("cell").alias("home"))
        .agg(collect_list(struct("number", "size")).alias("probes"))
    )
    # The smaller set of a pair must share a larger fraction of its tokens, so its prefix is shorter.
    index_prefix = _prefix_tokens(2 * threshold / (1 + threshold))
    inverted_index = (
        members.select("cell", "size", explode(index_prefix).alias("token"))
        .groupBy("token", "cell")
        .agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
    )

    def passes_size_filter(probe: Column) -> Column:
        within_max_size = (
            probe["size"] * threshold.numerator
            <= col("largest") * threshold.denominator
        )
        return (probe["size"] >= col("smallest")) & within_max_size

    candidates = lookup(probes_by_token, inverted_index, "token", "inner").filter(
        col("home") != col("cell")
    )
    set_ids = array_distinct(
        flatten(collect_list(F.filter("probes", passes_size_filter)["number"]))
    )
    cell_pairs = candidates.groupBy("home", "cell").agg(set_ids.alias("numbers"))
    return cell_pairs.select("cell", explode("numbers").alias("number"))


def _iter_token_sets(batches: Batches) -> Iterator[tuple[tuple[int, bool], TokenSet]]:
    for batch in batches:
        for row, tokens in zip(
            batch.drop_columns("tokens").to_pylist(), batch["tokens"]
        ):
            owner = links.DuplicateGroup(row["key"], row["id"], row["copies"])
            token_set = TokenSet(
                owner, row["number"], row["size"], tokens.values.to_numpy()
            )
            yield (row["cell"], row["visits"]), token_set


def _search_cells(threshold: Fraction, batches: Batches) -> Batches:
    cells = groupby(_iter_token_sets(batches), lambda entry: entry[0][0])
    matches = chain.from_iterable(
        _search_cell(entries, threshold) for _, entries in cells
    )
    for rows in batched(matches, _MATCHES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows, links.MATCHES_ARROW_SCHEMA)


def _search_cell(
    entries: Iterator[tuple[tuple[int, bool], TokenSet]], threshold: Fraction
) -> Iterator[dict]:
    """Query a cell with its members, then external probes. Count each pair from its larger set."""
    groups = (map(itemgetter(1), group) for _, group in groupby(entries, itemgetter(0)))
    members = list(next(groups))
    index = SetIndex(members)
    tile_links = links.TileLinks([member.owner for member in members])
    set_ids = np.array([member.number for member in members])
    for probe, hits in index.search(
        chain(members, chain.from_iterable(groups)), threshold
    ):
        sizes = index.sizes[hits]
        is_smaller = np.where(
            sizes == probe.size, set_ids[hits] < probe.number, sizes < probe.size
        )
        yield from tile_links.link(probe.owner, hits[is_smaller])
    yield from tile_links.findings()
