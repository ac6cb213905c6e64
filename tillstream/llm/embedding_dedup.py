"""Near-duplicate embedding detection with binary code pruning and exact cosine verification.

Exact duplicates are merged first. Groups too large for one task are bucketed by random-hyperplane
locality-sensitive hashing (LSH), with enough independent tables that a pair at the threshold
collides with probability at least ``1 - miss_rate``. Each pair is counted only in the first table
where it collides. Buckets that are still skewed by near duplicates are split into chunks, and each
pair of chunks (a tile) is compared separately.

Only the codes are replicated to all of a row's tiles. Its full vector is shuffled only to tiles
where it still has a candidate pair after pruning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    log2,
    lpad,
    pmod,
    posexplode,
    sequence,
    size,
    unhex,
    when,
    xxhash64,
)

from tillstream.llm import binary_codes, links
from tillstream.llm.tasks import (
    Batches,
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    map_batches,
    map_groups,
)
from tillstream.operators.joins import lookup
from tillstream.sources.workspace import (
    materialize_and_free_shuffle,
    materialize_to_parquet,
)

_GROUP_KEY = ["label", "dimensions"]
_BUCKET_KEY = [*_GROUP_KEY, "table", "bucket"]
_TILE_KEY = [*_BUCKET_KEY, "low", "high"]
_PROBE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and recall settings for near-duplicate search.

    ``deviations`` is the width of the codes' confidence bound, and ``miss_rate`` is the probability
    that a pair exactly at the threshold shares no bucket. ``chunk_rows`` bounds memory per task.
    """

    cosine: float = 0.98
    deviations: float = 6.0
    miss_rate: float = 1e-6
    chunk_rows: int = 4096
    seed: int = 0

    def tables(self, num_planes: int) -> int:
        """Return the number of LSH tables required with ``num_planes`` hyperplanes per table."""
        collision_prob = (1 - math.acos(self.cosine) / math.pi) ** num_planes
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )


def find_near_duplicates(
    embeddings: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each vector.

    Rows are linked if they have the same ``label`` and ``embedding`` length and their
    double-precision cosine similarity meets the threshold. The smallest id in each connected
    component is kept. Rows are never linked if the label is null or the vector is null, empty, all
    zeros or has a null or non-finite element. Rows with a null id are dropped and extra columns are
    ignored. Rows that share an id produce one result, with their components merged and their
    maximum link count.
    """
    if not 0 < search.cosine <= 1:
        raise ValueError(f"cannot link at a cosine of {search.cosine}")
    vectors = embeddings.select(
        col("vec_id").cast("long").alias("id"), col("label").cast("string"), "embedding"
    )
    vectors = vectors.filter(col("id").isNotNull()).withColumn("key", _dedup_key())
    deduplicated = links.merge_duplicates(vectors, "label", "embedding")
    deduplicated = materialize_and_free_shuffle(
        deduplicated.withColumn("dimensions", size("embedding"))
    )

    tiles = _assign_tiles(_codes(deduplicated, search), search)
    candidates = materialize_and_free_shuffle(
        map_groups(
            tiles,
            _TILE_KEY,
            partial(_filter_tile_candidates, search),
            tiles.schema.toDDL(),
        )
    )
    candidates = lookup(candidates, deduplicated.drop(*_GROUP_KEY), "key", "inner")
    matches = materialize_and_free_shuffle(
        map_groups(
            candidates,
            _TILE_KEY,
            partial(_verify_tile_candidates, search),
            links.MATCHES_SCHEMA,
        )
    )
    components = links.assign_components(
        materialize_to_parquet(vectors.select("id", "key")), deduplicated, matches
    )
    per_id = components.groupBy(col("id").alias("vec_id")).agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")
    )
    return per_id.withColumn("kept", col("vec_id") == col("component_id"))


def _dedup_key() -> Column:
    """Return a 128-bit hash of label and embedding, or null if the row cannot be linked."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    hash_halves = (xxhash64(lit(salt), "label", "embedding") for salt in range(2))
    return when(
        is_valid, unhex(concat(*(lpad(F.hex(half), 16, "0") for half in hash_halves)))
    )


def _add_skew_factor(
    df: DataFrame, group_cols: list[str], max_rows: float
) -> DataFrame:
    """Add the skew factor ``crowding``: group size divided by ``max_rows``, with a minimum of 1."""
    skew_factors = df.groupBy(*group_cols).agg(
        (count("*") / max_rows).alias("crowding")
    )
    return lookup(
        df, materialize_to_parquet(skew_factors.filter("crowding > 1")), group_cols
    ).fillna({"crowding": 1.0})


def _codes(vectors: DataFrame, search: SearchConfig) -> DataFrame:
    """Materialize each vector's binary code, correction factor, quantised probe and LSH buckets."""
    encoder_input = _add_skew_factor(vectors, _GROUP_KEY, search.chunk_rows / 4)
    encoder_input = encoder_input.select(
        "key", *_GROUP_KEY, "embedding", ceil(log2("crowding")).alias("planes")
    )
    schema = (
        "key binary, label string, dimensions int, code binary, factor float, probe binary, "
        "step float, buckets array<long>"
    )
    return materialize_and_free_shuffle(
        map_batches(encoder_input, partial(_encode, search), schema)
    )


def _to_matrix(column: pa.Array) -> np.ndarray:
    """Convert equal-length lists or binary values to a matrix with one row per value."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    return np.frombuffer(to_bytes_and_offsets(column)[0], np.uint8).reshape(
        len(column), -1
    )


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(
        matrix.tobytes(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _scaled_vectors_and_norms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors, each scaled by a power of two to avoid overflow, and their norms."""
    vectors = _to_matrix(batch["embedding"]).astype(np.float64)
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
    return vectors, np.linalg.norm(vectors, axis=1)


def _encode(search: SearchConfig, batches: Batches) -> Batches:
    for batch in batches:
        shapes = np.column_stack([batch["dimensions"], batch["planes"]])
        for dimensions, num_planes in np.unique(shapes, axis=0):
            sub_batch = batch.filter((shapes == (dimensions, num_planes)).all(1))
            vectors, norms = _scaled_vectors_and_norms(sub_batch)
            rotated = binary_codes.rotate(vectors / norms[:, None], search.seed)
            codes, factors = binary_codes.encode(rotated)
            probes, step_sizes = binary_codes.quantise_probes(rotated, search.seed)

            shape = (search.tables(num_planes), dimensions, num_planes)
            normals = np.random.default_rng([search.seed, 1]).standard_normal(shape)
            bit_weights = 1 << np.arange(num_planes)
            buckets = np.column_stack(
                [
                    (vectors @ table_normals > 0) @ bit_weights
                    for table_normals in normals
                ]
            )
            yield pa.record_batch(
                {
                    **{name: sub_batch[name] for name in ("key", *_GROUP_KEY)},
                    "code": _to_binary_array(codes),
                    "factor": factors,
                    "probe": _to_binary_array(probes),
                    "step": step_sizes,
                    "buckets": to_list_array(
                        buckets.ravel(), np.full(len(sub_batch), len(normals))
                    ),
                }
            )


def _assign_tiles(codes: DataFrame, search: SearchConfig) -> DataFrame:
    """Assign tiles by replicating each row once per chunk of its bucket in every LSH table."""
    bucketed = codes.select("*", posexplode("buckets").alias("table", "bucket"))
    bucketed = bucketed.withColumn("earlier", F.slice("buckets", 1, col("table"))).drop(
        "buckets"
    )
    num_chunks = ceil("crowding")
    chunked = _add_skew_factor(bucketed, _BUCKET_KEY, search.chunk_rows).select(
        *bucketed.columns,
        pmod(xxhash64("key"), num_chunks).alias("chunk"),
        explode(sequence(lit(0), num_chunks - 1)).alias("other"),
    )
    tile_cols = {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
    return chunked.withColumns(tile_cols).drop("other")


def _split_members_and_probes(
    tile: pa.Table,
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return the tile sorted by key, with its member (low chunk) and probe (high chunk) indices."""
    (batch,) = tile.sort_by("key").combine_chunks().to_batches()
    return batch, *(
        np.flatnonzero(pc.equal(batch["chunk"], batch[name]))
        for name in ("low", "high")
    )


def _find_candidate_pairs(
    batch: pa.RecordBatch, members: np.ndarray, probes: np.ndarray, search: SearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield probe indices, member indices and a mask of candidate pairs that first collide here."""
    if not members.size:
        return
    factors = batch["factor"].to_numpy()[members]
    step_sizes = batch["step"].to_numpy()
    estimators = binary_codes.cosine_estimators(
        _to_matrix(batch["code"])[members], factors
    )
    dequantised = binary_codes.dequantise_probes(
        _to_matrix(batch["probe"]), step_sizes, search.seed
    )
    thresholds = binary_codes.pruning_thresholds(
        factors, len(estimators), search.cosine, search.deviations
    )
    error_bounds = binary_codes.quantisation_error_bounds(
        step_sizes, factors, search.deviations
    )
    previous_buckets = _to_matrix(batch["earlier"]).T
    is_self_join = np.array_equal(members, probes)

    for probe_indices in np.array_split(probes, len(probes) // _PROBE_BATCH_SIZE + 1):
        pair_mask = (
            dequantised[probe_indices] @ estimators + error_bounds[probe_indices, None]
            >= thresholds
        )
        if is_self_join:
            pair_mask &= members < probe_indices[:, None]
        probe_indices, member_indices, pair_mask = _drop_unpaired(
            probe_indices, members, pair_mask
        )
        for buckets in previous_buckets:
            pair_mask &= buckets[probe_indices, None] != buckets[member_indices]
            probe_indices, member_indices, pair_mask = _drop_unpaired(
                probe_indices, member_indices, pair_mask
            )
        yield probe_indices, member_indices, pair_mask


def _drop_unpaired(
    probes: np.ndarray, members: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_mask = pair_mask.any(1)
    column_mask = pair_mask.any(0)
    return probes[row_mask], members[column_mask], pair_mask[row_mask][:, column_mask]


def _filter_tile_candidates(search: SearchConfig, tile: pa.Table) -> pa.Table:
    """Return the rows that belong to at least one candidate pair after binary code pruning."""
    batch, members, probes = _split_members_and_probes(tile)
    is_candidate = np.zeros(len(batch), bool)
    for probe_indices, member_indices, _ in _find_candidate_pairs(
        batch, members, probes, search
    ):
        is_candidate[probe_indices] = is_candidate[member_indices] = True
    return pa.table(batch.filter(is_candidate))


def _verify_tile_candidates(search: SearchConfig, tile: pa.Table) -> pa.Table:
    """Verify candidate pairs using exact cosine similarity and return the matches."""
    batch, members, probes = _split_members_and_probes(tile)
    vectors, norms = _scaled_vectors_and_norms(batch)
    duplicate_groups = list(
        map(
            links.DuplicateGroup,
            *(batch[name].tolist() for name in links.DuplicateGroup._fields),
        )
    )
    tile_links = links.TileLinks([duplicate_groups[member] for member in members])
    matches = []
    for probe_indices, member_indices, pair_mask in _find_candidate_pairs(
        batch, members, probes, search
    ):
        cosines = (
            vectors[probe_indices]
            @ vectors[member_indices].T
            / np.outer(norms[probe_indices], norms[member_indices])
        )
        member_positions = np.searchsorted(members, member_indices)
        for probe, is_match in zip(
            probe_indices, pair_mask & (cosines >= search.cosine)
        ):
            matches += tile_links.link(
                duplicate_groups[probe], member_positions[is_match]
            )
    return pa.Table.from_pylist(
        [*matches, *tile_links.findings()], links.MATCHES_ARROW_SCHEMA
    )
