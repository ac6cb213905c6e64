"""Read-only maps from 64-bit hashes to rows of counts, stored as sorted, memory-mapped arrays.

Each shard is one Arrow file. A hash's leading bits select its shard and bucket, so only the
remainder is stored. Count rows have low cardinality and are dictionary-encoded.
"""

import os
from dataclasses import dataclass
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from xxhash import xxh3_128_hexdigest

from tillstream.llm.arrays import hash_rows, lengths_to_offsets, find_runs
from tillstream.llm.files import create_file, resolve_filesystem
from tillstream.llm.shards import hash_range_width

_NUM_BUCKETS = 2**16
_MAX_MAPPED_SHARDS = 2**14


@dataclass(frozen=True)
class HashArrays:
    """The location and layout of a sharded hash map.

    With 32 ``stored_bits`` and a million hashes per shard, the false positive rate is about four
    in a billion. With 64 bits, lookups are exact. Shards are cached per process, so ``folder``
    must be fully written before the first lookup and must never be reused for another map.
    """

    folder: str
    shards: int
    columns: int
    stored_bits: int = 32

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id of each hash. Ids are non-decreasing in hash order."""
        return (hashes // self._bucket_width // _NUM_BUCKETS).astype(
            np.min_scalar_type(self.shards)
        )

    def write(self, shard: int, hashes: np.ndarray, columns: list[np.ndarray]) -> None:
        """Write a shard from ascending, distinct hashes. Idempotent across task retries."""
        buckets, remainders = self._split(hashes)
        codes, unique_row_hashes = pd.factorize(hash_rows(columns))
        row_indices = np.zeros(len(unique_row_hashes), np.int64)
        row_indices[codes] = np.arange(len(codes))
        arrays = {
            "starts": lengths_to_offsets(
                np.bincount(buckets, minlength=_NUM_BUCKETS)
            ).astype(np.uint32),
            "rests": remainders,
            "codes": codes.astype(np.min_scalar_type(len(unique_row_hashes))),
            "rows": np.column_stack(
                [column[row_indices] for column in columns]
            ).ravel(),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(arr)], arr)
                for name, arr in arrays.items()
            }
        )
        location = self._file(shard)
        tmp_suffix = f".{uuid4().hex}.draft"
        with create_file(location + tmp_suffix) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem, path = resolve_filesystem(location)
        filesystem.move(path + tmp_suffix, path)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return one row of counts per hash, with zeros for missing hashes."""
        shard_ids = self.shard_of(hashes)
        order = np.argsort(shard_ids, kind="stable")
        buckets, remainders = self._split(hashes[order])
        result = np.zeros((len(hashes), self.columns), np.int64)
        for start, length in zip(*find_runs(shard_ids[order])):
            if arrays := _mmap_shard(self._file(shard_ids[order[start]])):
                offsets, keys, codes, rows = arrays
                span = slice(start, start + length)
                found, positions = _search_buckets(
                    offsets, keys, buckets[span], remainders[span]
                )
                result[order[span][found]] = rows.reshape(-1, self.columns).take(
                    codes[positions], 0
                )
        return result

    @property
    def _bucket_width(self) -> np.uint64:
        return hash_range_width(self.shards * _NUM_BUCKETS)

    def _file(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:08d}.arrow"

    def _split(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split each hash into its bucket within the shard and the remainder's leading bits."""
        width = self._bucket_width
        buckets = hashes // width
        remainders = (hashes - buckets * width) >> max(
            int(width).bit_length() - self.stored_bits, 0
        )
        return buckets.view(np.int64) & (_NUM_BUCKETS - 1), remainders.astype(
            f"uint{self.stored_bits}"
        )


def _search_buckets(
    offsets: np.ndarray, keys: np.ndarray, buckets: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized binary search per bucket; return matched query indices and key positions."""
    positions = offsets.take(buckets).astype(np.int64)
    last = offsets.take(buckets + 1).astype(np.int64) - 1
    non_empty = positions <= last
    for bit in reversed(range(int((last - positions).max(initial=0)).bit_length())):
        candidates = np.minimum(positions + (1 << bit), last)
        positions += (candidates - positions) * (
            keys.take(candidates, mode="clip") <= queries
        )
    found = np.flatnonzero(non_empty & (keys.take(positions, mode="clip") == queries))
    return found, positions[found]


@lru_cache(_MAX_MAPPED_SHARDS)
def _mmap_shard(location: str) -> list[np.ndarray]:
    """Memory-map a shard's arrays. An empty shard has no file and returns an empty list.

    Local files are mapped in place. Remote files are first copied to the ``SparkFiles`` directory.
    """
    filesystem, path = resolve_filesystem(location)
    if not filesystem.get_file_info(path).is_file:
        return []
    if not isinstance(filesystem, fs.LocalFileSystem):
        remote_path = path
        path = SparkFiles.get(xxh3_128_hexdigest(location.encode()))
        if not os.path.exists(path):
            tmp_path = f"{path}.{uuid4().hex}"
            fs.copy_files(remote_path, tmp_path, source_filesystem=filesystem)
            os.replace(tmp_path, path)
    with pa.memory_map(path) as file:
        return [
            column.values.to_numpy()
            for column in pa.ipc.open_file(file).get_batch(0).columns
        ]
