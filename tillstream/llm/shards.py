"""Compact encoding for shuffling one entry per corpus word at a few bytes per entry.

A Spark row costs tens of bytes and about a microsecond. To avoid that overhead, tasks partition
their sorted hashes into equal ranges (shards) and emit one compressed columnar block per shard.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tillstream.llm.arrays import find_runs

SHARD_BYTES = 6 * 2**20


def shard_count(texts: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards needed for each to cover about ``shard_bytes`` of ``text``."""
    total_bytes = (
        texts.agg(F.sum(octet_length("text").cast("long") + 1)).first()[0] or 0
    )
    return total_bytes // shard_bytes + 1


def hash_range_width(num_ranges: int) -> np.uint64:
    """Return the width that splits the 64-bit hash space evenly. Requires ``num_ranges >= 2``."""
    return np.uint64(2**64 // num_ranges + 1)


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length 64-bit columns as byte planes, dropping unused high bytes."""
    planes = []
    for column in columns:
        values = np.ascontiguousarray(column).view("<u8")
        width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
        planes.append(values.view(np.uint8).reshape(-1, 8)[:, :width].T)
    body = b"".join(plane.tobytes() for column in planes for plane in column)
    return bytes([len(planes), *map(len, planes)]) + zstandard.compress(body, 1)


def unpack(block: bytes) -> np.ndarray:
    """Decompress a block into an int64 matrix with one row per packed column."""
    widths = block[1 : 1 + block[0]]
    body = np.frombuffer(zstandard.decompress(block[1 + block[0] :]), np.uint8)
    length = len(body) // sum(widths)
    planes = iter(body.reshape(sum(widths), length))
    columns = np.zeros((len(widths), length, 8), np.uint8)
    for column, width in zip(columns, widths):
        for byte_index in range(width):
            column[:, byte_index] = next(planes)
    return columns.view("<i8")[:, :, 0]


def unpack_blocks(blocks: pa.ChunkedArray, num_columns: int) -> np.ndarray:
    """Unpack zero or more blocks and concatenate each column's values in block order."""
    empty = np.empty((num_columns, 0), np.int64)
    return np.concatenate([empty, *(unpack(block.as_py()) for block in blocks)], axis=1)


def pack_by_shard(
    shard_ids: np.ndarray, columns: Sequence[np.ndarray]
) -> Iterator[tuple[int, int, bytes]]:
    """Yield each shard's id, start offset and packed block. Entries must be sorted by shard."""
    for start, length in zip(*find_runs(shard_ids)):
        block = pack([column[start : start + length] for column in columns])
        yield int(shard_ids[start]), int(start), block
