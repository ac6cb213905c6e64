"""Hashing and grouping of the NumPy arrays that a task works on."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_STEPS = (
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
)

_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of unsigned 64-bit values in which every bit depends on all the others."""
    for shift, factor in _SPLITMIX_STEPS:
        values = values ^ (values >> shift)
        values *= factor
    values ^= values >> 31
    return values


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``. Short spans are hashed together, 8 bytes a step."""
    eights = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(eights[starts] & _BYTE_MASKS.take(lengths, mode="clip"))
    hashes += lengths.astype(np.uint64) * _GOLDEN_GAMMA
    longer = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        left = lengths[longer] - offset
        more = eights[starts[longer] + offset] & _BYTE_MASKS.take(left, mode="clip")
        hashes[longer] = mix64(hashes[longer] ^ more)
        longer = longer[left > 8]
    for span in longer:
        hashes[span] = xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row of 64-bit ``columns``; their order matters."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += _GOLDEN_GAMMA
        hashes = mix64(hashes ^ column.view(np.uint64))
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each place that has ``width`` hashes from it on, one hash of that sequence."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count].copy()
    for step in range(1, width):
        windows *= _GOLDEN_GAMMA
        windows += hashes[step : step + count]
    return mix64(windows)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive pieces starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places in all the spans, one span after another."""
    offsets = lengths_to_offsets(lengths)
    places = np.repeat(starts - offsets[:-1], lengths)
    places += np.arange(offsets[-1])
    return places


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of several consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal neighbours."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each of several consecutive pieces of ``values``; 0 for an empty one."""
    kind = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(lengths), *values.shape[1:]), kind)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][filled], dtype=kind
    )
    return sums


def sum_by_key(
    keys: np.ndarray, columns: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each distinct key in ascending order: one of its places, and each column's sum."""
    order = np.argsort(keys)
    starts, _ = find_runs(keys[order])
    bounds = np.append(starts, len(keys))
    return order[starts], [
        np.diff(lengths_to_offsets(column[order])[bounds]) for column in columns
    ]
