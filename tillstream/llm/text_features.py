"""Sparse document-level features: hashed words, structural statistics and metadata."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import (
    hash_rows,
    hash_spans,
    hash_windows,
    segment_ids,
    segment_sums,
    find_runs,
)
from tillstream.llm.factorisation import SparseRows
from tillstream.llm.tasks import to_bytes_and_offsets
from tillstream.llm.words import Words, split_words

_WORD_BITS = 17
_NUM_METADATA_FEATURES = 2**12
_NUM_KNOTS = 9
# Byte classes whose frequencies are measured. All other bytes form one extra class, symbols.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t\r",
    b"\n",
    b".,;:'\"()-",
    b"!?",
    bytes(range(128, 256)),
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (index for index, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_NUM_WORD_STATISTICS = 8

_METADATA_OFFSET = 2**_WORD_BITS
_STATISTICS_OFFSET = _METADATA_OFFSET + _NUM_METADATA_FEATURES
NUM_FEATURES = _STATISTICS_OFFSET + _NUM_KNOTS * (
    _NUM_WORD_STATISTICS + len(_BYTE_CLASSES) + 1
)


def extract_text_features(texts: pa.Array, metadata: Sequence[pa.Array]) -> SparseRows:
    """Return one feature row per text. ``metadata`` has a non-null string column per attribute."""
    words = split_words(texts)
    text_indices = segment_ids(words.per_text)
    buckets = (words.hashes >> (64 - _WORD_BITS)).view(np.int64)
    packed_keys = np.sort(text_indices << _WORD_BITS | buckets)
    starts, counts = find_runs(packed_keys)
    row_indices = packed_keys[starts] >> _WORD_BITS
    # Taking the square root of the term frequencies gives each word vector unit L2 norm.
    term_frequencies = counts / words.per_text[row_indices]
    word_features = SparseRows(
        packed_keys[starts] & (2**_WORD_BITS - 1),
        np.sqrt(term_frequencies),
        np.bincount(row_indices, minlength=len(texts)),
    )
    same_word_pairs = segment_sums(counts * (counts - 1), word_features.lengths)
    statistics = np.column_stack(
        [
            *_compute_word_statistics(words, same_word_pairs),
            _compute_byte_class_features(texts),
        ]
    )
    metadata_features = (
        _hash_metadata_column(index, column) for index, column in enumerate(metadata)
    )
    return SparseRows.side_by_side(
        [word_features, _encode_linear_spline(statistics), *metadata_features]
    )


def _compute_word_statistics(
    words: Words, same_word_pairs: np.ndarray
) -> list[np.ndarray]:
    """Compute length and repetition statistics, each scaled from 0 to about 1."""
    n_words = np.maximum(words.per_text, 1)
    text_indices = segment_ids(words.per_text)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, words.per_text) / n_words

    def duplicate_ngram_fraction(width: int) -> np.ndarray:
        hashes = hash_windows(words.hashes, width)
        row_indices = text_indices[: len(hashes)]
        keys = row_indices << 40 | (hashes >> 24).view(np.int64)
        keys = np.sort(keys[row_indices == text_indices[width - 1 :]])
        return (
            np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(n_words))
            / n_words
        )

    repeats_previous = np.zeros(len(text_indices), bool)
    repeats_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    return [
        np.log2(1 + words.per_text) / 16,
        segment_sums(words.lengths, words.per_text) / n_words / 16,
        word_fraction(words.lengths == 1),
        word_fraction((words.lengths == 2) | (words.lengths == 3)) ** 0.5,
        word_fraction(repeats_previous) ** 0.5,
        (same_word_pairs / np.maximum(n_words * (n_words - 1), 1)) ** 0.5,
        duplicate_ngram_fraction(2),
        duplicate_ngram_fraction(5),
    ]


def _compute_byte_class_features(texts: pa.Array) -> np.ndarray:
    data, offsets = to_bytes_and_offsets(texts)
    classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    counts = [
        np.bincount(segment, minlength=len(_BYTE_CLASSES) + 1)
        for segment in np.split(classes, offsets[1:-1])
    ]
    return np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None])


def _encode_linear_spline(statistics: np.ndarray) -> SparseRows:
    """Interpolate each statistic between its two nearest knots to allow nonlinear effects."""
    n_rows, n_columns = statistics.shape
    positions = np.clip(statistics, 0, 1) * (_NUM_KNOTS - 1)
    lower_knots = np.minimum(positions.astype(np.int64), _NUM_KNOTS - 2)
    lower_indices = _STATISTICS_OFFSET + _NUM_KNOTS * np.arange(n_columns) + lower_knots
    feature_indices = np.hstack([lower_indices, lower_indices + 1])
    values = np.hstack([lower_knots + 1 - positions, positions - lower_knots])
    return SparseRows(
        feature_indices.ravel(), values.ravel(), np.full(n_rows, 2 * n_columns)
    )


def _hash_metadata_column(column_index: int, values: pa.Array) -> SparseRows:
    data, offsets = to_bytes_and_offsets(values)
    ones = np.ones(len(values), np.int64)
    hashes = hash_rows(
        [column_index * ones, hash_spans(data, offsets[:-1], np.diff(offsets))]
    )
    return SparseRows(_METADATA_OFFSET + hashes % _NUM_METADATA_FEATURES, ones, ones)
