"""Vectorised word splitting on ASCII whitespace, with ASCII-only lowercasing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import hash_spans
from tillstream.llm.tasks import to_bytes_and_offsets


@dataclass(frozen=True)
class Words:
    """The hash and byte length of every word in order, and the word count of each text."""

    hashes: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray


def is_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


def split_words(texts: pa.Array) -> Words:
    """Split texts into words. ``texts`` must not contain nulls."""
    data, offsets = to_bytes_and_offsets(texts)
    in_word = ~is_space(np.frombuffer(data, np.uint8))
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    word_counts = np.diff(np.searchsorted(starts, offsets))
    return Words(hash_spans(data.lower(), starts, lengths), lengths, word_counts)
