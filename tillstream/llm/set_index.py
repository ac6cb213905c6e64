"""Exact Jaccard similarity search over a bounded list of sets, using set relations to skip work.

Both skipping techniques follow Wang et al., "Leveraging Set Relations in Exact Set Similarity
Join" (2017). Index-level skipping splits each token's posting list into blocks by set size, sorted
by token position, so a block scan stops at the first entry that fails the position filter. With
answer-level skipping, only the first of several similar sets (the leader) probes the index, and
the others (its followers) derive their results from the leader's.
"""

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tillstream.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    find_runs,
    span_indices,
)
from tillstream.llm.links import DuplicateGroup

# Tolerance that keeps the floating-point filters conservative. Final verification is exact.
_EPSILON = 1e-9
# Maximum follower-to-leader distance, as a fraction of the threshold, and followers per leader.
_MAX_LEADER_DISTANCE = 0.3
_MAX_FOLLOWERS = 256


class TokenSet(NamedTuple):
    """A set of ``size`` tokens. ``tokens`` holds only the shared ones, which sort last globally."""

    owner: DuplicateGroup
    number: int
    size: int
    tokens: np.ndarray


class _Follower(NamedTuple):
    probe: TokenSet
    gained: np.ndarray
    lost: np.ndarray
    distance: float


class SetIndex:
    """Inverted index over ``members``. A member's id is its position in that sequence."""

    def __init__(self, members: Sequence[TokenSet]) -> None:
        self.sizes = np.array([member.size for member in members])
        self._lengths = np.array([len(member.tokens) for member in members])
        self._offsets = lengths_to_offsets(self._lengths)
        all_tokens = np.concatenate([member.tokens for member in members])
        self._tokens, self._codes = np.unique(all_tokens, return_inverse=True)
        self._marks = np.zeros(len(self._tokens), bool)

        self._stride = int(self.sizes.max()) + 1
        member_ids = segment_ids(self._lengths)
        positions = span_indices(self.sizes - self._lengths, self._lengths)
        block_keys = self._codes * self._stride + self.sizes[member_ids]
        order = np.lexsort((positions, block_keys))
        self._holders = member_ids[order]
        self._list_starts = lengths_to_offsets(np.bincount(self._codes))
        self._block_starts, block_lengths = find_runs(block_keys[order])
        self._block_keys = block_keys[order[self._block_starts]]
        self._entry_keys = segment_ids(block_lengths) * self._stride + positions[order]

    def search(
        self, probes: Iterable[TokenSet], threshold: Fraction
    ) -> Iterator[tuple[TokenSet, np.ndarray]]:
        """Yield each probe with the member ids meeting ``threshold``. Keep similar probes adjacent."""
        for leader, followers in _group_similar_probes(
            probes, _MAX_LEADER_DISTANCE * threshold
        ):
            # Jaccard distance obeys the triangle inequality, so this covers all follower matches.
            relaxed_threshold = (
                threshold
                - max((follower.distance for follower in followers), default=0.0)
                - _EPSILON
            )
            member_ids = self.candidates(leader, relaxed_threshold)
            overlaps = self._overlaps(leader.tokens, member_ids)
            is_match = overlaps >= relaxed_threshold * (
                leader.size + self.sizes[member_ids] - overlaps
            )
            member_ids = member_ids[is_match]
            overlaps = overlaps[is_match]
            yield leader, self._reaching(leader, member_ids, overlaps, threshold)
            for probe, added, removed, _ in followers:
                probe_overlaps = (
                    overlaps
                    + (self._holding(added) - self._holding(removed))[member_ids]
                )
                yield probe, self._reaching(
                    probe, member_ids, probe_overlaps, threshold
                )

    def candidates(self, probe: TokenSet, threshold: float) -> np.ndarray:
        """Return the ids of members that pass the prefix, size and position filters for a probe."""
        min_size = int(np.ceil(threshold * probe.size))
        positions, codes = self._find(
            probe.tokens[: max(len(probe.tokens) - min_size + 1, 0)]
        )
        remaining = len(probe.tokens) - positions
        max_sizes = (remaining * (1 + threshold) / threshold - probe.size).astype(
            np.int64
        )
        first_blocks = np.searchsorted(
            self._block_keys, codes * self._stride + min_size
        )
        end_keys = codes * self._stride + np.minimum(max_sizes + 1, self._stride)
        blocks = span_indices(
            first_blocks,
            np.maximum(np.searchsorted(self._block_keys, end_keys) - first_blocks, 0),
        )

        sizes = self._block_keys[blocks] % self._stride
        min_overlaps = np.ceil(
            threshold / (1 + threshold) * (probe.size + sizes)
        ).astype(np.int64)
        starts = self._block_starts[blocks]
        ends = np.searchsorted(
            self._entry_keys, blocks * self._stride + sizes - min_overlaps + 1
        )
        entries = span_indices(starts, np.maximum(ends - starts, 0))
        return np.flatnonzero(np.bincount(self._holders[entries]))

    def _find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and dictionary codes of the ``tokens`` present in the index."""
        codes = np.searchsorted(self._tokens, tokens)
        positions = np.flatnonzero(self._tokens.take(codes, mode="clip") == tokens)
        return positions, codes[positions]

    def _overlaps(self, tokens: np.ndarray, member_ids: np.ndarray) -> np.ndarray:
        """Count the overlap of ``tokens`` with each of a few members by scanning their sets."""
        codes = self._find(tokens)[1]
        lengths = self._lengths[member_ids]
        self._marks[codes] = True
        is_shared = self._marks[
            self._codes[span_indices(self._offsets[member_ids], lengths)]
        ]
        self._marks[codes] = False
        return segment_sums(is_shared, lengths)

    def _holding(self, tokens: np.ndarray) -> np.ndarray:
        """Count every member's overlap with a few ``tokens`` by scanning their posting lists."""
        codes = self._find(tokens)[1]
        starts = self._list_starts[codes]
        entries = span_indices(starts, self._list_starts[codes + 1] - starts)
        return np.bincount(self._holders[entries], minlength=len(self.sizes))

    def _reaching(
        self,
        probe: TokenSet,
        member_ids: np.ndarray,
        overlaps: np.ndarray,
        threshold: Fraction,
    ) -> np.ndarray:
        union_sizes = probe.size + self.sizes[member_ids] - overlaps
        return member_ids[
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        ]


def _group_similar_probes(
    probes: Iterable[TokenSet], max_distance: float
) -> Iterator[tuple[TokenSet, list[_Follower]]]:
    """Yield each leader with the consecutive probes that follow it within ``max_distance``."""
    leader, followers = None, []
    for probe in probes:
        if leader is not None:
            added = _sorted_difference(probe.tokens, leader.tokens)
            overlap = len(probe.tokens) - len(added)
            distance = 1 - overlap / (probe.size + leader.size - overlap)
            if distance <= max_distance and len(followers) < _MAX_FOLLOWERS:
                removed = _sorted_difference(leader.tokens, probe.tokens)
                followers.append(_Follower(probe, added, removed, distance))
                continue
            yield leader, followers
        leader, followers = probe, []
    if leader is not None:
        yield leader, followers


def _sorted_difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left[right.take(np.searchsorted(right, left), mode="clip") != left]
