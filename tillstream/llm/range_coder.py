"""Adaptive context-mixing range coder for compressing blocks of token ids.

The model mixes three predictions: the frequencies of all ids seen so far (order 0), the likely
successor of the previous id (order 1), and the likely successor of the previous two (order 2).
Mixing weights are learned online, separately for each combination of prediction confidence levels.

Each block is split into lanes that advance in lockstep, so one vectorised operation codes one id
per lane. The lanes share a single model, which is reset for each block. All arithmetic is integer.
"""

import struct
import zlib

import numpy as np

from tillstream.llm.arrays import lengths_to_offsets, span_indices

BLOCK_IDS = 2**20

# Id count, compressed alphabet size in bytes, and CRC-32 of the ids as little-endian 32-bit values.
_HEADER = struct.Struct("<III")
_LANE_IDS = 256
# A lane's range has up to 62 bits. Below 30 bits, it is renormalised by emitting a 32-bit word.
_LOW_BITS, _WORD_BITS = 30, 32
_FULL_RANGE = 1 << (_LOW_BITS + _WORD_BITS)
_WORD_MASK = (1 << _WORD_BITS) - 1

_WEIGHT_BITS = 8
_PAIR_SLOTS = 2**18
_PAIR_HASH_MULTIPLIER = 40503
_TRAINING_LANES = 256
_REFRESH_STEPS = 32
# Predictions are packed as 4 * id + confidence. Confidence deltas: four for a miss, four for a hit.
_CONFIDENCE_CHANGE = np.array([0, -1, -1, -1, 1, 1, 1, 0])


class _ContextMixer:
    """Model kept in sync by encoder and decoder: call ``predict``, ``interval``, then ``learn``."""

    def __init__(self, num_symbols: int, num_lanes: int) -> None:
        self._scale = 1 << max(16, (num_symbols - 1).bit_length() + 2)
        self.total_bits = self._scale.bit_length() - 1 + _WEIGHT_BITS
        self._seen = np.ones(num_symbols, np.int64)
        self._credit = np.full((3, 16), 1 << _WEIGHT_BITS)
        self._tables = np.zeros(num_symbols, np.int64), np.zeros(_PAIR_SLOTS, np.int64)
        self._contexts = np.zeros(num_lanes, np.int64), np.zeros(num_lanes, np.int64)
        self._steps = 0
        self._refresh()

    def _refresh(self) -> None:
        """Recompute non-zero frequencies and mixing weights from the accumulated statistics."""
        self._sizes = (
            1 + self._seen * (self._scale - len(self._seen)) // self._seen.sum()
        )
        self._starts = lengths_to_offsets(self._sizes)
        self._weight_table = 1 + self._credit * (
            (1 << _WEIGHT_BITS) - 3
        ) // self._credit.sum(0)
        # Orders 1 and 2 each assign their entire weight to a single predicted symbol.
        self._weight_table[1:] *= self._scale
        self._symbol_at = None

    def predict(self) -> None:
        """Look up each lane's two predictions and the weights for their confidence levels."""
        self._entries = [
            table.take(context) for table, context in zip(self._tables, self._contexts)
        ]
        self._guesses = [entry >> 2 for entry in self._entries]
        self._confidence = [entry & 3 for entry in self._entries]
        self._state = (self._confidence[0] << 2) | self._confidence[1]
        self._base, *self._bonus = (
            weights.take(self._state) for weights in self._weight_table
        )

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each lane's symbol interval in the mixed distribution."""
        self._hits = [prediction == symbols for prediction in self._guesses]
        self._shares = [self._base * self._sizes.take(symbols)]
        start = self._base * self._starts.take(symbols)
        for prediction, weight, hit in zip(self._guesses, self._bonus, self._hits):
            start += weight * (prediction < symbols)
            self._shares.append(weight * hit)
        return start, self._shares[0] + self._shares[1] + self._shares[2]

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each lane's target cumulative frequency."""
        if self._symbol_at is None:
            self._symbol_at = np.repeat(np.arange(len(self._sizes)), self._sizes)
        (pred1, pred2), (weight1, weight2) = self._guesses, self._bonus
        offset1 = (
            targets - self._base * self._starts.take(pred1) - weight2 * (pred2 < pred1)
        )
        offset2 = (
            targets - self._base * self._starts.take(pred2) - weight1 * (pred1 <= pred2)
        )
        order0_targets = targets - np.minimum(np.maximum(offset1, 0), weight1)
        order0_targets -= np.minimum(np.maximum(offset2, 0), weight2)
        return self._symbol_at.take(order0_targets // self._base, mode="clip")

    def learn(self, symbols: np.ndarray) -> None:
        """Accumulate each order's share of the symbol probabilities and update its predictions."""
        shares = np.stack([share[:_TRAINING_LANES] for share in self._shares])
        for credit, increment in zip(
            self._credit, (shares << _WEIGHT_BITS) // shares.sum(0)
        ):
            np.add.at(credit, self._state[:_TRAINING_LANES], increment)
        self._seen += np.bincount(symbols, minlength=len(self._seen)) << 2
        new_entry = symbols << 2
        for order, (table, entry) in enumerate(zip(self._tables, self._entries)):
            outcome = self._confidence[order] + 4 * self._hits[order]
            entry += _CONFIDENCE_CHANGE.take(outcome) + (new_entry - entry) * (
                outcome == 0
            )
            table[self._contexts[order]] = entry
        self._contexts = symbols, (
            self._contexts[0] * _PAIR_HASH_MULTIPLIER + symbols
        ) & (_PAIR_SLOTS - 1)
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % _REFRESH_STEPS == 0:
            self._refresh()
            self._credit -= self._credit >> 1


def _block_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes in a block and the number of steps per lane."""
    num_lanes = -(-num_ids // _LANE_IDS)
    return num_lanes, -(-num_ids // num_lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress 1 to ``BLOCK_IDS`` ids. Layout: header, alphabet, per-lane word counts, words."""
    if not 0 < len(ids) <= BLOCK_IDS:
        raise ValueError(f"a block cannot hold {len(ids)} ids")
    used_mask = np.bincount(ids) > 0
    num_lanes, num_steps = _block_shape(len(ids))
    symbols = np.zeros(num_lanes * num_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(used_mask, dtype=np.int32) - 1).take(ids)

    mixer = _ContextMixer(int(used_mask.sum()), num_lanes)
    low = np.zeros(num_lanes, np.int64)
    width = np.full(num_lanes, _FULL_RANGE)
    words = np.zeros(num_lanes * (num_steps + 1), np.int64)
    lane_starts = np.arange(num_lanes) * (num_steps + 1)
    cursors = lane_starts.copy()
    for column in np.ascontiguousarray(symbols.reshape(num_lanes, num_steps).T):
        step_symbols = column.astype(np.int64)
        mixer.predict()
        start, size = mixer.interval(step_symbols)
        mixer.learn(step_symbols)
        width >>= mixer.total_bits
        low += width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < 1 << _LOW_BITS)
        renorm_low = low[renorm_lanes]
        words[cursors[renorm_lanes]] = renorm_low >> _LOW_BITS
        cursors[renorm_lanes] += 1
        low[renorm_lanes] = (renorm_low & ((1 << _LOW_BITS) - 1)) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
    words[cursors] = -(-low >> _LOW_BITS)

    lengths = cursors + 1 - lane_starts
    words = words[span_indices(lane_starts, lengths)]
    # Propagate carries to the preceding word. The first word of a lane never overflows.
    while (overflowed := np.flatnonzero(words > _WORD_MASK)).size:
        words[overflowed] -= 1 << _WORD_BITS
        words[overflowed - 1] += 1
    alphabet = zlib.compress(np.packbits(used_mask).tobytes())
    header = _HEADER.pack(len(ids), len(alphabet), zlib.crc32(ids.astype("<u4")))
    return (
        header
        + alphabet
        + lengths.astype("<u2").tobytes()
        + words.astype("<u4").tobytes()
    )


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids. Raises ``ValueError`` on a checksum mismatch."""
    num_ids, alphabet_bytes, checksum = _HEADER.unpack_from(block)
    num_lanes, num_steps = _block_shape(num_ids)
    body_start = _HEADER.size + alphabet_bytes
    used_mask = np.unpackbits(
        np.frombuffer(zlib.decompress(block[_HEADER.size : body_start]), np.uint8)
    )
    alphabet = np.flatnonzero(used_mask).astype("<u4")
    lengths = np.frombuffer(block, "<u2", num_lanes, body_start).astype(np.int64)

    # Pad each lane with a trailing zero word and shift it so its first two words fill the range.
    cursors = lengths_to_offsets(lengths + 1)[:-1]
    words = np.zeros(lengths.sum() + num_lanes, np.int64)
    words[span_indices(cursors, lengths)] = np.frombuffer(
        block, "<u4", offset=body_start + 2 * num_lanes
    )
    words = (words >> (_WORD_BITS - _LOW_BITS)) | (
        (np.roll(words, 1) << _LOW_BITS) & _WORD_MASK
    )

    mixer = _ContextMixer(len(alphabet), num_lanes)
    code = (words[cursors] << _WORD_BITS) | words[cursors + 1]
    width = np.full(num_lanes, _FULL_RANGE)
    cursors += 2
    ids = np.empty((num_steps, num_lanes), "<u4")
    for column in ids:
        mixer.predict()
        width >>= mixer.total_bits
        step_symbols = mixer.find(code // width)
        start, size = mixer.interval(step_symbols)
        mixer.learn(step_symbols)
        code -= width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < 1 << _LOW_BITS)
        code[renorm_lanes] = (code[renorm_lanes] << _WORD_BITS) | words.take(
            cursors[renorm_lanes], mode="clip"
        )
        cursors[renorm_lanes] += 1
        width[renorm_lanes] <<= _WORD_BITS
        column[:] = alphabet.take(step_symbols)
    ids = ids.T.ravel()[:num_ids]
    if zlib.crc32(ids) != checksum:
        raise ValueError("a block of token ids does not match its checksum")
    return ids
