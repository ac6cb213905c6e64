"""Binary quantisation of unit vectors with unbiased inner product estimates.

Implements RaBitQ (Gao and Long, 2024). Each vector is randomly rotated and stored as one sign bit
per dimension plus a correction factor: the inner product of the vector and its unit-length code.
The query vector (probe) is quantised to four bits per dimension with unbiased rounding.
"""

from functools import lru_cache

import numpy as np

_MAX_QUANTISATION_LEVEL = 15


@lru_cache(4)
def _rotation_matrix(dimensions: int, seed: int) -> np.ndarray:
    """Sample a uniformly random isometry into ``dimensions`` rounded up to a multiple of 64."""
    num_bits = -(-dimensions // 64) * 64
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_bits, dimensions))
    )
    return (q * np.sign(r.diagonal())).T


def rotate(unit_vectors: np.ndarray, seed: int) -> np.ndarray:
    """Apply the seeded random rotation to unit vectors."""
    return (unit_vectors @ _rotation_matrix(unit_vectors.shape[1], seed)).astype(
        np.float32
    )


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and correction factor of each rotated unit vector."""
    factors = np.abs(rotated).sum(1) / np.float32(np.sqrt(rotated.shape[1]))
    return np.packbits(rotated > 0, axis=1), factors


def _dither(num_bits: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, 2]).random(num_bits, np.float32)


def quantise_probes(rotated: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Quantise rotated vectors, returning 4-bit levels (two per byte) and per-vector step sizes."""
    step_sizes = 2 * np.abs(rotated).max(1) / _MAX_QUANTISATION_LEVEL
    levels = (
        rotated / step_sizes[:, None]
        + _MAX_QUANTISATION_LEVEL / 2
        + _dither(rotated.shape[1], seed)
    )
    levels = levels.clip(0, _MAX_QUANTISATION_LEVEL).astype(np.uint8)
    return levels[:, ::2] << 4 | levels[:, 1::2], step_sizes


def dequantise_probes(
    packed: np.ndarray, step_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Reconstruct quantised probes. Errors are independent and uniform over one step."""
    levels = np.dstack([packed >> 4, packed & _MAX_QUANTISATION_LEVEL]).reshape(
        len(packed), -1
    )
    return (
        levels - _dither(levels.shape[1], seed) - (_MAX_QUANTISATION_LEVEL - 1) / 2
    ) * step_sizes[:, None]


def quantisation_error_bounds(
    step_sizes: np.ndarray, factors: np.ndarray, deviations: float
) -> np.ndarray:
    """Bound each probe's rounding error in any estimate at ``deviations`` standard deviations."""
    return deviations * step_sizes / (12**0.5 * factors.min())


def cosine_estimators(codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Build a matrix mapping a rotated unit vector to unbiased cosine estimates, one column per code."""
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    return signs.T / (factors * np.float32(np.sqrt(signs.shape[1])))


def pruning_thresholds(
    factors: np.ndarray, num_bits: int, min_cosine: float, deviations: float
) -> np.ndarray:
    """Return, per code, the estimate below which a pair is assumed not to reach ``min_cosine``.

    At angle ``a`` with correction factor ``f``, the error is ``sin(a) * sqrt(1 - f * f) / f`` times
    one coordinate of a random unit vector in ``num_bits - 1`` dimensions. That coordinate is
    bounded at ``deviations`` standard deviations. The bound is guaranteed to hold when
    ``deviations >= sqrt(num_bits - 1)``.
    """
    coordinate_bound = min(deviations / (num_bits - 1) ** 0.5, 1)
    error_scale = np.sqrt(np.maximum(1 - factors**2, 0)) / factors * coordinate_bound
    rounding_tolerance = 1e-4
    return min_cosine - (1 - min_cosine**2) ** 0.5 * error_scale - rounding_tolerance
