"""A second-order factorisation machine for binary classification (Rendle, 2010)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillstream.llm.arrays import lengths_to_offsets, segment_sums, span_indices

_BATCH_SIZE = 64
_LEARNING_RATE = 0.05
_MOMENTUM = 0.9
_DECAY = 1e-3
_INIT_SCALE = 0.05


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix: row-major ``features`` and ``values``, and entry counts per row."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        entry_indices = span_indices(
            lengths_to_offsets(self.lengths)[row_indices], self.lengths[row_indices]
        )
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            self.lengths[row_indices],
        )

    @staticmethod
    def side_by_side(blocks: Sequence["SparseRows"]) -> "SparseRows":
        """Concatenate each row's entries across ``blocks``, leaving feature indices unchanged."""
        lengths = sum(block.lengths for block in blocks)
        features = np.empty(lengths.sum(), np.int32)
        values = np.empty(lengths.sum(), np.float32)
        starts = lengths_to_offsets(lengths)[:-1]
        for block in blocks:
            indices = span_indices(starts, block.lengths)
            features[indices], values[indices] = block.features, block.values
            starts = starts + block.lengths
        return SparseRows(features, values, lengths)


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with a global bias, plus a linear weight and latent vector per feature. The
    interaction weight of two features is the dot product of their latent vectors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return each row's log odds. Pairwise interactions are computed as half the difference
        between the squared sum and the sum of squares, in time linear in the number of entries.
        """
        scaled_factors = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        squared_norms = np.einsum("ij,ij->i", scaled_factors, scaled_factors)
        unary_terms = self.weights[rows.features] * rows.values - squared_norms / 2
        factor_sums = segment_sums(scaled_factors, rows.lengths).astype(np.float64)
        return (
            self.bias
            + segment_sums(unary_terms.astype(np.float64), rows.lengths)
            + (factor_sums**2).sum(1) / 2
        )

    def chances(self, rows: SparseRows) -> np.ndarray:
        """Return each row's predicted probability of class 1."""
        return np.exp(-np.logaddexp(0, -self.margins(rows)))


def fit(
    rows: SparseRows,
    labels: np.ndarray,
    num_features: int,
    rank: int,
    num_steps: int,
    seed: int = 0,
) -> FactorisationMachine:
    """Minimise L2-regularised log loss using minibatch SGD with momentum and learning rate decay.

    The learning rate is not adapted per feature, so rare features change little and label noise is
    not memorised. Features absent from the training data keep zero weights and latent vectors.
    """
    rng = np.random.default_rng(seed)
    params = np.zeros((num_features, 1 + rank), np.float32)
    observed_features = np.flatnonzero(
        np.bincount(rows.features, minlength=num_features)
    )
    params[observed_features, 1:] = rng.normal(
        0, _INIT_SCALE, (len(observed_features), rank)
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))

    velocity = np.zeros_like(params)
    for step in range(num_steps if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        batch = rows.take(batch_indices)
        active_features, local_indices = np.unique(batch.features, return_inverse=True)
        batch = SparseRows(local_indices, batch.values, batch.lengths)
        active_params = params[active_features]
        model = FactorisationMachine(
            bias, active_params[:, 0], active_params[:, 1:].copy()
        )
        grad = gradient(model, batch, labels[batch_indices]) + _DECAY * active_params
        velocity[active_features] = _MOMENTUM * velocity[active_features] + grad / max(
            np.linalg.norm(grad), 1
        )
        params[active_features] -= (
            _LEARNING_RATE * (1 - step / num_steps) * velocity[active_features]
        )
    return FactorisationMachine(bias, params[:, 0].copy(), params[:, 1:].copy())


def gradient(
    model: FactorisationMachine, rows: SparseRows, labels: np.ndarray
) -> np.ndarray:
    """Return the mean log loss gradient per feature: linear weight first, then latent factors."""
    errors = (model.chances(rows) - labels) / len(labels)
    weight_grads = np.repeat(errors, rows.lengths) * rows.values
    scaled_factors = model.factors.take(rows.features, axis=0) * rows.values[:, None]
    leave_one_out_sums = (
        np.repeat(segment_sums(scaled_factors, rows.lengths), rows.lengths, axis=0)
        - scaled_factors
    )
    entry_grads = [
        weight_grads,
        *(weight_grads * factor_sum for factor_sum in leave_one_out_sums.T),
    ]
    return np.column_stack(
        [np.bincount(rows.features, grad, len(model.weights)) for grad in entry_grads]
    )
