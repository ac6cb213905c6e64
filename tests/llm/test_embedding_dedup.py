"""Tests for embedding deduplication, checked against brute-force cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import create_df, reference_components
from tests.parallel import side_by_side
from tillstream.llm import binary_codes
from tillstream.llm.embedding_dedup import SearchConfig, find_near_duplicates

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalise_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@side_by_side
@pytest.mark.parametrize(
    ("dimensions", "chunk_rows"), [(64, 4096), (64, 120), (100, 400), (3, 400)]
)
def test_degrees_and_components_match_brute_force(spread_spark, dimensions, chunk_rows):
    rng = np.random.default_rng(4)
    # A third of the rows cluster around one centroid, and many pairs are close to the threshold.
    centroids = rng.standard_normal((60, dimensions))[
        np.maximum(rng.integers(-30, 60, 500), 0)
    ]
    vectors = centroids + rng.choice(
        [0, 0.1, 0.14, 0.2], (500, 1)
    ) * rng.standard_normal(centroids.shape)
    labels = rng.choice(3, 500, p=[0.8, 0.1, 0.1])
    rows = zip(range(500), vectors.tolist(), labels.tolist())
    embeddings = create_df(
        spread_spark, rows, EMBEDDINGS_SCHEMA, "id", "key", "code", "kept"
    )

    adjacency = (normalise_vectors(vectors) @ normalise_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    edges = np.argwhere(np.triu(adjacency, 1))
    components = reference_components(range(500), edges)
    degrees = Counter(edges.ravel())
    result = find_near_duplicates(embeddings, SearchConfig(chunk_rows=chunk_rows))
    assert sorted(result.collect()) == [
        (vec_id, degrees[vec_id], component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]


@side_by_side
def test_invalid_vectors_and_null_labels_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    rows = (
        [(vector, 1) for vector in 2 * invalid_vectors]
        + 2 * [([1.0, 2.0], None)]
        + [([1.0, 2.0, 0.0], 1)]
    )
    valid_vector_rows = [
        (100, [1e300, 2e300], 1),
        (101, [1e-300, 2e-300], 1),
        (None, [1.0, 2.0], 1),
    ]
    embeddings = create_df(
        spark,
        [*((vec_id, *row) for vec_id, row in enumerate(rows)), *valid_vector_rows],
        EMBEDDINGS_SCHEMA,
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(len(rows))]
    assert sorted(find_near_duplicates(embeddings).collect()) == [
        *singletons,
        (100, 1, 100, True),
        (101, 1, 100, False),
    ]


@side_by_side
def test_returns_one_row_per_id(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [2.0, 0.0], 0),
        (2, [0.0, 1.0], 0),
        (3, [0.0, 1.0], 0),
    ]
    result = find_near_duplicates(create_df(spark, rows, EMBEDDINGS_SCHEMA))
    assert sorted(result.collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 1, False),
    ]


@side_by_side
def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_df(spark, [], EMBEDDINGS_SCHEMA)).collect() == []


def test_estimates_are_unbiased_and_rarely_below_lower_bound():
    pair = np.zeros((2, 64))
    pair[:, :2] = [[1, 0], [0.6, 0.8]]
    estimates, bounds = [], []
    for seed in range(1000):
        rotated = binary_codes.rotate(pair, seed)
        codes, factors = binary_codes.encode(rotated[:1])
        estimates.extend(rotated[1] @ binary_codes.cosine_estimators(codes, factors))
        bounds.extend(binary_codes.pruning_thresholds(factors, 64, 0.6, deviations=2))
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.01)
    assert 0.005 < np.mean(np.less(estimates, bounds)) < 0.045


def test_probe_quantisation_is_unbiased_and_within_half_a_step():
    probe = binary_codes.rotate(normalise_vectors(np.arange(64.0)[None]), 0)
    errors = []
    for seed in range(1000):
        packed, steps = binary_codes.quantise_probes(probe, seed)
        errors.append(
            (binary_codes.dequantise_probes(packed, steps, seed) - probe) / steps
        )
    assert np.abs(errors).max() <= 0.501
    assert np.abs(np.mean(errors, axis=0)).max() < 0.04


def test_binary_codes_prune_nearly_all_unrelated_pairs():
    rotated = binary_codes.rotate(
        normalise_vectors(np.random.default_rng(5).standard_normal((1000, 64))), 0
    )
    codes, factors = binary_codes.encode(rotated[:500])
    thresholds = binary_codes.pruning_thresholds(
        factors, 64, 0.98, SearchConfig().deviations
    )
    packed, steps = binary_codes.quantise_probes(rotated[500:], 0)
    probes = binary_codes.dequantise_probes(packed, steps, 0)
    error_bounds = binary_codes.quantisation_error_bounds(
        steps, factors, SearchConfig().deviations
    )
    estimates = probes @ binary_codes.cosine_estimators(codes, factors)
    assert (estimates + error_bounds[:, None] >= thresholds).mean() < 1e-4
