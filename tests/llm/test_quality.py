"""Tests for the factorisation machine's maths and the classifier's accuracy on held-out data."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_df, generate_text
from tests.parallel import side_by_side
from tillstream.llm import factorisation, quality
from tillstream.llm.factorisation import FactorisationMachine, SparseRows

LABELS_SCHEMA = "doc_id long, quality int"
FEATURE_ROWS = SparseRows(
    np.array([0, 3, 5, 6, 2, 3]),
    np.array([1, 0.5, -2, 3, 1, 0.25]),
    np.array([4, 0, 2]),
)


def make_factorisation_machine(parameters):
    return FactorisationMachine(0.3, parameters[:, 0], parameters[:, 1:])


def test_sum_of_squares_identity_matches_pairwise_sum():
    model = make_factorisation_machine(np.random.default_rng(0).standard_normal((7, 5)))
    for row_index, margin in enumerate(model.margins(FEATURE_ROWS)):
        row = FEATURE_ROWS.take(np.array([row_index]))
        pairs = combinations(model.factors[row.features] * row.values[:, None], 2)
        expected = (
            0.3
            + model.weights[row.features] @ row.values
            + sum(a @ b for a, b in pairs)
        )
        assert margin == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    parameters = np.random.default_rng(1).normal(0, 0.3, (7, 3))
    labels = np.array([1, 0, 0])

    def loss(params):
        return -np.log(
            np.abs(
                1 - labels - make_factorisation_machine(params).chances(FEATURE_ROWS)
            )
        ).mean()

    deltas = 1e-6 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    numerical_grad = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-6 for delta in deltas
    ]
    analytic_grad = factorisation.gradient(
        make_factorisation_machine(parameters), FEATURE_ROWS, labels
    )
    assert analytic_grad.ravel() == pytest.approx(numerical_grad, abs=1e-6)


@side_by_side
def test_classifies_held_out_documents_despite_label_noise(spark):
    rng = random.Random(11)
    # Corrupt the text on purpose to create synthetic low-quality documents.
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(text.split()[:3] * 30),
    ]
    true_labels = [rng.random() < 0.7 for _ in range(900)]
    texts = [generate_text(rng, rng.randint(20, 120)) for _ in true_labels]
    texts = [
        text if is_good else rng.choice(corruptions)(text)
        for text, is_good in zip(texts, true_labels)
    ]
    noisy_labels = [
        (doc_id, int(true_labels[doc_id] != (rng.random() < 0.03)))
        for doc_id in range(600)
    ]
    corpus_df = documents(spark, enumerate(texts), "score", "target", "quality")
    model = quality.train(
        corpus_df, create_df(spark, noisy_labels, LABELS_SCHEMA, "text"), max_labels=500
    )
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in sorted(quality.score(corpus_df, model).collect())
    ]
    assert np.mean(is_correct[600:]) >= 0.98
    assert np.mean(is_correct[:600]) >= 0.98


@side_by_side
def test_learns_interaction_between_word_and_metadata_features(spark):
    rows = [
        (i, ["recipe", "patent"][i % 2], ["kitchen", None][i // 2 % 2])
        for i in range(200)
    ]
    corpus_df = create_df(spark, rows, "doc_id long, text string, site string")
    labels = [(i, int(i % 4 in (0, 3))) for i in range(200)]
    model = quality.train(
        corpus_df, create_df(spark, labels[:100], LABELS_SCHEMA), ["site"]
    )
    assert sorted(quality.score(corpus_df, model).drop("score").collect()) == labels


@side_by_side
def test_edge_case_scores_depend_only_on_text(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (3, "one"),
        (99, "word after word " * 300_000),
    ]
    labels = [
        (0, 0),
        (3, 1),
        (3, 1),
        (3, 0),
        (5, None),
        (6, 7),
        (None, 1),
        (99, 1),
        (1234, 0),
    ]
    model = quality.train(
        documents(spark, rows), create_df(spark, labels, LABELS_SCHEMA), steps=50
    )
    scores = quality.score(documents(spark, rows), model).collect()
    assert len(scores) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    assert len({row.score for row in scores if row.doc_id in (None, 3)}) == 1
    assert len({row.score for row in scores if row.doc_id in (0, 1)}) == 1


@side_by_side
def test_model_trained_without_labels_scores_one_half(spark):
    model = quality.train(documents(spark, []), create_df(spark, [], LABELS_SCHEMA))
    assert quality.score(documents(spark, [(1, "some text")]), model).collect() == [
        (1, 0.5, 0)
    ]
    assert quality.score(documents(spark, []), model).collect() == []
