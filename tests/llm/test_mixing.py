"""Tests for raking, checked against target marginals and plain iterative proportional fitting."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, split_words
from tests.parallel import side_by_side
from tillstream.llm.mixing import sample_mixture, profile_documents

PROFILES_SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"


def skewed_corpus():
    rng, rows = random.Random(13), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None], [6, 3, 1])[0]
        lang = rng.choices(["en", "fr"], [4 if source == "web" else 2, 1])[0]
        rows.append(
            (doc_id, source, lang, rng.choice([0, 0, 1, 2]), rng.randint(1, 200))
        )
    return rows


def sum_tokens_by(rows, dimension, weight_col):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row.n_tokens * row[weight_col]
    return totals


@side_by_side
def test_expected_and_sampled_tokens_match_target_marginals(spread_spark):
    corpus = create_df(
        spread_spark,
        skewed_corpus(),
        PROFILES_SCHEMA,
        "weight",
        "tokens",
        "probability",
        "_value_0",
    )
    targets = {
        "source": {"web": 5, "books": 3, None: 2},
        "lang": {"en": 6, "fr": 4},
        "topic": 0.0,
    }
    rows = sample_mixture(corpus, targets, token_share=0.2).collect()
    token_budget = 0.2 * sum(row.n_tokens for row in rows)
    for dimension, weights in (targets | {"topic": {0: 1, 1: 1, 2: 1}}).items():
        target_tokens = {
            value: token_budget * weight / sum(weights.values())
            for value, weight in weights.items()
        }
        assert sum_tokens_by(rows, dimension, "probability") == pytest.approx(
            target_tokens, rel=1e-3
        )
        assert sum_tokens_by(rows, dimension, "sampled") == pytest.approx(
            target_tokens, rel=0.08
        )


@side_by_side
def test_probabilities_match_reference_raking(spark):
    tokens = np.array([[800.0, 100, 100], [200, 300, 100]])
    fitted = tokens.copy()
    for _ in range(100):
        fitted *= np.array([[80], [80]]) / fitted.sum(1, keepdims=True)
        fitted *= np.array([80, 40, 40]) / fitted.sum(0)
    rows = [
        (3 * row + topic, "ab"[row], "", topic, int(n))
        for (row, topic), n in np.ndenumerate(tokens)
    ]
    targets = {"source": 0.0, "topic": {0: 2, 1: 1, 2: 1}}
    result = sorted(
        sample_mixture(
            create_df(spark, rows, PROFILES_SCHEMA), targets, 0.1, tolerance=1e-6
        ).collect()
    )
    assert [row.probability for row in result] == pytest.approx(
        (fitted / tokens).ravel(), rel=1e-4
    )


@side_by_side
def test_fully_samples_small_source_and_excludes_unlisted_or_empty_sources(spark):
    sizes = [
        (1, "big", 450),
        (1, "big", 450),
        (None, "big", None),
        (2, "small", 10),
        (3, "other", 90),
    ]
    rows = [
        (doc_id, source, None, None, n)
        for doc_id, source, n in [*sizes, (4, "empty", -5)]
    ]
    targets = {"source": {"big": 1, "small": 1, "empty": 1}}
    result = sample_mixture(
        create_df(spark, rows, PROFILES_SCHEMA), targets, token_share=0.9
    ).collect()
    assert len(result) == len(rows)
    probabilities = {row.source: row.probability for row in result}
    assert probabilities == pytest.approx(
        {"big": 0.5, "small": 1, "other": 0, "empty": 0}
    )
    assert len({row.sampled for row in result if row.doc_id == 1}) == 1


@side_by_side
def test_empty_input_returns_no_rows(spark):
    assert (
        sample_mixture(
            create_df(spark, [], PROFILES_SCHEMA),
            {"source": 0.5, "lang": {"en": 1}},
            0.5,
        ).collect()
        == []
    )


@side_by_side
def test_profiles_count_all_words_and_assign_same_topic_to_same_vocabulary(spark):
    texts = [*EDGE_CASE_TEXTS, "red green blue " * 200_000, "blue red\ngreen"]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    corpus = create_df(
        spark, rows, "doc_id long, text string, source string, lang string", "topic"
    )
    result = sorted(profile_documents(corpus).collect())
    assert [row.n_tokens for row in result] == [
        len(split_words(text)) for text in texts
    ]
    assert [row.topic is None for row in result] == [
        not split_words(text) for text in texts
    ]
    assert result[-1].topic == result[-2].topic
