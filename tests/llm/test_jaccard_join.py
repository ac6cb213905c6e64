"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    reference_components,
    split_words,
)
from tests.parallel import side_by_side
from tillstream.llm.jaccard_join import find_similar_documents
from tillstream.llm.set_index import SetIndex, TokenSet
from tillstream.llm.shingle_sets import build_shared_shingle_sets


def brute_force_jaccard(rows, shingle_size, threshold_pct):
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_words(text)
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    components = reference_components(shingle_sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (node, len(shingle_sets[node]), components[node], degrees[node])
        for node in shingle_sets
    )


def make_near_duplicate_corpus():
    """Build duplicates, a large near-duplicate cluster, an edit chain and texts sharing a prefix."""
    rng = random.Random(3)
    base_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *[base_text] * 30,
        base_text.upper().replace(" ", "\n"),
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 6)) for _ in range(150)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(0, 30))}" for _ in range(60)
    ]
    texts += [generate_text(rng, rng.randint(1, 80)) for _ in range(60)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@side_by_side
@pytest.mark.parametrize(
    ("width", "percent", "cell_sets"),
    [(3, 90, 4096), (3, 90, 7), (5, 80, 20), (1, 50, 50), (2, 100, 3)],
)
def test_degrees_and_components_match_brute_force(
    spread_spark, width, percent, cell_sets
):
    corpus = documents(
        spread_spark, make_near_duplicate_corpus(), "id", "key", "size", "component_id"
    )
    result = find_similar_documents(
        corpus, width, percent / 100, cell_sets, shard_bytes=30_000
    )
    assert sorted(result.collect()) == brute_force_jaccard(
        make_near_duplicate_corpus(), width, percent
    )


@side_by_side
def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{number}" for number in range(600_000)]
    rows = [(1, words[:12]), (2, words[:11]), (3, words[50:61]), (4, words[50:60])]
    rows += [(5, words), (6, words[:540_001]), (7, words[60_000:])]
    result = find_similar_documents(
        documents(spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in rows]),
        3,
        0.9,
    )
    assert [row.component_id for row in sorted(result.collect())] == [
        1,
        1,
        3,
        4,
        5,
        5,
        7,
    ]


@side_by_side
def test_merges_duplicate_ids_and_drops_null_ids(spark):
    rows = [
        (1, "a b"),
        (2, "a b"),
        (2, "c d e f g h"),
        (3, "c d e f g h"),
        (None, "a b"),
    ]
    result = find_similar_documents(documents(spark, [*rows, (4, "z"), (4, "z")]))
    assert sorted(result.collect()) == [
        (1, 1, 1, 1),
        (2, 2, 1, 1),
        (3, 2, 1, 1),
        (4, 1, 4, 1),
    ]


@side_by_side
@pytest.mark.parametrize(("words", "keys"), [(20, 1), (19, 50)])
def test_texts_differing_by_serial_number_merge_only_if_threshold_is_met(
    spark, words, keys
):
    shared_prefix = " ".join(f"w{number}" for number in range(words))
    rows = [(number, f"{shared_prefix} {number}") for number in range(50)]
    shingle_sets = build_shared_shingle_sets(
        documents(spark, rows), 3, Fraction(9, 10), shard_bytes=30_000
    )
    assert shingle_sets.select("key").distinct().count() == keys
    rows.append((50, shared_prefix))
    result = find_similar_documents(documents(spark, rows), 3, 0.9)
    assert sorted(result.collect()) == brute_force_jaccard(rows, 3, 90)


@side_by_side
def test_empty_input_returns_no_rows(spark):
    assert find_similar_documents(documents(spark, [])).collect() == []


def make_token_set(tokens):
    return TokenSet(None, 0, len(tokens), np.array(sorted(tokens)))


def test_index_applies_positional_and_length_filters():
    early_match = [50, *range(100, 109)]
    late_match = [1, 2, 3, 50, *range(100, 106)]
    index = SetIndex(
        [
            make_token_set(tokens)
            for tokens in (late_match, early_match, [50, *range(100, 140)], late_match)
        ]
    )
    assert index.candidates(make_token_set([50, *range(200, 209)]), 0.8).tolist() == [1]


def test_similar_sets_reuse_one_index_probe():
    class ProbeCountingIndex(SetIndex):
        probes = 0

        def candidates(self, probe, threshold):
            self.probes += 1
            return super().candidates(probe, threshold)

    token_sets = [make_token_set(range(start, start + 100)) for start in range(12)]
    index = ProbeCountingIndex(token_sets)
    matches = [
        members.tolist() for _, members in index.search(token_sets, Fraction(9, 10))
    ]
    assert matches == [
        [i for i in range(12) if abs(i - start) <= 5] for start in range(12)
    ]
    assert index.probes == 1
