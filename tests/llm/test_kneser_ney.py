"""Tests for the Kneser-Ney model, checked against an in-memory reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.parallel import side_by_side
from tillstream.llm import kneser_ney, shards
from tillstream.llm.hash_arrays import HashArrays

START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(
            word for text in texts for word in [*split_words(text), END]
        )
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {
            length: self.estimate(ngram_counts)
            for length, ngram_counts in self.counts.items()
        }
        self.following = defaultdict(list)
        for counts in self.counts.values():
            for ngram, count in counts.items():
                self.following[ngram[:-1]].append(count)

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    @staticmethod
    def estimate(counts):
        n = Counter(counts.values())
        if not all(n[k] for k in (1, 2, 3, 4)):
            return [0, 0.5, 1, 1.5]
        discounts = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        return [
            0,
            *(
                discount if discount > 0 else k / 2
                for k, discount in enumerate(discounts, 1)
            ),
        ]

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.chance(ngram[1:])
        successor_counts = self.following[ngram[:-1]]
        if not successor_counts:
            return lower_order_prob
        count = self.counts[len(ngram)][ngram]
        discounts = self.discounts[len(ngram)]
        discount_mass = sum(discounts[min(c, 3)] for c in successor_counts)
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(successor_counts)

    def row(self, text):
        counts = [self.words[ngram[-1]] for ngram in self.grams(text)]
        total = self.words.total() + 0.1 * (len(self.words) + 1)
        score = sum(math.log10(self.chance(ngram)) for ngram in self.grams(text))
        base_score = sum(math.log10((count + 0.1) / total) for count in counts)
        n_known = sum(count > 0 for count in counts)
        return (
            len(counts),
            n_known,
            self.words.total(),
            base_score,
            score,
            10 ** (-score / len(counts)),
        )


def training_texts():
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 60)) for _ in range(50)]
    return [
        *texts,
        *texts[:9],
        *texts[:4],
        *texts[:2],
        *EDGE_CASE_TEXTS,
        "ba ba co " * 300,
    ]


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNey(training_texts(), 3)
    for context in [(START, START), ("ba", "ba"), (UNKNOWN, "co"), ("ba", UNKNOWN)]:
        assert sum(
            model.chance((*context, word)) for word in [*model.words, UNKNOWN]
        ) == pytest.approx(1)


@side_by_side
@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spread_spark, output, order):
    train_texts = training_texts()
    eval_texts = [
        *train_texts[45:],
        generate_text(random.Random(2), 300),
        "wholly unheard words",
        "ba ba ba",
    ]
    train_df = documents(spread_spark, enumerate(train_texts), "shard", "block")
    kneser_ney.train(train_df, output, order, shard_bytes=2000)
    eval_df = documents(spread_spark, enumerate(eval_texts), "score", "n_tokens")
    rows = sorted(kneser_ney.score(eval_df, kneser_ney.Model.load(output)).collect())
    reference_model = ReferenceKneserNey(train_texts, order)
    assert [row[1:] for row in rows] == [
        pytest.approx(reference_model.row(text), rel=1e-9) for text in eval_texts
    ]


@side_by_side
def test_long_text_is_counted_and_scored_without_truncation(spark, output):
    corpus = documents(
        spark, [(None, "to and fro " * 400_000), (None, "fro"), (None, "fro")]
    )
    scores = kneser_ney.score(corpus, kneser_ney.train(corpus, output)).collect()
    assert sorted(row.n_known for row in scores) == [2, 2, 1_200_001]
    assert min(row.perplexity for row in scores) == pytest.approx(1, abs=1e-3)


@side_by_side
def test_empty_model_treats_all_words_as_unknown(spark, output):
    model = kneser_ney.train(documents(spark, []), output)
    assert kneser_ney.score(documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0, 0, 0, 1)
    ]
    assert kneser_ney.score(documents(spark, []), model).isEmpty()
    with pytest.raises(ValueError, match="not empty"):
        kneser_ney.train(documents(spark, []), output)


@pytest.mark.parametrize("stored_bits", [32, 64])
def test_hash_array_lookup_matches_only_stored_hashes(tmp_path, stored_bits):
    random_hashes = np.random.default_rng(0).integers(1, 2**64 - 1, 600_000, np.uint64)
    stored_hashes = np.sort(
        np.append(random_hashes[:500_000], np.array([0, 2**64 - 1], np.uint64))
    )
    values = np.arange(len(stored_hashes)) % 70_000 + 1
    table = HashArrays(str(tmp_path), 3, 2, stored_bits)
    for shard in range(3):
        in_shard = table.shard_of(stored_hashes) == shard
        table.write(
            shard, stored_hashes[in_shard], [values[in_shard], 2 * values[in_shard]]
        )
    assert (
        table.lookup(stored_hashes[::-1]) == np.column_stack([values, 2 * values])[::-1]
    ).all()
    assert not table.lookup(random_hashes[500_000:]).any()


@pytest.mark.parametrize(
    "columns", [[[0, 255, 256], [-1, 2**63 - 1, -(2**63)]], [[], []]]
)
def test_pack_unpack_round_trip(columns):
    assert (
        shards.unpack(shards.pack(list(np.array(columns, np.int64)))).tolist()
        == columns
    )
