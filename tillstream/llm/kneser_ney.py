"""Perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Spark counts the vocabulary, then each n-gram order from highest to lowest, without pruning. N-grams
are pre-aggregated map-side and shuffled by their own hash, so frequent words and contexts do not
cause skew. Each shard is written to the shared directory as a sorted hash array. Scoring tasks
memory-map these arrays, so scoring needs no shuffle or broadcast.

The model needs the number of distinct words that precede and follow each n-gram. Most long n-grams
occur once, so the counts initially assume that every occurrence has distinct neighbours. Only
repeated n-grams then emit corrections for the next lower order.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstream.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    segment_sums,
    span_indices,
    sum_by_key,
)
from tillstream.llm.files import create_output_dir, create_file, open_file
from tillstream.llm.hash_arrays import HashArrays
from tillstream.llm.shards import SHARD_BYTES, pack_by_shard, shard_count, unpack_blocks
from tillstream.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    map_groups,
    split_batches,
    sanitise_text,
)
from tillstream.llm.words import split_words
from tillstream.sources.workspace import materialize_and_free_shuffle

_EOS_HASH = np.uint64(0)
# Word ids: 0 is out-of-vocabulary, 1 is start-of-text padding, and vocabulary ids start at 2.
_START, _FIRST_WORD = 1, 2
_SLICE_BYTES = 3 * 2**20
# A slice has far fewer distinct words than n-grams, so the vocabulary needs fewer shards.
_WORD_SHARD_RATIO = 4

_BLOCKS_SCHEMA = "shard int, corrects boolean, block binary, tally array<long>"
_BLOCKS_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "corrects": pa.bool_(),
        "block": pa.binary(),
        "tally": pa.list_(pa.int64()),
    }
)
_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class CountStats:
    """A table's total count, number of nonzero counts, and counts of counts for 1 to 4."""

    total: int
    distinct: int
    ones: int
    twos: int
    threes: int
    fours: int

    def discounts(self) -> np.ndarray:
        """Estimate discounts for counts of 0, 1, 2 and 3+, falling back to 0, 0.5, 1 and 1.5."""
        count_freqs = (self.ones, self.twos, self.threes, self.fours)
        discounts = np.arange(4) / 2
        if all(count_freqs):
            ratio = self.ones / (self.ones + 2 * self.twos)
            for count in (1, 2, 3):
                estimate = (
                    count
                    - (count + 1) * ratio * count_freqs[count] / count_freqs[count - 1]
                )
                if estimate > 0:
                    discounts[count] = estimate
        return discounts


@dataclass(frozen=True)
class ModelLayout:
    """The storage layout of a model's tables. Their names include ``edition``, a unique model id."""

    folder: str
    edition: str
    order: int
    shards: int

    @property
    def vocabulary(self) -> HashArrays:
        """The table that maps each word hash to its id and count."""
        return HashArrays(self._table("words"), self._word_shards, 2, stored_bits=64)

    def grams(self, length: int) -> HashArrays:
        """Return the table of Kneser-Ney counts for one order. Lower orders also store the total
        count of each n-gram's continuations, and how many have a count of 1, 2 and 3+.
        """
        n_shards = self.shards if length > 1 else self._word_shards
        return HashArrays(
            self._table(f"{length}-grams"), n_shards, 5 if length < self.order else 1
        )

    def _table(self, name: str) -> str:
        return f"{self.folder}/{name}-{self.edition}"

    @property
    def _word_shards(self) -> int:
        return -(-self.shards // _WORD_SHARD_RATIO)


@dataclass(frozen=True)
class Model:
    """A stored model: its layout, vocabulary statistics, and per-order statistics from 1 up."""

    layout: ModelLayout
    words: CountStats
    orders: tuple[CountStats, ...]

    def save(self) -> None:
        """Write the metadata to ``model.json``, which marks the model as complete."""
        with create_file(f"{self.layout.folder}/model.json") as file:
            file.write(json.dumps(asdict(self)).encode())

    @classmethod
    def load(cls, folder: str) -> "Model":
        """Load the model that :func:`train` saved to ``folder``."""
        with open_file(f"{folder}/model.json") as file:
            metadata = json.loads(file.read())
        layout = ModelLayout(**{**metadata["layout"], "folder": folder})
        return cls(
            layout,
            CountStats(**metadata["words"]),
            tuple(CountStats(**stats) for stats in metadata["orders"]),
        )


def train(
    documents: DataFrame, folder: str, order: int = 3, shard_bytes: int = SHARD_BYTES
) -> Model:
    """Train a model on the full ``text`` of every row and save it to a new, shared ``folder``.

    Each text is tokenized into words plus an EOS token; a null or empty text has only the EOS token.
    Duplicate rows are counted each time, and other columns are ignored. With empty input, the model
    contains only the unknown word, with probability 1. ``documents`` is scanned once per order and
    must return the same rows each time.
    """
    if order < 1:
        raise ValueError(f"there is no model of order {order}")
    folder = create_output_dir(documents.sparkSession, folder)
    texts = documents.select(sanitise_text())
    layout = ModelLayout(folder, uuid4().hex, order, shard_count(texts, shard_bytes))

    partial_counts = map_batches(
        texts, partial(_count_words, layout.vocabulary), _BLOCKS_SCHEMA
    )
    _, word_stats = _build_table(
        layout.vocabulary,
        partial_counts,
        partial(_write_vocabulary_shard, layout.vocabulary),
    )
    corrections, order_stats = None, []
    for length in range(order, 0, -1):
        partial_counts = map_batches(
            texts, partial(_count_ngrams, layout, length), _BLOCKS_SCHEMA
        )
        blocks = (
            partial_counts.unionByName(corrections) if corrections else partial_counts
        )
        write_shard = partial(_write_ngram_shard, layout, length)
        corrections, stats = _build_table(layout.grams(length), blocks, write_shard)
        order_stats.insert(0, stats)
    model = Model(layout, word_stats, tuple(order_stats))
    model.save()
    return model


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Score every row, including those with null or duplicate ids. Null text is treated as empty.

    ``score`` is the log10 probability of the full text, and ``perplexity`` is the inverse
    probability normalized per token. ``n_known`` counts how many of its ``n_tokens`` are in the
    vocabulary, and ``train_tokens`` is the size of the training corpus. ``base_score`` is a unigram
    baseline with add-0.1 smoothing, for measuring the gain from context.
    """
    scores = map_batches(
        select_id_and_text(documents), partial(_score_texts, model), _SCORES_SCHEMA
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _build_table(
    table: HashArrays, blocks: DataFrame, write_shard: Callable[[pa.Table], pa.Table]
) -> tuple[DataFrame, CountStats]:
    """Write a table's shards; return the lower-order corrections and the table's statistics."""
    create_output_dir(blocks.sparkSession, table.folder)
    results = materialize_and_free_shuffle(
        map_groups(blocks, ["shard"], write_shard, _BLOCKS_SCHEMA)
    )
    totals = results.agg(*(F.sum(col("tally")[i]) for i in range(6))).first()
    return results.where("corrects"), CountStats(*(value or 0 for value in totals))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes, including EOS, and the token count of each text."""
    words = split_words(texts)
    return (
        np.insert(words.hashes, np.cumsum(words.per_text), _EOS_HASH),
        words.per_text + 1,
    )


@dataclass(frozen=True)
class _Sequence:
    """Texts as a flat array of word ids (``numbers``), each left-padded to a full context."""

    numbers: np.ndarray
    token_places: np.ndarray
    token_counts: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, layout: ModelLayout) -> "_Sequence":
        hashes, text_lengths = _tokens(texts)
        codes, unique_hashes = pd.factorize(hashes)
        word_ids, word_counts = layout.vocabulary.lookup(unique_hashes).T
        padded_offsets = lengths_to_offsets(text_lengths + layout.order - 1)
        positions = span_indices(padded_offsets[:-1] + layout.order - 1, text_lengths)
        token_ids = np.full(padded_offsets[-1], _START)
        token_ids[positions] = word_ids[codes]
        return cls(token_ids, positions, word_counts[codes], text_lengths)

    def grams(self, length: int, ends: np.ndarray) -> list[np.ndarray]:
        """Return the word ids of the n-grams ending at these positions, one column per word."""
        return [
            self.numbers.take(ends - lag, mode="clip")
            for lag in reversed(range(length))
        ]


def _block_rows(
    table: HashArrays,
    hashes: np.ndarray,
    columns: Sequence[np.ndarray],
    corrects: bool = False,
) -> list[dict]:
    blocks = pack_by_shard(table.shard_of(hashes), columns)
    return [
        {"shard": shard, "corrects": corrects, "block": block}
        for shard, _, block in blocks
    ]


def _count_stats_row(counts: np.ndarray) -> dict:
    count_freqs = np.bincount(np.minimum(counts, 5), minlength=5)[1:5]
    return {
        "tally": [int(counts.sum()), np.count_nonzero(counts), *count_freqs.tolist()]
    }


def _count_words(vocabulary: HashArrays, batches: Batches) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        hashes, counts = np.unique(_tokens(batch["text"])[0], return_counts=True)
        rows = _block_rows(vocabulary, hashes, [hashes, counts])
        yield pa.RecordBatch.from_pylist(rows, _BLOCKS_ARROW_SCHEMA)


def _write_vocabulary_shard(vocabulary: HashArrays, group: pa.Table) -> pa.Table:
    """Assign word ids and write a shard. Frequent words get low ids to keep n-gram blocks small."""
    shard = group["shard"][0].as_py()
    hashes, counts = unpack_blocks(group["block"], 2)
    hashes = hashes.view(np.uint64)
    unique_idx, (counts,) = sum_by_key(hashes, [counts])
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    vocabulary.write(
        shard,
        hashes[unique_idx],
        [_FIRST_WORD + ranks * vocabulary.shards + shard, counts],
    )
    return pa.Table.from_pylist([_count_stats_row(counts)], _BLOCKS_ARROW_SCHEMA)


def _count_ngrams(layout: ModelLayout, length: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        sequence = _Sequence.of(batch["text"], layout)
        ends = sequence.token_places
        if length < layout.order:
            # The padding is never predicted, but it is the context of each text's first token.
            ends = np.concatenate(
                [ends, ends[lengths_to_offsets(sequence.per_text)[:-1]] - 1]
            )
        words = sequence.grams(length, ends)
        hashes = hash_rows(words)
        unique_idx, (counts,) = sum_by_key(hashes, [np.ones(len(ends), np.int64)])
        columns = [*(word[unique_idx] for word in words), counts]
        rows = _block_rows(layout.grams(length), hashes[unique_idx], columns)
        yield pa.RecordBatch.from_pylist(rows, _BLOCKS_ARROW_SCHEMA)


def _write_ngram_shard(layout: ModelLayout, length: int, group: pa.Table) -> pa.Table:
    """Aggregate and write one n-gram shard; return its statistics and lower-order corrections."""
    *words, raw_counts = unpack_blocks(
        group["block"].filter(pc.invert(group["corrects"])), length + 1
    )
    hashes = hash_rows(words)
    unique_idx, (raw_counts,) = sum_by_key(hashes, [raw_counts])
    hashes = hashes[unique_idx]
    is_predicted = words[-1][unique_idx] != _START
    repeated_idx = np.flatnonzero(is_predicted & (raw_counts > 1))
    words = [word[unique_idx[repeated_idx]] for word in words]

    columns = [raw_counts]
    if length < layout.order:
        # Initially assume each occurrence has a distinct predecessor and a continuation of count 1.
        columns = [
            raw_counts * is_predicted,
            raw_counts.copy(),
            raw_counts.copy(),
            0 * raw_counts,
            0 * raw_counts,
        ]
        target_hashes, *deltas = unpack_blocks(
            group["block"].filter(group["corrects"]), 6
        )
        positions = np.searchsorted(hashes, target_hashes.view(np.uint64))
        for column, delta, sign in zip(columns, deltas, (-1, -1, -1, 1, 1)):
            np.add.at(column, positions, sign * delta)
    layout.grams(length).write(group["shard"][0].as_py(), hashes, columns)

    rows = [_count_stats_row(columns[0])]
    if length > 1:
        rows += _lower_order_corrections(
            layout.grams(length - 1),
            words,
            raw_counts[repeated_idx],
            columns[0][repeated_idx],
        )
    return pa.Table.from_pylist(rows, _BLOCKS_ARROW_SCHEMA)


def _lower_order_corrections(
    lower_table: HashArrays,
    words: list[np.ndarray],
    raw_counts: np.ndarray,
    kn_counts: np.ndarray,
) -> list[dict]:
    """Build deltas to subtract from the lower order's first three columns and add to its last two."""
    zeros = np.zeros_like(raw_counts)
    suffix_deltas = [raw_counts - 1, zeros, zeros, zeros, zeros]
    context_deltas = [
        zeros,
        raw_counts - kn_counts,
        raw_counts - (kn_counts == 1),
        kn_counts == 2,
        kn_counts > 2,
    ]
    target_hashes = np.concatenate([hash_rows(words[1:]), hash_rows(words[:-1])])
    unique_idx, deltas = sum_by_key(
        target_hashes,
        [np.concatenate(pair) for pair in zip(suffix_deltas, context_deltas)],
    )
    return _block_rows(
        lower_table,
        target_hashes[unique_idx],
        [target_hashes[unique_idx], *deltas],
        corrects=True,
    )


def _score_texts(model: Model, batches: Batches) -> Batches:
    smoothed_total = model.words.total + 0.1 * (model.words.distinct + 1)
    for batch in split_batches(batches, _SLICE_BYTES):
        sequence = _Sequence.of(batch["text"], model.layout)
        text_lengths = sequence.per_text
        counts = sequence.token_counts
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": text_lengths,
                "n_known": segment_sums(counts > 0, text_lengths),
                "train_tokens": np.full(len(text_lengths), model.words.total),
                "base_score": segment_sums(
                    np.log10((counts + 0.1) / smoothed_total), text_lengths
                ),
                "score": segment_sums(
                    np.log10(_token_probabilities(model, sequence)), text_lengths
                ),
            }
        )


def _token_probabilities(model: Model, sequence: _Sequence) -> np.ndarray:
    """Compute token probabilities, interpolating each order in turn from a uniform distribution."""
    token_positions = sequence.token_places
    all_positions = np.arange(len(sequence.numbers))
    probs = np.full(len(token_positions), 1 / (model.words.distinct + 1))
    unigrams = model.orders[0]
    context_stats = np.array(
        [
            [
                unigrams.total,
                unigrams.ones,
                unigrams.twos,
                unigrams.distinct - unigrams.ones - unigrams.twos,
            ]
        ]
    )
    for length, stats in enumerate(model.orders, 1):
        rows = model.layout.grams(length).lookup(
            hash_rows(sequence.grams(length, all_positions))
        )
        counts = rows[:, 0][token_positions]
        discounts = stats.discounts()
        total, ones, twos, three_plus = context_stats.T
        backoff_mass = (
            ones * discounts[1] + twos * discounts[2] + three_plus * discounts[3]
        )
        mass = counts - discounts.take(counts, mode="clip") + backoff_mass * probs
        np.divide(mass, total, out=probs, where=total > 0)
        context_stats = rows.take(token_positions - 1, axis=0)[:, 1:]
    return probs
