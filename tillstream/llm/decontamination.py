"""Benchmark contamination detection, including items with altered numbers, names or units.

Documents and items are split into sliding token windows, in both literal and template form, and
joined on window hash. Matches with the same document-to-item offset form an alignment. An alignment
is valid only if its slots are consistent: each item value maps to a single document value, and
distinct names remain distinct.

A bounded-size Bloom filter prunes nearly all corpus windows before the join. Common phrases that
are shared by many items and are too short to be leaks are joined only for document-item pairs that
already match on another window. This avoids a Cartesian product on those hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from tillstream.llm import templates
from tillstream.llm.arrays import segment_sums, span_indices
from tillstream.llm.tasks import (
    Batches,
    select_id_and_text,
    to_list_array,
    map_batches,
    split_batches,
    sanitise_text,
)
from tillstream.llm.templates import Tokens
from tillstream.operators.joins import lookup
from tillstream.sources.workspace import materialize_to_parquet

_SLICE_BYTES = 2**20
_BLOOM_BITS_PER_WINDOW = 512
_MAX_BLOOM_BITS = 2**28
_WINDOW_JOIN_KEY = ["hash", "is_template"]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover at least ``min_words`` of the item's words, or
    a ``min_share`` fraction of them. Items shorter than ``window`` form a single window. Items
    under ``shortest_item`` words are too short to detect.
    """

    window: int = 8
    min_words: int = 13
    min_share: float = 0.8
    shortest_item: int = 5

    def is_leak(self, matched_words: Column, item_words: Column) -> Column:
        """Check whether a match meets the word count or coverage threshold."""
        return (matched_words >= self.min_words) | (
            matched_words / item_words >= self.min_share
        )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` where the document contains the item.

    ``matched_words`` and ``coverage`` are the count and fraction of the item's words that matched.
    ``start_char`` and ``end_char`` are the zero-based offsets of the match in the document. A leak
    is ``reparameterised`` if template matches cover words that literal matches do not.

    Null and empty texts match nothing. Rows with the same id, including a null id, are treated as
    one document or item. Extra columns are ignored.
    """
    items = benchmark.select(col("item_id").cast("long"), sanitise_text())
    item_windows = materialize_to_parquet(
        map_batches(items, partial(_item_windows, matching), _ITEM_WINDOWS_SCHEMA)
    )
    num_windows, widths = item_windows.agg(count("*"), collect_set("width")).first()
    extract_windows = partial(
        _document_windows, _build_bloom_filter(item_windows, num_windows), widths
    )
    doc_windows = materialize_to_parquet(
        map_batches(
            select_id_and_text(documents), extract_windows, _DOCUMENT_WINDOWS_SCHEMA
        )
    )

    span_aggs = F.min("start_char").alias("start_char"), F.max("end_char").alias(
        "end_char"
    )
    alignments = (
        _join_matching_windows(
            doc_windows,
            materialize_to_parquet(_flag_common_phrases(item_windows, matching)),
        )
        .groupBy("doc_id", "item_id", "is_template", col("place") - col("item_place"))
        .agg(
            _collect_distinct_elements(_window_word_positions()).alias("words"),
            _collect_distinct_elements(arrays_zip("item_slots", "slots")).alias(
                "fillings"
            ),
            F.max("item_words").alias("item_words"),
            *span_aggs,
        )
    )
    matches = (
        alignments.filter(_has_consistent_slots(col("fillings")))
        .groupBy("doc_id", "item_id")
        .agg(
            size(_collect_distinct_elements(col("words")))
            .cast("long")
            .alias("matched_words"),
            size(
                _collect_distinct_elements(when(~col("is_template"), col("words")))
            ).alias("verbatim_words"),
            F.max("item_words").alias("item_words"),
            *span_aggs,
        )
    )
    return matches.filter(
        matching.is_leak(col("matched_words"), col("item_words"))
    ).select(
        "doc_id",
        "item_id",
        "matched_words",
        (col("matched_words") / col("item_words")).alias("coverage"),
        (col("matched_words") > col("verbatim_words")).alias("reparameterised"),
        "start_char",
        "end_char",
    )


def flag_documents(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag, ``n_items`` and its longest leak.

    Ties are broken by the smallest item id. Clean documents have zero ``matched_words`` and nulls
    in the other leak columns. If the benchmark is empty, all documents are clean. See
    :func:`find_leaks` for other edge cases.
    """
    leaks = find_leaks(documents, benchmark, matching)
    longest_leak = min_by(
        struct(*leaks.columns[1:]), struct(-col("matched_words"), "item_id")
    )
    doc_ids = documents.select(col("doc_id").cast("long"))
    per_document = (
        leaks.unionByName(
            doc_ids.withColumn("matched_words", lit(0)), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(count("coverage").alias("n_items"), longest_leak.alias("leak"))
    )
    is_contaminated = (col("n_items") > 0).alias("contaminated")
    return per_document.select("doc_id", is_contaminated, "n_items", "leak.*")


def _flag_common_phrases(item_windows: DataFrame, matching: MatchConfig) -> DataFrame:
    """Set ``is_stock`` on each item's most frequent windows, staying below the leak threshold."""
    frequencies = item_windows.groupBy(*_WINDOW_JOIN_KEY).agg(count("*").alias("uses"))
    # Wrap the id in a struct to make it a null-safe join key.
    windows_with_freq = lookup(item_windows, frequencies, _WINDOW_JOIN_KEY).withColumn(
        "item", struct("item_id")
    )
    item_length = F.min("item_words").alias("item_words")
    item_stats = (
        windows_with_freq.withColumn("word", explode(_window_word_positions()))
        .groupBy("item", "word")
        .agg(F.max("uses").alias("uses"), item_length)
        .groupBy("item")
        .agg(sort_array(collect_list("uses"), asc=False).alias("uses"), item_length)
    )
    candidate_cutoffs = F.filter(
        "uses", lambda _, index: matching.is_leak(index + 1, col("item_words"))
    )
    cutoffs = item_stats.select(
        "item", coalesce(get(candidate_cutoffs, 0), lit(0)).alias("needed")
    )
    is_common = (col("uses") > col("needed")).alias("is_stock")
    return lookup(windows_with_freq, cutoffs, "item").select(
        *item_windows.columns, "item", is_common
    )


def _join_matching_windows(
    doc_windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Join matching windows, skipping document-item pairs that share only common phrases."""
    doc_windows = doc_windows.withColumn("document", struct("doc_id"))
    rare_matches = lookup(
        doc_windows, item_windows.filter("NOT is_stock"), _WINDOW_JOIN_KEY, "inner"
    )
    candidate_pairs = rare_matches.select("document", "item").distinct()
    common_windows = lookup(
        candidate_pairs, item_windows.filter("is_stock"), "item", "inner"
    )
    return rare_matches.unionByName(
        lookup(doc_windows, common_windows, ["document", *_WINDOW_JOIN_KEY], "inner")
    )


def _window_word_positions() -> Column:
    return sequence("start_word", col("end_word") - 1)


def _collect_distinct_elements(arrays: Column) -> Column:
    """Collect the distinct elements of a group's arrays. Item length bounds the result size."""
    return array_distinct(flatten(collect_set(arrays)))


def _has_consistent_slots(slot_pairs: Column) -> Column:
    kind_modulus = 2**templates.KIND_BITS
    name_pairs = F.filter(
        slot_pairs,
        lambda pair: pmod(pair["slots"], lit(kind_modulus)) == templates.NAME,
    )
    has_unique_mapping = size(array_distinct(slot_pairs["item_slots"])) == size(
        slot_pairs
    )
    return has_unique_mapping & (
        size(array_distinct(name_pairs["slots"])) == size(name_pairs)
    )


def _build_bloom_filter(item_windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a Bloom filter with one bit per hash half. Saturation only adds false positives."""
    num_bits = min(
        64 << (num_windows * _BLOOM_BITS_PER_WINDOW // 64).bit_length(), _MAX_BLOOM_BITS
    )
    hash_halves = item_windows.select(
        explode(array("hash", shiftright("hash", 32))).alias("half")
    )
    bitset_words = (
        hash_halves.groupBy(
            shiftright(col("half").bitwiseAND(num_bits - 1), 6).alias("place")
        )
        .agg(expr("bit_or(shiftleft(1L, int(half & 63)))").alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(num_bits // 64, np.int64)
    bloom[bitset_words["place"].to_numpy()] = bitset_words["bits"].to_numpy()
    return bloom


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the Bloom filter might contain."""

    def is_bit_set(hash_half: np.ndarray) -> np.ndarray:
        return (
            bloom.take((hash_half >> 6) & (len(bloom) - 1)) >> (hash_half & 63)
        ) & 1 == 1

    indices = np.flatnonzero(is_bit_set(hashes))
    return indices[is_bit_set(hashes[indices] >> 32)]


def _literal_and_template_tokens(
    batch: pa.RecordBatch,
) -> Iterator[tuple[bool, Tokens]]:
    literal_tokens = templates.literal_tokens(batch["text"].tolist())
    yield False, literal_tokens
    yield True, templates.template_tokens(literal_tokens)


def _extract_slot_values(
    tokens: Tokens, starts: np.ndarray, width: int, is_template: bool
) -> pa.Array:
    """Return each window's slot values. Pronouns are excluded because they depend on the names."""
    widths = np.full(len(starts), width)
    token_indices = span_indices(starts, widths)
    is_slot = is_template & ~np.isin(
        tokens.kinds[token_indices], [templates.WORD, templates.PRONOUN]
    )
    return to_list_array(
        tokens.values[token_indices[is_slot]].view(np.int64),
        segment_sums(is_slot, widths),
    )


_ITEM_WINDOWS_SCHEMA = (
    "item_id long, item_words long, is_template boolean, width long, hash long, item_place long, "
    "start_word long, end_word long, item_slots array<long>"
)


def _item_windows(matching: MatchConfig, batches: Batches) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        for is_template, tokens in _literal_and_template_tokens(batch):
            item_indices = tokens.text_numbers
            word_counts = np.bincount(
                item_indices, tokens.end_words - tokens.start_words
            ).astype(np.int64)
            item_widths = np.minimum(np.bincount(item_indices), matching.window)
            for width in np.unique(item_widths[item_widths >= matching.shortest_item]):
                hashes, is_valid = tokens.windows(width)
                is_valid &= item_widths[item_indices[: len(hashes)]] == width
                if is_template:
                    # Skip windows with no slots (same as literal) or mostly slots (match any table).
                    is_word = tokens.kinds == templates.WORD
                    literal_counts = np.convolve(is_word, np.ones(width, int), "valid")
                    is_valid &= (literal_counts < width) & (2 * literal_counts >= width)
                starts = np.flatnonzero(is_valid)
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(item_indices[starts]),
                        "item_words": word_counts[item_indices[starts]],
                        "is_template": np.full(len(starts), is_template),
                        "width": np.full(len(starts), width),
                        "hash": hashes[starts].view(np.int64),
                        "item_place": starts,
                        "start_word": tokens.start_words[starts],
                        "end_word": tokens.end_words[starts + width - 1],
                        "item_slots": _extract_slot_values(
                            tokens, starts, width, is_template
                        ),
                    }
                )


_DOCUMENT_WINDOWS_SCHEMA = (
    "doc_id long, is_template boolean, hash long, place long, start_char long, end_char long, "
    "slots array<long>"
)


def _document_windows(
    bloom: np.ndarray, widths: list[int], batches: Batches
) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        for is_template, tokens in _literal_and_template_tokens(batch):
            for width in widths:
                hashes, within_document = tokens.windows(width)
                starts = _probe_bloom_filter(bloom, hashes.view(np.int64))
                starts = starts[within_document[starts]]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(tokens.text_numbers[starts]),
                        "is_template": np.full(len(starts), is_template),
                        "hash": hashes[starts].view(np.int64),
                        "place": starts,
                        "start_char": tokens.start_chars[starts],
                        "end_char": tokens.end_chars[starts + width - 1],
                        "slots": _extract_slot_values(
                            tokens, starts, width, is_template
                        ),
                    }
                )
