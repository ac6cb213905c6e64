"""BM25 relevance ranking for a single query or a DataFrame of queries."""

from collections.abc import Callable
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillstream.functions.text import (
    SCORE_DECIMALS,
    rounded_score_desc,
    bm25,
    matches_all,
    query_tokens,
    tokens,
)
from tillstream.operators.joins import lookup
from tillstream.operators.ranking import top_per_group
from tillstream.operators.shape import single_row_frame
from tillstream.sources.workspace import checkpoint_eagerly, materialize_to_parquet

# Up to this document frequency, joining on a term directly is cheaper than setting up a tile.
_RARE_TERM_THRESHOLD = 32


def _term_frequency(doc_tokens: Column, term: Column | str) -> Column:
    return size(doc_tokens) - size(array_remove(doc_tokens, term))


def score_matching_documents(
    documents: DataFrame, text_col: str, query: str
) -> DataFrame:
    """Return the documents whose ``text_col`` contains every query token.

    Adds the BM25 ``score`` and the ``total`` match count. All corpus statistics are computed in
    one single-row aggregation that tokenises each distinct text once.
    """
    terms = single_row_frame(documents.sparkSession, query_tokens(query)).first()[0]
    doc_tokens = col("_words")

    def count_documents_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    doc_count = count_documents_where(size(doc_tokens) > 0)
    doc_freqs = array(
        *(count_documents_where(array_contains(doc_tokens, term)) for term in terms)
    )
    texts = documents.groupBy(text_col).count().withColumn("_words", tokens(text_col))
    corpus_stats = texts.agg(
        struct(
            doc_count.alias("documents"),
            (F.sum(array_size(doc_tokens) * col("count")) / doc_count).alias(
                "mean_length"
            ),
            doc_freqs.cast("array<long>").alias("holders"),
            count_documents_where(matches_all(text_col, query)).alias("total"),
        )
    )
    stats = col("_statistics")
    term_scores = (
        bm25(
            _term_frequency(doc_tokens, term),
            size(doc_tokens),
            stats["holders"][i],
            stats["documents"],
            stats["mean_length"],
        )
        for i, term in enumerate(terms)
    )
    return (
        documents.filter(matches_all(text_col, query))
        .withColumns({"_words": tokens(text_col), "_statistics": corpus_stats.scalar()})
        .withColumns(
            {"score": reduce(add, term_scores, lit(0.0)), "total": stats["total"]}
        )
        .drop("_words", "_statistics")
    )


def join_on_all_tokens(
    queries: DataFrame, documents: DataFrame, within: str
) -> DataFrame:
    """Join each ``query_words`` array to the documents whose ``words`` contain all its tokens.

    Both arrays must be free of duplicates, and ``within`` is an additional join key. Each query is
    joined only on its rarest token, which limits the fan-out of common tokens.
    """
    postings = documents.withColumn("_word", explode("words"))
    doc_freqs = postings.groupBy(within, "_word").agg(count("*").alias("_holders"))
    probes = (
        lookup(
            queries.withColumn("_word", explode("query_words")),
            doc_freqs,
            [within, "_word"],
        )
        .groupBy(within, "query_words")
        .agg(F.min(struct("_holders", "_word"))["_word"].alias("_word"))
    )
    candidates = lookup(postings, probes, [within, "_word"], "inner")
    return candidates.filter(size(array_except("query_words", "words")) == 0).drop(
        "_word"
    )


def find_top_matches(
    queries: DataFrame, documents: DataFrame, k: int, tile_side: int = 8192
) -> DataFrame:
    """Return the top ``k`` distinct ``text`` values per distinct ``query``, matching on any token.

    The result is exact, but avoids joining each query to every text that shares a common token.
    Query tokens are sorted by ascending document frequency. A text whose first matching token is
    the i-th scores the same on the suffix starting there (the ``tail`` column) as on the full
    query, and no other text scores lower on the full query than on that suffix. It can therefore
    only reach the query's top ``k`` if it is in the suffix's top ``k`` among the texts containing
    the suffix's first token. Suffixes that start with a common token contain only common tokens,
    and each is ranked once for all queries. They are scored in tiles of up to about ``tile_side``
    suffixes by ``tile_side`` texts, so their cross product is never materialized as rows.
    """
    index = checkpoint_eagerly(_compute_term_weights(documents))
    postings = index.withColumn("word", explode(map_keys("weights")))
    doc_freqs = postings.groupBy("word").agg(count("*").alias("holders"))
    query_terms = checkpoint_eagerly(_sort_tokens_by_rarity(queries, doc_freqs))

    term_count = size("words")
    suffixes = (
        query_terms.select("words")
        .distinct()
        .withColumn("start", explode(sequence(lit(1), term_count)))
        .select("words", F.slice("words", col("start"), term_count).alias("tail"))
    )
    probes = suffixes.select("tail").distinct().withColumn("word", col("tail")[0])
    suffix_top_k = _select_top_k(
        _find_candidates(probes, postings, doc_freqs, k, tile_side), "tail", k
    )
    candidates = (
        lookup(suffixes, suffix_top_k, "tail", "inner")
        .select("words", "text")
        .distinct()
    )
    top_k = _select_top_k(
        _score_candidates(lookup(candidates, index, "text", "inner"), "words"),
        "words",
        k,
    )
    return lookup(query_terms, top_k, "words", "inner").select(
        "query", "rank_no", "text", "score"
    )


def _compute_term_weights(documents: DataFrame) -> DataFrame:
    """Return a map of token to BM25 weight for each distinct text that has tokens."""
    texts = documents.select("text").distinct()
    doc_tokens = texts.select("text", explode(array(tokens("text"))).alias("words"))
    doc_tokens = doc_tokens.filter(size("words") > 0)
    corpus_stats = doc_tokens.agg(
        struct(count("*").alias("size"), avg(size("words")).alias("length"))
    )
    term_freqs = doc_tokens.withColumn("word", explode(array_distinct("words"))).select(
        "text",
        "word",
        _term_frequency(col("words"), col("word")).alias("frequency"),
        size("words").alias("length"),
    )
    doc_freqs = term_freqs.groupBy("word").agg(count("*").alias("holders"))
    weight = bm25(
        *map(col, ("frequency", "length", "holders", "corpus.size", "corpus.length"))
    )
    return (
        lookup(term_freqs, doc_freqs, "word", "inner")
        .withColumn("corpus", corpus_stats.scalar())
        .groupBy("text")
        .agg(map_from_entries(collect_list(struct("word", weight))).alias("weights"))
    )


def _sort_tokens_by_rarity(queries: DataFrame, doc_freqs: DataFrame) -> DataFrame:
    """Return each distinct query with its tokens that occur in the corpus, rarest first."""
    terms = queries.select("query").distinct()
    terms = terms.withColumn("word", explode(array_distinct(tokens("query"))))
    sorted_terms = sort_array(collect_list(struct("holders", "word")))["word"]
    return (
        lookup(terms, doc_freqs, "word", "inner")
        .groupBy("query")
        .agg(sorted_terms.alias("words"))
    )


def _find_candidates(
    probes: DataFrame, postings: DataFrame, doc_freqs: DataFrame, k: int, tile_side: int
) -> DataFrame:
    """Return a scored superset of each suffix's top ``k`` texts that contain its first token."""
    probe_counts = probes.groupBy("word").agg(count("*").alias("askers"))
    term_stats = materialize_to_parquet(
        lookup(probe_counts, doc_freqs, "word", "inner")
    )
    is_rare = col("holders") <= _RARE_TERM_THRESHOLD
    rare_postings = lookup(postings, term_stats.filter(is_rare), "word", "left_semi")
    rare_candidates = _score_candidates(
        lookup(probes, rare_postings, "word", "inner"), "tail"
    )

    def group_by_tile(
        df: DataFrame, hash_col: str, count_col: str, other_count_col: str
    ) -> GroupedData:
        num_blocks, num_other_blocks = (
            ceil(col(name) / tile_side) for name in (count_col, other_count_col)
        )
        return (
            lookup(df, term_stats.filter(~is_rare), "word", "inner")
            .withColumn(f"{count_col}_block", pmod(xxhash64(hash_col), num_blocks))
            .withColumn(
                f"{other_count_col}_block",
                explode(sequence(lit(0), num_other_blocks - 1)),
            )
            .drop(count_col, other_count_col)
            .groupBy("word", "askers_block", "holders_block")
        )

    entries = postings.withColumn("weights", map_entries("weights"))
    tiles = group_by_tile(probes, "tail", "askers", "holders").cogroup(
        group_by_tile(entries, "text", "holders", "askers")
    )
    schema = (
        StructType([probes.schema["tail"]]).add("text", "string").add("score", "double")
    )
    return rare_candidates.unionByName(tiles.applyInArrow(_make_tile_ranker(k), schema))


def _make_tile_ranker(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that scores a tile's texts per suffix and keeps the top-``k`` candidates.

    Rounding is deferred to the final ranking. A text is pruned only if ``k`` others outscore it by
    more than the rounding margin, or if ``k`` texts that sort earlier have exactly the same score.
    """
    rounding_margin = 2 * 10.0**-SCORE_DECIMALS

    def select_top_indices(scores: np.ndarray) -> np.ndarray:
        kth = len(scores) - min(max(k, 1), len(scores))
        indices = np.flatnonzero(scores >= np.sort(scores)[kth] - rounding_margin)
        indices = indices[np.argsort(scores[indices], kind="stable")]
        sorted_scores = scores[indices]
        return indices[
            np.arange(len(indices)) - np.searchsorted(sorted_scores, sorted_scores) < k
        ]

    def build_inverted_index(
        entries: pa.ListArray, terms: pa.Array
    ) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        term, weight = entries.flatten().flatten()
        postings = pa.table(
            {"word": term, "place": entries.value_parent_indices(), "weight": weight}
        )
        grouped = postings.filter(pc.is_in(term, terms)).group_by(
            "word", use_threads=False
        )
        posting_lists = grouped.aggregate([("place", "list"), ("weight", "list")])
        return {
            key.as_py(): (indices.values.to_numpy(), weights.values.to_numpy())
            for key, indices, weights in zip(
                *posting_lists.select(["word", "place_list", "weight_list"])
            )
        }

    def rank_tile(suffixes: pa.Table, texts: pa.Table) -> pa.Table:
        if not suffixes.num_rows or not texts.num_rows:
            empty_scores = pa.array([], pa.float64())
            return pa.table(
                {
                    "tail": suffixes["tail"][:0],
                    "text": texts["text"][:0],
                    "score": empty_scores,
                }
            )
        texts = texts.sort_by("text")
        postings = build_inverted_index(
            texts["weights"].combine_chunks(),
            pc.list_flatten(suffixes["tail"]).unique(),
        )
        top_indices, top_scores = [], []
        for suffix in suffixes["tail"].to_pylist():
            scores = np.zeros(texts.num_rows)
            for indices, weights in (
                postings[term] for term in suffix if term in postings
            ):
                scores[indices] += weights
            top_indices.append(select_top_indices(scores))
            top_scores.append(scores[top_indices[-1]])
        suffix_indices = np.repeat(
            np.arange(suffixes.num_rows), [len(indices) for indices in top_indices]
        )
        return pa.table(
            {
                "tail": suffixes["tail"].take(suffix_indices),
                "text": texts["text"].take(np.concatenate(top_indices)),
                "score": np.concatenate(top_scores),
            }
        )

    return rank_tile


def _score_candidates(candidates: DataFrame, terms_col: str) -> DataFrame:
    def add_weight(acc: Column, term: Column) -> Column:
        return acc + coalesce(try_element_at("weights", term), lit(0.0))

    score = aggregate(terms_col, lit(0.0), add_weight)
    return candidates.select(terms_col, "text", score.alias("score"))


def _select_top_k(scored: DataFrame, terms_col: str, k: int) -> DataFrame:
    return top_per_group(scored, [terms_col], [rounded_score_desc("score"), "text"], k)
