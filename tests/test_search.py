"""Test BM25 text ranking for a table of search queries. All names and keywords are synthetic."""

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from math import log
from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.compare import assert_same_rows
from tests.parallel import side_by_side
from tests.rows import create_df
from tillstream.operators import search

pytestmark = side_by_side


def run_search(
    spark: SparkSession, queries: list, texts: list, k: int, **options: int
) -> DataFrame:
    queries_df = create_df(spark, "query string", zip(queries))
    return search.find_top_matches(
        queries_df, create_df(spark, "text string", zip(texts)), k, **options
    )


def brute_force_search(queries: list[str], texts: list[str], k: int) -> Iterator[tuple]:
    term_freqs_by_text = {text: Counter(text.lower().split()) for text in texts}
    doc_freqs = Counter(
        term for term_freqs in term_freqs_by_text.values() for term in term_freqs
    )
    avg_doc_length = sum(
        term_freqs.total() for term_freqs in term_freqs_by_text.values()
    ) / len(term_freqs_by_text)

    def compute_bm25_weight(term: str, term_freqs: Counter) -> float:
        idf = log(
            1
            + (len(term_freqs_by_text) - doc_freqs[term] + 0.5)
            / (doc_freqs[term] + 0.5)
        )
        length_norm = 0.25 + 0.75 * term_freqs.total() / avg_doc_length
        return idf * 2.2 * term_freqs[term] / (term_freqs[term] + 1.2 * length_norm)

    for query in set(queries):
        scores = {
            text: sum(compute_bm25_weight(term, term_freqs) for term in matched_terms)
            for text, term_freqs in term_freqs_by_text.items()
            if (matched_terms := term_freqs.keys() & query.lower().split())
        }
        top_texts = sorted(scores, key=lambda text: (-round(scores[text], 6), text))[:k]
        yield from (
            (query, rank, text, scores[text]) for rank, text in enumerate(top_texts, 1)
        )


def get_plan_row_counts(df: DataFrame) -> Iterator[int]:
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
        if node.metrics().contains("numOutputRows"):
            yield node.metrics().apply("numOutputRows").value()


def test_common_query_terms_do_not_cause_row_explosion(spread_spark):
    rng = Random(1)
    vocabulary = [f"w{i}" for i in range(24)]
    texts = [" ".join(rng.sample(vocabulary, 8)) for _ in range(2000)]
    queries = [" ".join(pair) for pair in combinations(vocabulary, 2)]
    result_df = run_search(spread_spark, queries, texts, 10)
    assert_same_rows(result_df.collect(), brute_force_search(queries, texts, 10))
    assert max(get_plan_row_counts(result_df)) <= 8 * len(texts)


@pytest.mark.parametrize(("k", "tile_side"), [(1, 3), (3, 16), (200, 16)])
def test_top_matches_are_independent_of_tile_size(spread_spark, k, tile_side):
    rng = Random(2)
    terms = ["red", "RED", "lamp", "灯", "ｚ", "𠀀"] * 12 + [f"m{i}" for i in range(30)]
    texts, queries = (
        [" ".join(rng.choices(terms, k=rng.randint(1, 5))) for _ in range(size)]
        for size in (150, 80)
    )
    queries.append("unknown")
    result_df = run_search(
        spread_spark, [*queries, None, "?"], [*texts, None, ""], k, tile_side=tile_side
    )
    assert_same_rows(result_df.collect(), brute_force_search(queries, texts, k))


def test_tile_ranker_keeps_candidates_that_may_tie_after_rounding(spark):
    weights = {"a": 0.9, "b": 0.9999996, "d": 1.0000004, "c": 1.0000004}
    texts_df = create_df(
        spark,
        "text string, weights array<struct<key string, value double>>",
        [(text, [("red", weight)]) for text, weight in weights.items()],
    )
    query_tails_df = create_df(spark, "tail array<string>", [(["red"],)])
    candidates = search._make_tile_ranker(1)(
        query_tails_df.toArrow(), texts_df.toArrow()
    )
    assert sorted(candidates["text"].to_pylist()) == ["b", "c"]
