"""Search and aggregation queries over the movie dataset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    desc,
    explode,
)

from tillstream.functions.text import rounded_score_desc, highlight, matches_any
from tillstream.operators.ranking import top_rows
from tillstream.reports.dashboard import SearchPage


def search_movies(
    movies: DataFrame, query: str, min_score: float, offset: int = 0, k: int = 1
) -> SearchPage:
    """Find movies rated at least ``min_score`` whose name contains any token of ``query``.

    Results are ranked by descending score. The page skips ``offset`` matches and has up to ``k``.
    """
    matches = movies.filter((col("score") >= min_score) & matches_any("name", query))
    total = matches.agg(count("*").alias("total"))
    hits = top_rows(matches, [desc("score"), "id"], k, skip=offset).select(
        *movies.columns,
        highlight("name", query).alias("highlight"),
        total.scalar().alias("total"),
    )
    return SearchPage(hits, total)


def get_top_rated_actors(movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` actors by average movie score, counting each movie once per actor."""
    actors = array_distinct(array_compact("actor_list.name"))
    ratings = (
        movies.select(explode(actors).alias("actor"), "score")
        .groupBy("actor")
        .agg(count("*").alias("movie_count"), avg("score").alias("avg_score"))
        .filter(col("avg_score").isNotNull())
    )
    top_actors = top_rows(ratings, [rounded_score_desc("avg_score"), "actor"], k)
    return top_actors.select("rank_no", *ratings.columns)
