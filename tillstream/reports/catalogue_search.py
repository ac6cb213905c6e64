"""Catalogue search reports: top search terms, sales by keyword and product relevance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    desc,
    sort_array,
)

from tillstream.functions.dates import utc_day
from tillstream.functions.text import normalise_search_term, tokens
from tillstream.functions.values import coalesce_zero, total
from tillstream.operators.joins import lookup
from tillstream.operators.ranking import top_per_group
from tillstream.operators.search import find_top_matches, join_on_all_tokens
from tillstream.sources.workspace import checkpoint_eagerly
from tillstream.warehouse.activity import has_timestamp, deduplicate_views
from tillstream.warehouse.orders import get_order_lines_for_days


def _filter_searches(views: DataFrame) -> DataFrame:
    return views.filter(
        (col("page_item_type") == "keyword") & col("page_item").isNotNull()
    )


def get_top_search_terms(views: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` terms by distinct devices, normalizing case and whitespace."""
    counts = (
        deduplicate_views(_filter_searches(views).filter(has_timestamp()))
        .groupBy(
            utc_day("ts").alias("dt"), normalise_search_term("page_item").alias("term")
        )
        .agg(count("*").alias("searches"), count_distinct("mid").alias("devices"))
        .filter(col("term") != "")
    )
    ranked = top_per_group(
        counts, ["dt"], [desc("devices"), desc("searches"), "term"], k
    )
    return ranked.select("dt", "rank_no", "term", "searches", "devices")


def compute_keyword_sales(
    views: DataFrame, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute search counts and sales of matching products per day and keyword.

    Both sides are reduced to distinct token sets per day before the join.
    """

    def make_token_set(column: str) -> Column:
        return sort_array(array_distinct(tokens(column)))

    search_counts = checkpoint_eagerly(
        _filter_searches(views)
        .groupBy(utc_day("ts").alias("dt"), col("page_item").alias("keyword"))
        .agg(count("*").alias("searches"))
        .withColumn("query_words", make_token_set("keyword"))
    )
    product_sales = checkpoint_eagerly(
        get_order_lines_for_days(
            headers, lines, line_columns=["sku_name", "split_total_amount"]
        )
        .groupBy(col("create_date").alias("dt"), "sku_name")
        .agg(
            count("*").alias("line_count"), total("split_total_amount").alias("amount")
        )
        .select("dt", make_token_set("sku_name").alias("words"), "line_count", "amount")
    )
    matched_sales = (
        join_on_all_tokens(
            search_counts.select("dt", "query_words"), product_sales, within="dt"
        )
        .groupBy("dt", "query_words")
        .agg(F.sum("line_count").alias("line_count"), F.sum("amount").alias("amount"))
    )
    totals = (coalesce_zero(name).alias(name) for name in ("line_count", "amount"))
    return lookup(search_counts, matched_sales, ["dt", "query_words"]).select(
        "dt", "keyword", "searches", *totals
    )


def rank_product_names_by_keyword(
    views: DataFrame, lines: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most relevant product names per keyword, matching any of its tokens."""
    keywords = _filter_searches(views).select(col("page_item").alias("query"))
    ranked = find_top_matches(keywords, lines.select(col("sku_name").alias("text")), k)
    return ranked.withColumnsRenamed({"query": "keyword", "text": "sku_name"})
