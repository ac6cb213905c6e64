"""Exact co-occurrence counts over distinct ``(basket, item)`` rows.

Items are hashed into blocks, and each pair of blocks forms a tile that is counted by one task.
Baskets of any size are shuffled to tiles as short arrays and only then exploded into pairs. This
avoids shuffling pairs and spreads a large basket's pair generation across tasks.
"""

from functools import reduce
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillstream.operators.joins import lookup
from tillstream.operators.ranking import top_per_group
from tillstream.sources.workspace import materialize_to_parquet, task_slots

_TILE_KEY = ["block", "other_block"]
_TILES_PER_TASK = 4


def find_top_cooccurring_items(
    items: DataFrame, k: int, block_size: int = 1024
) -> DataFrame:
    """Find the top ``k`` co-occurring items per ``item``, requiring at least two shared baskets.

    Returns ``item``, ``partner``, ``together`` and ``rank_no``. Ties are broken by ascending
    ``partner``.
    """
    frequent_items = materialize_to_parquet(
        items.groupBy("item").count().filter("count >= 2").select("item")
    )
    num_blocks = _choose_block_count(frequent_items, frequent_items.count(), block_size)
    tiles = _build_tiles(
        lookup(items, frequent_items, "item", "left_semi"), ["basket"], num_blocks
    )
    # Group identical baskets within a tile so their pairs are generated only once.
    weighted_tiles = tiles.groupBy(*_TILE_KEY, "members", "others").agg(
        count("*").alias("baskets")
    )
    pair_counts = (
        _generate_pairs(weighted_tiles)
        .groupBy(*_TILE_KEY, "item", "partner")
        .agg(F.sum("baskets").alias("together"))
        .filter(col("together") >= 2)
    )
    reversed_pair = struct(col("partner").alias("item"), col("item").alias("partner"))
    symmetric_counts = pair_counts.select(
        inline(array(struct("item", "partner"), reversed_pair)), "together"
    )
    return top_per_group(symmetric_counts, ["item"], [desc("together"), "partner"], k)


def find_frequent_itemsets(
    items: DataFrame, min_baskets: int, block_size: int = 1024
) -> DataFrame:
    """Find all itemsets that occur in at least ``min_baskets`` baskets.

    Returns a sorted ``items`` array and its support count, ``baskets``. Itemsets grow by one item
    per pass. Within a basket, only frequent itemsets that differ in just their last item are
    combined, so the work per basket is bounded by the frequent itemsets rather than basket size.
    """
    occurrences = items.select(
        "basket", F.slice(array("item"), 1, 0).alias("stem"), "item"
    )
    itemset = array_append("stem", col("item")).alias("items")
    results, tile_key = [], []
    while True:
        counts = occurrences.groupBy(*tile_key, "stem", "item").agg(
            count("*").alias("baskets")
        )
        frequent = materialize_to_parquet(counts.filter(col("baskets") >= min_baskets))
        results.append(frequent.select(itemset, "baskets"))
        if (num_itemsets := frequent.count()) <= len(results):
            return reduce(DataFrame.unionByName, results)
        if not tile_key:
            num_blocks = _choose_block_count(frequent, num_itemsets, block_size)
            tile_key = _TILE_KEY
        frequent_occurrences = lookup(
            occurrences.drop(*_TILE_KEY), frequent, ["stem", "item"], "left_semi"
        )
        occurrences = _generate_pairs(
            _build_tiles(frequent_occurrences, ["basket", "stem"], num_blocks)
        ).select(
            *_TILE_KEY,
            "basket",
            array_append("stem", least("item", "partner")).alias("stem"),
            greatest("item", "partner").alias("item"),
        )


def _choose_block_count(rows: DataFrame, num_items: int, block_size: int) -> int:
    """Choose enough blocks to keep per-tile aggregations small and give each task several tiles."""
    return max(
        -(-num_items // block_size),
        isqrt(2 * _TILES_PER_TASK * task_slots(rows.sparkSession)),
    )


def _build_tiles(items: DataFrame, basket_key: list[str], num_blocks: int) -> DataFrame:
    """Return one row per basket and block pair, with the items in ``members`` and ``others``."""
    block = pmod(xxhash64("item"), lit(num_blocks)).alias("block")
    members = sort_array(collect_list("item")).alias("members")
    block_items = materialize_to_parquet(items.groupBy(*basket_key, block).agg(members))
    block_pairs = (
        block_items.groupBy(*basket_key)
        .agg(collect_list("block").alias("blocks"))
        .withColumn("block", explode("blocks"))
        .select(*basket_key, "block", explode("blocks").alias("other_block"))
        .filter(col("block") < col("other_block"))
    )
    cross_block_tiles = lookup(
        block_pairs, block_items, [*basket_key, "block"], "inner"
    )
    other_block_items = block_items.toDF(*basket_key, "other_block", "others")
    cross_block_tiles = lookup(
        cross_block_tiles, other_block_items, [*basket_key, "other_block"], "inner"
    )
    same_block_tiles = block_items.withColumns(
        {"other_block": col("block"), "others": col("members")}
    )
    return cross_block_tiles.unionByName(same_block_tiles.filter(size("members") > 1))


def _generate_pairs(tiles: DataFrame) -> DataFrame:
    """Explode each tile row into its unique item pairs.

    The partition count is fixed because a small input can expand into many pairs.
    """
    return (
        tiles.repartition(_TILES_PER_TASK * task_slots(tiles.sparkSession), *_TILE_KEY)
        .withColumn("item", explode("members"))
        .drop("members")
        .withColumn("partner", explode("others"))
        .filter((col("block") < col("other_block")) | (col("item") < col("partner")))
    )
