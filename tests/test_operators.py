"""Test generic operators against brute force on skewed data (a third of the rows share one key)."""

from collections import Counter, defaultdict
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql.functions import col, desc

from tests.compare import assert_same_rows
from tests.parallel import side_by_side
from tests.rows import create_df, values
from tillstream.operators import ordered
from tillstream.operators.baskets import (
    find_frequent_itemsets,
    find_top_cooccurring_items,
)
from tillstream.operators.joins import as_of_join, lookup
from tillstream.operators.ranking import paginate
from tillstream.operators.shape import conform_to_schema
from tillstream.schemas import INT, LONG, STRING, build_schema

pytestmark = side_by_side


def skewed_rows(seed: int, num_rows: int = 200) -> list[tuple]:
    """Generate rows with a skewed key, a unique position and a value that is often null."""
    rng = Random(seed)
    keys = ["hot"] * 6 + [None, *"abcdefghi"]
    return [
        (rng.choice(keys), position, rng.choice([None, None, rng.randrange(-9, 9)]))
        for position in rng.sample(range(2 * num_rows), num_rows)
    ]


@pytest.mark.parametrize("key", [["key"], []])
def test_running_aggregates_match_brute_force(spread_spark, key):
    rows = skewed_rows(1)
    result_df = ordered.add_running_aggregates(
        create_df(spread_spark, "key string, position long, value long", rows),
        key,
        ["position"],
        place=ordered.running_count(),
        from_end=ordered.running_count(backwards=True),
        added=ordered.running_sum("value"),
        highest=ordered.running_max("value"),
        earliest=ordered.running_first("value"),
        latest=ordered.running_last("value"),
        previous=ordered.previous_non_null("value"),
        following=ordered.following("value"),
    )

    def compute_expected_row(row):
        group = sorted(other[1:] for other in rows if not key or other[0] == row[0])
        index = group.index(row[1:])
        preceding, running, following = (
            [value for _, value in frame if value is not None] or [None]
            for frame in (group[:index], group[: index + 1], group[index + 1 :])
        )
        total = None if running == [None] else sum(running)
        counts = (index + 1, len(group) - index)
        return (
            *row,
            *counts,
            total,
            max(running),
            running[0],
            running[-1],
            preceding[-1],
            following[0],
        )

    assert_same_rows(result_df.collect(), map(compute_expected_row, rows))


@pytest.mark.parametrize("changes", [20, 200])
def test_as_of_join_uses_latest_version_at_or_before_row_time(spread_spark, changes):
    rows = skewed_rows(2)
    versions = [("a", None, 99), *skewed_rows(3, changes)]
    joined_df = as_of_join(
        create_df(spread_spark, "key string, at long, ignored long", rows).drop(
            "ignored"
        ),
        create_df(spread_spark, "key string, since long, value long", versions),
        on="key",
        row_time=col("at"),
        version_time=col("since"),
        values=["value"],
        row_id=["at"],
    )

    def get_value_as_of(key, time):
        history = {
            -1 if since is None else since: value
            for version_key, since, value in versions
            if version_key == key
        }
        eligible_times = [since for since in history if since <= time]
        return (
            history[max(eligible_times)] if eligible_times and key is not None else None
        )

    assert_same_rows(
        joined_df.collect(),
        [(key, time, get_value_as_of(key, time)) for key, time, _ in rows],
    )


def test_lookup_keeps_rows_with_null_or_unmatched_keys(spread_spark):
    df = create_df(spread_spark, "id long", [(1,), (1,), (2,), (None,)])
    lookup_df = create_df(
        spread_spark, "id long, name string", [(1, "one"), (None, "nobody")]
    )
    assert values(lookup(df, lookup_df, "id")) == [
        (None, None),
        (1, "one"),
        (1, "one"),
        (2, None),
    ]


def test_paginate_numbers_rows_correctly_at_large_offset(spread_spark):
    page_df = paginate(spread_spark.range(50_000), [desc("id")], 10_001, 3, "hit_no")
    assert page_df.dtypes == [("id", "bigint"), ("hit_no", "int")]
    assert values(page_df) == [(19_997, 30_003), (19_998, 30_002), (19_999, 30_001)]


def test_pages_are_disjoint_and_cover_all_rows(spark):
    df = spark.range(7)
    pages = [
        values(paginate(df, [desc("id")], page_no, 3, "hit_no"))
        for page_no in (1, 2, 3, 4)
    ]
    assert pages == [[(4, 3), (5, 2), (6, 1)], [(1, 6), (2, 5), (3, 4)], [(0, 7)], []]
    with pytest.raises(ValueError):
        paginate(df, ["id"], 0, 3, "hit_no")


def test_conform_to_schema_copies_only_fields_with_matching_name_and_type(spark):
    df = create_df(spark, "name string, age string, extra long", [("Ana", "30", 1)])
    target_schema = build_schema(count=LONG, age=INT, name=STRING)
    assert values(conform_to_schema(df, target_schema, count=0)) == [(0, None, "Ana")]


def create_baskets_df(spark, baskets: list[list[int]]):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, "basket long, item long", rows)


@pytest.mark.parametrize("large_baskets", [1, 5, 80])
def test_top_cooccurring_items_match_brute_force(spread_spark, large_baskets):
    rng = Random(large_baskets)
    sizes = (
        [60]
        + [rng.randrange(5, 25) for _ in range(large_baskets - 1)]
        + [1, 2, 3, 4] * 40
    )
    baskets = [rng.sample(range(70), size) for size in sizes]
    expected_by_item = defaultdict(list)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    for (item, other_item), count in sorted(
        pair_counts.items(), key=lambda kv: (-kv[1], kv[0])
    ):
        if count >= 2 and len(expected_by_item[item]) < 3:
            expected_by_item[item].append(
                (item, other_item, count, len(expected_by_item[item]) + 1)
            )

    result_df = find_top_cooccurring_items(
        create_baskets_df(spread_spark, baskets), k=3, block_size=4
    )
    assert_same_rows(
        result_df.collect(), [row for rows in expected_by_item.values() for row in rows]
    )


def test_frequent_itemsets_match_brute_force(spread_spark):
    rng = Random(4)
    baskets = [sorted(rng.sample(range(9), rng.randrange(1, 8))) for _ in range(40)]
    baskets.append(list(range(13)))
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for itemset in combinations(basket, size)
    )
    expected = [
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 5
    ]
    assert max(len(itemset) for itemset, _ in expected) > 3
    assert_same_rows(
        find_frequent_itemsets(create_baskets_df(spread_spark, baskets), 5).collect(),
        expected,
    )


def test_frequent_itemsets_with_many_large_overlapping_baskets(spread_spark):
    rng = Random(5)
    baskets = [sorted(rng.sample(range(600), 130)) for _ in range(70)]
    inverted_index = {
        (item,): {i for i, basket in enumerate(baskets) if item in basket}
        for item in range(600)
    }
    expected, level = [], inverted_index
    while level := {
        itemset: basket_ids
        for itemset, basket_ids in level.items()
        if len(basket_ids) >= 10
    }:
        expected += [
            (list(itemset), len(basket_ids)) for itemset, basket_ids in level.items()
        ]
        level = {
            (*itemset, item): basket_ids & inverted_index[item,]
            for itemset, basket_ids in level.items()
            for item in range(itemset[-1] + 1, 600)
        }
    assert_same_rows(
        find_frequent_itemsets(create_baskets_df(spread_spark, baskets), 10).collect(),
        expected,
    )
