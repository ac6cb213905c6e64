"""Product recommendations based on clustering buyers by purchase history.

Buyers are grouped by fitting a mixture of product distributions, then recommended the most popular
products in their group that they have not bought. The cost scales with the number of purchases,
with no user-item or item-item cross join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    posexplode,
    sequence,
    sqrt,
)

from tillstream.functions.dates import DayRange, previous_day
from tillstream.operators.joins import lookup
from tillstream.operators.ordered import running_count, add_running_aggregates
from tillstream.operators.ranking import top_per_group, top_rows
from tillstream.sources.workspace import materialize_to_parquet
from tillstream.warehouse.orders import get_order_lines_for_days

# Smoothing pseudo-count per group, distributed according to overall product popularity.
_PRIOR_PURCHASES = 300


def recommend(
    headers: DataFrame,
    lines: DataFrame,
    before_day: str,
    k: int = 10,
    n_groups: int = 24,
    n_iterations: int = 2,
) -> DataFrame:
    """Return each buyer's top ``k`` unpurchased products, based on orders before ``before_day``."""
    training_days = DayRange(last=str(previous_day(before_day)))
    purchases = materialize_to_parquet(
        get_order_lines_for_days(headers, lines, ["user_id"], ["sku_id"], training_days)
        .dropna(subset=["user_id", "sku_id"])
        .groupBy("user_id", "sku_id")
        .agg(sqrt(count("*")).alias("weight"))
    )
    assignments = _init_groups_by_best_seller(purchases, n_groups)
    for _ in range(n_iterations):
        assignments = _reassign_groups(
            lookup(purchases, assignments, "user_id"), n_groups
        )
    group_counts = _GroupPurchaseCounts(
        lookup(purchases, assignments, "user_id"), n_groups
    )

    # A user's top k unpurchased products are always within their group's top k + owned.
    candidate_ranks = assignments.withColumn(
        "place", explode(sequence(lit(1), col("owned") + k))
    )
    candidates = lookup(
        candidate_ranks, group_counts.ranking(), ["group", "place"], "inner"
    )
    unpurchased = candidates.join(purchases, ["user_id", "sku_id"], "left_anti")
    top_k = top_per_group(unpurchased, ["user_id"], ["place"], k)
    return top_k.select("user_id", "rank_no", "sku_id", "score")


class _GroupPurchaseCounts:
    """Buyer counts per product and group."""

    def __init__(self, purchases: DataFrame, n_groups: int) -> None:
        self._groups = range(n_groups)
        buyers_per_group = array(
            *(count_if(col("group") == group) for group in self._groups)
        )
        aggregates = [count("*").alias("buyers"), buyers_per_group.alias("in_group")]
        self.products = materialize_to_parquet(
            purchases.groupBy("sku_id").agg(*aggregates)
        )
        group_sums = (F.sum(col("in_group")[group]) for group in self._groups)
        total_purchases, *group_totals = self.products.agg(
            F.sum("buyers"), *group_sums
        ).first()
        self._everyone = total_purchases or 1
        self._sizes = [total or 0 for total in group_totals]

    def chance(self, group: int, not_counting: Column | int = 0) -> Column:
        """Return the smoothed probability that a purchase in ``group`` is of this product."""
        prior = col("buyers") * (_PRIOR_PURCHASES / self._everyone)
        observed_count = col("in_group")[group] - not_counting
        return (observed_count + prior) / (self._sizes[group] + _PRIOR_PURCHASES)

    def ranking(self) -> DataFrame:
        """Return each product's ``score`` and rank (``place``) within each group."""
        scores = posexplode(array(*map(self.chance, self._groups))).alias(
            "group", "score"
        )
        scored = self.products.select("sku_id", scores).withColumn(
            "descending", -col("score")
        )
        return add_running_aggregates(
            scored, ["group"], ["descending", "sku_id"], place=running_count()
        )


def _init_groups_by_best_seller(purchases: DataFrame, n_groups: int) -> DataFrame:
    """Seed one group per best seller and assign users by the least popular seed they bought."""
    popularity = purchases.groupBy("sku_id").agg(count("*").alias("buyers"))
    seed_products = top_rows(popularity, [desc("buyers"), "sku_id"], n_groups)
    return (
        lookup(purchases, seed_products, "sku_id")
        .groupBy("user_id")
        .agg((F.max("rank_no") - 1).alias("group"), count("*").alias("owned"))
    )


def _reassign_groups(purchases: DataFrame, n_groups: int) -> DataFrame:
    """Reassign each user to the group with the highest leave-one-out purchase log-likelihood."""
    group_counts = _GroupPurchaseCounts(purchases, n_groups)

    def log_likelihood(group: int) -> Column:
        is_member = col("group").eqNullSafe(group).cast("int")
        return F.sum(
            col("weight") * log(group_counts.chance(group, not_counting=is_member))
        )

    log_likelihoods = (
        lookup(purchases, group_counts.products, "sku_id")
        .groupBy("user_id")
        .agg(
            array(*map(log_likelihood, range(n_groups))).alias("fits"),
            count("*").alias("owned"),
        )
    )
    best_group = array_position("fits", array_max("fits")).cast("int") - 1
    return materialize_to_parquet(
        log_likelihoods.select("user_id", best_group.alias("group"), "owned")
    )
