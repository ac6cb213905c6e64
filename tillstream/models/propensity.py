"""Propensity models for impression clicks, next-day device retention and buyer gender."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    lag,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from tillstream.functions.dates import DAY_MS, day_start_ms
from tillstream.functions.values import coalesce_zero
from tillstream.models.logistic import add_predicted_probability
from tillstream.operators.joins import lookup
from tillstream.schemas import MESSAGE_ID
from tillstream.sources.workspace import checkpoint_eagerly, materialize_to_parquet
from tillstream.warehouse.activity import entries, has_timestamp
from tillstream.warehouse.app_log import extract_impressions
from tillstream.warehouse.orders import deduplicate_headers

_POSITION_CAP = 10
_HOLDOUT_MODULUS = 5
_PRIOR_BUYERS = 2


def predict_click_probability(messages: DataFrame, first_scored_day: str) -> DataFrame:
    """Predict the click probability of each impression on or after ``first_scored_day``.

    The model is trained on earlier impressions and uses only features available at display time:
    the page, slot, position and item.
    """
    feature_cols = [
        "page_id",
        "display_type",
        "display_pos_id",
        "display_item",
        "place",
    ]
    passthrough_cols = [*MESSAGE_ID.names, "pos", "clicked"]
    impressions = materialize_to_parquet(
        extract_impressions(messages)
        .withColumn("place", least("pos", lit(_POSITION_CAP)).cast("string"))
        .select(*passthrough_cols, *feature_cols, "ts")
    )
    is_train = col("ts") < day_start_ms(first_scored_day)
    scored = add_predicted_probability(
        impressions.filter(~is_train),
        impressions.filter(is_train),
        feature_cols,
        "clicked",
        "click_chance",
        penalty=10,
    )
    return scored.select(*passthrough_cols, "click_chance")


def predict_return_probability(
    views: DataFrame, day: str, half_life_days: float = 14
) -> DataFrame:
    """Predict next-day return probability per device active on ``day``, with the actual outcome.

    All earlier days contribute features and training examples, with weights that decay
    exponentially according to ``half_life_days``. Days missing from the entire log do not count as
    inactivity.
    """
    scoring_day = day_start_ms(day) // DAY_MS
    visits = entries(views.filter(col("ts") < (scoring_day + 2) * DAY_MS))
    visits = visits.withColumn("day", floor(col("ts") / DAY_MS))
    activity = visits.groupBy("mid", "day").agg(count_distinct("ts").alias("visits"))
    device_window = Window.partitionBy("mid").orderBy("day")
    daily_decay = 0.5 ** (1 / half_life_days)
    weight = F.pow(daily_decay, scoring_day - col("day"))
    activity = lookup(
        activity,
        _compute_log_gaps(visits.filter(has_timestamp()), weight, daily_decay),
        "day",
    )

    def decayed_sum(value: Column) -> Column:
        return coalesce(
            try_divide(F.sum(value * weight).over(device_window), weight), value
        )

    tenure_days = col("day") - F.min("day").over(device_window) + 1
    gap_weight = try_divide(
        col("gaps") - F.min(coalesce_zero("gaps")).over(device_window), weight
    )
    decayed_days = (1 - F.pow(daily_decay, tenure_days)) / (
        1 - daily_decay
    ) - coalesce_zero(gap_weight)
    features = {
        "regularity": decayed_sum(lit(1)) / (decayed_days + 2),
        "visits_per_day": log(decayed_sum(col("visits")) / (decayed_days + 2)),
        "last_week": count("*").over(device_window.rangeBetween(-6, 0)) / 7,
        "day_before": count("*").over(device_window.rangeBetween(-1, -1)),
        "novelty": 1 / tenure_days,
    }
    returned = count("*").over(device_window.rangeBetween(1, 1)) > 0
    features_df = checkpoint_eagerly(
        activity.withColumns({**features, "returned": returned})
    )
    scoring_df = features_df.filter(col("day") == scoring_day)
    train_df = features_df.filter(col("day") < scoring_day)
    scored = add_predicted_probability(
        scoring_df, train_df, list(features), "returned", "return_chance", weight=weight
    )
    return scored.select("mid", "returned", "return_chance")


def _compute_log_gaps(
    visits: DataFrame, weight: Column, daily_decay: float
) -> DataFrame:
    """Return one row per logged ``day``; ``gaps`` sums the ``weight`` of earlier missing days."""
    day_window = Window.orderBy("day")
    elapsed_days = coalesce(col("day") - lag("day").over(day_window), lit(1))
    gap_weight = (
        weight * (daily_decay - F.pow(daily_decay, elapsed_days)) / (1 - daily_decay)
    )
    logged_days = visits.select("day").distinct().withColumn("skipped", gap_weight)
    return logged_days.select("day", F.sum("skipped").over(day_window).alias("gaps"))


def predict_gender(users: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Predict each known buyer's ``female_chance`` from other buyers of the same products.

    Every fifth user of known gender is held out in the ``test`` fold for evaluation. Features use
    leave-one-out target encoding, which excludes a training user's own purchases from the product
    counts so that the probabilities stay calibrated.
    """
    fold = (
        when(~col("gender").isin("F", "M").eqNullSafe(True), "unknown")
        .when(col("id") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    user_folds = users.select(col("id").alias("user_id"), "gender", fold.alias("fold"))
    orders = deduplicate_headers(headers, "user_id")
    purchases = lookup(lines.select("order_id", "sku_id"), orders, "order_id", "inner")
    purchases = purchases.select("user_id", "sku_id").distinct()
    purchases = materialize_to_parquet(
        lookup(purchases, user_folds, "user_id", "inner")
    )

    is_train = col("fold") == "train"
    is_female, is_male = (
        (is_train & (col("gender") == gender)).cast("int") for gender in ("F", "M")
    )
    gender_counts = purchases.groupBy("sku_id").agg(
        F.sum(is_female).alias("women"), F.sum(is_male).alias("men")
    )
    odds = (col("women") - is_female + _PRIOR_BUYERS) / (
        col("men") - is_male + _PRIOR_BUYERS
    )
    log_odds = coalesce_zero(log(odds))
    features = {
        "mean_lean": avg(log_odds),
        "weighted_lean": F.sum(log_odds) / sqrt(count("*")),
        "breadth": log(count("*")),
    }
    buyers = checkpoint_eagerly(
        lookup(purchases, gender_counts, "sku_id")
        .groupBy(col("user_id").alias("id"), "gender", "fold")
        .agg(*(value.alias(name) for name, value in features.items()))
    )
    train_df = buyers.filter(is_train).withColumn("female", col("gender") == "F")
    scored = add_predicted_probability(
        buyers, train_df, list(features), "female", "female_chance"
    )
    return scored.drop(*features)
