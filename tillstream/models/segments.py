"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop, struct

from tillstream.sources.workspace import cached


def segment_buyers(
    profiles: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Add a k-means ``segment`` to buyer profiles, using the lowest-cost of ``num_runs`` models.

    Order counts and amounts are log-transformed, and all three features are standardised.
    """
    features = [
        F.col("recency_days").cast("double"),
        log1p("order_count"),
        log1p(greatest(F.col("amount").cast("double"), lit(0.0))),
    ]
    stats = profiles.agg(
        *(struct(avg(col), stddev_pop(col)) for col in features)
    ).first()
    scaled = [
        (col - mean) / stddev for col, (mean, stddev) in zip(features, stats) if stddev
    ]
    if not scaled:
        return profiles.withColumn("segment", lit(0))

    scaled_profiles = profiles.withColumn("point", array(*scaled))
    feature_vector = array_to_vector(F.col("point")).alias("features")
    k_means = KMeans(
        k=num_segments, weightCol="count", predictionCol="segment", maxIter=50, tol=0.02
    )
    with cached(
        scaled_profiles.groupBy("point").count().select(feature_vector, "count")
    ) as points:
        models = [k_means.setSeed(seed).fit(points) for seed in range(num_runs)]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_profiles.select("*", feature_vector)).select(
        *profiles.columns, "segment"
    )
