"""Audience reports: segmentation, retention, rolling reach and identity resolution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from tillstream.functions.dates import utc_date
from tillstream.functions.values import coalesce_label
from tillstream.operators.graphs import connected_components
from tillstream.operators.joins import lookup
from tillstream.schemas import STRING, build_schema
from tillstream.sources.tables import KeyedTable
from tillstream.sources.workspace import materialize_to_parquet
from tillstream.warehouse.activity import entries, has_timestamp, has_device
from tillstream.warehouse.dimensions import Dimensions

FACETS = {
    "channel": "channel",
    "brand": "brand",
    "is_new": "is_new",
    "province": "province_name",
    "gender": "user_gender",
}

# 2**15 HyperLogLog registers use at most 32 KB per day and give a standard error of 0.6%.
_SKETCH_LG_K = 15


def compute_hourly_coverage(
    daily_active: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Count devices per day and hour, and how many match the user and province dimensions."""
    for key, dim_df in (
        ("user_id", dimensions.users),
        ("province_id", dimensions.provinces),
    ):
        ids = dim_df.select(
            col("id").cast(STRING).alias(key), lit(1).alias(f"known_{key}")
        )
        daily_active = lookup(daily_active, ids, key)
    hourly_counts = daily_active.groupBy("dt", "hr").agg(
        count("*").alias("devices"),
        count("known_user_id").alias("known_users"),
        count("known_province_id").alias("known_provinces"),
    )
    return hourly_counts.withColumn(
        "day_total", F.sum("devices").over(Window.partitionBy("dt"))
    )


def compute_segment_shares(daily_active: DataFrame) -> DataFrame:
    """Compute daily device counts and shares per segment for each facet in :data:`FACETS`."""
    map_args = [
        arg
        for facet, name in FACETS.items()
        for arg in (lit(facet), coalesce_label(name))
    ]
    segments = (
        daily_active.select(
            "dt", explode(create_map(*map_args)).alias("facet", "segment")
        )
        .groupBy("dt", "facet", "segment")
        .agg(count("*").alias("devices"))
    )
    daily_total = F.sum("devices").over(Window.partitionBy("dt", "facet"))
    return segments.withColumn("share", col("devices") / daily_total)


def compute_retention(views: DataFrame) -> DataFrame:
    """Compute device retention after ``day_no`` days, with cohorts defined by first active date."""
    active_days = (
        entries(views.filter(has_timestamp()))
        .select("mid", utc_date("ts").alias("day"))
        .distinct()
    )
    cohorts = (
        active_days.withColumn(
            "first_day", F.min("day").over(Window.partitionBy("mid"))
        )
        .groupBy(
            col("first_day").cast(STRING).alias("cohort_dt"),
            datediff("day", "first_day").alias("day_no"),
        )
        .agg(count("*").alias("devices"))
        .withColumn(
            "cohort_size", F.max("devices").over(Window.partitionBy("cohort_dt"))
        )
    )
    return cohorts.withColumn("retention", col("devices") / col("cohort_size"))


def repair_new_flags(views: DataFrame) -> DataFrame:
    """Clear ``is_new`` where the device was seen on an earlier day, and mark the row ``repaired``.

    Only views flagged as new are joined; the others pass through without a shuffle.
    """
    first_seen = (
        views.filter(has_device() & has_timestamp())
        .groupBy("mid")
        .agg(F.min("ts").alias("first_ts"))
    )
    flagged_new = col("is_new").eqNullSafe("1")
    corrected = (
        lookup(views.filter(flagged_new), first_seen, "mid")
        .withColumn(
            "repaired", (utc_date("ts") > utc_date("first_ts")).eqNullSafe(True)
        )
        .withColumn("is_new", when(col("repaired"), "0").otherwise("1"))
        .drop("first_ts")
    )
    return (
        views.filter(~flagged_new)
        .withColumn("repaired", lit(False))
        .unionByName(corrected)
    )


def device_sketch_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of daily HyperLogLog (HLL) sketches of device IDs."""
    return KeyedTable(spark, path, build_schema(dt=STRING, sketch=BinaryType()), ["dt"])


def save_device_sketches(table: KeyedTable, views: DataFrame) -> None:
    """Merge devices from entry page views into the daily HLL sketches.

    Reprocessing the same views does not change the estimates.
    """
    # Hash the device ID because the sketch ignores empty strings.
    new_sketches = (
        entries(views.filter(has_timestamp()))
        .groupBy("dt")
        .agg(hll_sketch_agg(xxhash64("mid"), _SKETCH_LG_K).alias("sketch"))
    )
    table.recover()
    all_sketches = new_sketches.unionByName(table.read())
    table.upsert(
        all_sketches.groupBy("dt").agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_rolling_reach(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct devices over each trailing window size in ``window_days``.

    Return one row per date that has a sketch. Each window ends on and includes that date.
    """
    day_offsets = explode(sequence(lit(0), lit(max(window_days) - 1)))
    estimates = (
        hll_sketch_estimate(
            hll_union_agg(when(col("age") < days, col("sketch")))
        ).alias(f"devices_{days}d")
        for days in window_days
    )
    return (
        sketches.withColumn("age", day_offsets)
        .withColumn("dt", date_add(col("dt").try_cast("date"), col("age")).cast(STRING))
        .join(sketches.select("dt"), "dt", "left_semi")
        .groupBy("dt")
        .agg(*estimates)
    )


def find_device_clusters(views: DataFrame) -> DataFrame:
    """Assign each device to its connected component in the device-user graph."""
    links = materialize_to_parquet(
        views.filter(col("mid") != "")
        .select("mid", nullif("user_id", lit("")).alias("user_id"))
        .distinct()
    )
    # Represent each user by their minimum device ID (the anchor) so the graph has only devices.
    anchors = (
        links.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("mid").alias("anchor"))
    )
    edges = lookup(links, anchors, "user_id")
    components = connected_components(
        edges.select("anchor", "mid").toDF("source", "target")
    )
    anchored_user_count = count_if(col("anchor") == col("mid"))
    devices = edges.groupBy("mid").agg(anchored_user_count.alias("users"))
    devices = materialize_to_parquet(
        lookup(devices, components.withColumnRenamed("node", "mid"), "mid").withColumn(
            "component", coalesce("component", "mid")
        )
    )
    clusters = devices.groupBy("component").agg(
        F.min("mid").alias("cluster_mid"),
        count("*").alias("cluster_devices"),
        F.sum("users").alias("cluster_users"),
    )
    return lookup(devices.select("mid", "component"), clusters, "component").drop(
        "component"
    )
