"""Sales reports: revenue, best sellers, channel attribution, buyer metrics and basket analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bitwise_not,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    max_by,
    size,
    struct,
    try_divide,
    try_subtract,
    when,
)

from tillstream.functions.dates import DAY_MS, text_ms, utc_day
from tillstream.functions.values import coalesce_label, total
from tillstream.operators.baskets import (
    find_frequent_itemsets,
    find_top_cooccurring_items,
)
from tillstream.operators.joins import as_of_join, lookup
from tillstream.operators.ordered import running_sum, add_running_aggregates
from tillstream.operators.ranking import top_per_group
from tillstream.operators.shape import single_row_frame
from tillstream.schemas import STRING
from tillstream.sources.workspace import checkpoint_eagerly, materialize_to_parquet
from tillstream.warehouse.activity import has_timestamp, is_entry
from tillstream.warehouse.orders import get_orders_for_days, get_order_lines_for_days

ALL_LABEL = "(all)"
SCORE_LEVELS = 5


def compute_revenue_rollup(headers: DataFrame, provinces: DataFrame) -> DataFrame:
    """Roll up orders, distinct buyers and revenue by day and province.

    The result includes subtotals for each dimension and a grand total.
    """
    group_columns = ["create_date", "province"]
    buyer_totals = (
        get_orders_for_days(headers, "province_id", "user_id", "total_amount")
        .withColumn("province", coalesce_label(col("province_id").cast(STRING)))
        .groupBy(*group_columns, "user_id")
        .agg(count("*").alias("order_count"), F.sum("total_amount").alias("amount"))
    )
    for column in group_columns:
        buyer_totals = buyer_totals.withColumn(
            column, explode(array(column, lit(ALL_LABEL)))
        )
    grand_total_placeholder = single_row_frame(
        headers.sparkSession, *(lit(ALL_LABEL).alias(name) for name in group_columns)
    )
    rollup = (
        buyer_totals.unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy(*group_columns)
        .agg(
            total("order_count").alias("order_count"),
            count_distinct("user_id").alias("buyers"),
            total("amount").alias("amount"),
        )
    )
    province_names = provinces.select(col("id").cast(STRING), "name").toDF(
        "province", "province_name"
    )
    return lookup(rollup, province_names, "province").select(
        "create_date", "province", "province_name", "order_count", "buyers", "amount"
    )


def get_best_sellers(headers: DataFrame, lines: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` products by revenue per day and province, with their latest name."""
    group_columns = ["create_date", "province_id"]
    order_lines = get_order_lines_for_days(
        headers.filter(col("province_id").isNotNull()),
        lines.filter(col("sku_id").isNotNull()),
        header_columns=["province_id"],
        line_columns=["sku_id", "sku_name", "sku_num", "split_total_amount"],
    )
    product_sales = order_lines.groupBy(*group_columns, "sku_id").agg(
        max_by("sku_name", "detail_id").alias("sku_name"),
        total("sku_num").alias("units"),
        total("split_total_amount").alias("amount"),
    )
    return top_per_group(
        product_sales, group_columns, [desc("amount"), "sku_id"], k
    ).select(*group_columns, "rank_no", "sku_id", "sku_name", "units", "amount")


def attribute_orders_to_channels(
    headers: DataFrame, views: DataFrame, lookback_ms: int = DAY_MS
) -> DataFrame:
    """Attribute each order to its buyer's last app entry in the preceding ``lookback_ms``, if any."""
    orders = get_orders_for_days(
        headers, "user_id", "total_amount", "create_time"
    ).select(
        "order_id",
        col("user_id").cast(STRING),
        "total_amount",
        text_ms("create_time").alias("created_ms"),
    )
    # Reverse the arrival order so that timestamp ties resolve to the entry that arrived first.
    attributed = as_of_join(
        orders,
        views.filter(is_entry()),
        on="user_id",
        row_time=struct(col("created_ms").alias("ts"), lit(2**63 - 1).alias("turn")),
        version_time=struct("ts", bitwise_not("arrival_no").alias("turn")),
        values=["ts", "arrival_no", "channel", "page_id"],
        row_id=["order_id"],
    )
    lead_ms = try_subtract("created_ms", "ts")
    entry_columns = {
        "arrival_no": col("arrival_no"),
        "channel": col("channel"),
        "landing_page": col("page_id"),
        "lead_ms": lead_ms,
    }
    attribution_columns = (
        when(lead_ms <= lookback_ms, value).alias(name)
        for name, value in entry_columns.items()
    )
    return attributed.select("order_id", "total_amount", *attribution_columns)


def compute_daily_conversion(views: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute daily active users, buyers, converted users, conversion rate and converted revenue.

    A user counts as converted if they were both active and a buyer on that day.
    """
    view_events = views.filter(has_timestamp() & (col("user_id") != "")).select(
        utc_day("ts").alias("dt"), "user_id", lit(False).alias("is_order")
    )
    order_events = get_orders_for_days(
        headers.filter(col("user_id").isNotNull()), "user_id", "total_amount"
    )
    order_events = order_events.select(
        col("create_date").alias("dt"),
        col("user_id").cast(STRING),
        lit(True).alias("is_order"),
        "total_amount",
    )
    daily_users = (
        view_events.unionByName(order_events, allowMissingColumns=True)
        .groupBy("dt", "user_id")
        .agg(
            bool_or(~col("is_order")).alias("active"),
            bool_or("is_order").alias("bought"),
            F.sum("total_amount").alias("spent"),
        )
    )
    is_converted = col("active") & col("bought")
    return daily_users.groupBy("dt").agg(
        count_if("active").alias("active_users"),
        count_if("bought").alias("buyers"),
        count_if(is_converted).alias("converted"),
        try_divide(count_if(is_converted), count_if("active")).alias("conversion"),
        total(when(is_converted, col("spent"))).alias("converted_amount"),
    )


def build_buyer_profiles(headers: DataFrame) -> DataFrame:
    """Return each buyer's order count, total spend and recency.

    Recency is the number of days from the buyer's last order to the latest order of any buyer.
    """
    buyers = checkpoint_eagerly(
        get_orders_for_days(
            headers.filter(col("user_id").isNotNull()), "user_id", "total_amount"
        )
        .groupBy("user_id")
        .agg(
            F.max(col("create_date").cast("date")).alias("last_day"),
            count("*").alias("order_count"),
            total("total_amount").alias("amount"),
        )
    )
    recency = datediff(buyers.agg(F.max("last_day")).scalar(), "last_day")
    return buyers.select(
        "user_id", recency.alias("recency_days"), "order_count", "amount"
    )


def compute_rfm_scores(headers: DataFrame) -> DataFrame:
    """Return buyer profiles with recency, frequency and monetary quintile scores from 1 to 5.

    A score depends only on how many buyers rank strictly lower, so ties get the same score. The
    exact quintile thresholds are computed first; they fit in a single row.
    """
    buyers = build_buyer_profiles(headers)
    measures = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "amount_score": col("amount"),
    }
    histogram = (
        buyers.withColumns(measures)
        .unpivot([], list(measures), "measure", "merit")
        .groupBy("measure", "merit")
        .agg(count("*").alias("buyers"))
    )
    ranked = add_running_aggregates(
        histogram, ["measure"], ["merit"], no_better=running_sum("buyers")
    )
    lower_count = col("no_better") - col("buyers")
    buyer_count = buyers.count()

    def compute_thresholds(measure: str) -> Column:
        level_conditions = (
            lower_count * SCORE_LEVELS >= level * buyer_count
            for level in range(1, SCORE_LEVELS)
        )
        is_measure = col("measure") == measure
        return array(
            *(
                F.min(when(is_measure & condition, col("merit")))
                for condition in level_conditions
            )
        ).alias(measure)

    def compute_score(measure: str) -> Column:
        threshold_checks = (
            measures[measure] >= col("steps")[measure][i]
            for i in range(SCORE_LEVELS - 1)
        )
        return (
            1 + sum(check.eqNullSafe(True).cast("int") for check in threshold_checks)
        ).alias(measure)

    thresholds = ranked.agg(struct(*map(compute_thresholds, measures))).scalar()
    return buyers.withColumn("steps", thresholds).select(
        *buyers.columns, *map(compute_score, measures)
    )


def _build_baskets(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (order, product) pairs and the number of orders they cover."""
    items = materialize_to_parquet(
        lines.select("order_id", "sku_id").dropna().distinct().toDF("basket", "item")
    )
    return items, items.select("basket").distinct().count()


def find_products_bought_together(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` co-purchased products for each product, with confidence and lift."""
    items, basket_count = _build_baskets(lines)
    item_counts = items.groupBy("item").agg(count("*").alias("holders"))
    pairs = lookup(find_top_cooccurring_items(items, k), item_counts, "item")
    pairs = lookup(pairs, item_counts.toDF("partner", "partner_holders"), "partner")
    confidence = col("together") / col("holders")
    return pairs.select(
        col("item").alias("sku_id"),
        "rank_no",
        col("partner").alias("other_sku_id"),
        "together",
        confidence.alias("confidence"),
        (confidence * basket_count / col("partner_holders")).alias("lift"),
    )


def find_frequent_bundles(
    lines: DataFrame, min_baskets: int = 5, support_denominator: int = 2000
) -> DataFrame:
    """Return all frequent itemsets of two or more products.

    An itemset must appear in at least ``min_baskets`` orders and have a support of at least
    ``1 / support_denominator``.
    """
    items, basket_count = _build_baskets(lines)
    itemsets = find_frequent_itemsets(
        items, max(min_baskets, -(-basket_count // support_denominator))
    )
    return itemsets.filter(size("items") > 1).select(
        array_join(col("items").cast("array<string>"), ",").alias("sku_ids"),
        size("items").alias("set_size"),
        "baskets",
        try_divide("baskets", lit(basket_count)).alias("support"),
    )
