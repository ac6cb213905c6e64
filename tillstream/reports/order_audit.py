"""Order audits: unmatched records, join delays, amount mismatches, status changes, net revenue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from tillstream.functions.dates import extract_day
from tillstream.functions.values import coalesce_label, coalesce_zero, total
from tillstream.operators.joins import lookup
from tillstream.operators.ordered import previous_non_null, add_running_aggregates
from tillstream.operators.ranking import last_per_key
from tillstream.schemas import ORDER_HEADER, select_fields
from tillstream.sources.workspace import checkpoint_eagerly
from tillstream.warehouse.changes import ARRIVAL_ORDER, DELETE, parse_keyed_changes
from tillstream.warehouse.orders import (
    HEADER_TABLE,
    deduplicate_headers,
    deduplicate_lines,
)

# Upper bounds of the join delay buckets, from one micro-batch to three days.
WAIT_LIMITS_S = (5, 60, 600, 3600, 6 * 3600, 24 * 3600, 72 * 3600)

# Order statuses that do and do not count towards net revenue.
REVENUE_STATUSES = ("paid", "shipped", "completed")
NON_REVENUE_STATUSES = ("unpaid", "cancelled", "refunded")


def compute_match_status(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Label each line ``matched`` or ``line_only``, and each header without lines ``header_only``.

    The full outer join is built from a left join and an anti join, because Spark cannot split
    skewed keys in a full outer join.
    """
    orders = deduplicate_headers(headers, "total_amount")
    labeled_lines = lookup(
        deduplicate_lines(lines, "split_total_amount"),
        orders.withColumn("match_status", lit("matched")),
        "order_id",
    ).withColumn("match_status", coalesce_label("match_status", "line_only"))
    unmatched_headers = orders.join(
        lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    return labeled_lines.unionByName(
        unmatched_headers.withColumn("match_status", lit("header_only")),
        allowMissingColumns=True,
    ).select(
        "order_id", "detail_id", "match_status", "total_amount", "split_total_amount"
    )


def find_amount_mismatches(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each header amount that does not reconcile exactly with the order's line totals."""
    line_amounts = {
        "original_total_amount": col("order_price") * col("sku_num"),
        "activity_reduce_amount": col("split_activity_amount"),
        "coupon_reduce_amount": col("split_coupon_amount"),
        "total_amount": col("split_total_amount"),
    }
    line_totals = (
        deduplicate_lines(lines.withColumns(line_amounts), *line_amounts)
        .groupBy("order_id")
        .agg(struct(*(total(name).alias(name) for name in line_amounts)).alias("lines"))
    )
    expected = {name: col("lines")[name] for name in line_amounts}
    expected["total_amount"] += coalesce_zero("feight_fee") - coalesce_zero(
        "feight_fee_reduce"
    )
    comparisons = (
        struct(
            lit(name).alias("field_name"),
            coalesce_zero(name).alias("header_value"),
            value.alias("expected_value"),
        )
        for name, value in expected.items()
    )
    return (
        deduplicate_headers(headers, *line_amounts, "feight_fee", "feight_fee_reduce")
        .join(line_totals, "order_id")
        .select("order_id", inline(array(*comparisons)))
        .withColumn("difference", col("header_value") - col("expected_value"))
        .filter(col("difference") != 0)
    )


def summarize_status_transitions(messages: DataFrame) -> DataFrame:
    """Count order status transitions, with the mean and max time spent in the previous status."""
    status = when(col("op") == DELETE, "(deleted)").otherwise(
        coalesce_label("order_status")
    )
    changes = parse_keyed_changes(
        messages, HEADER_TABLE, select_fields(ORDER_HEADER, "id", "order_status")
    )
    changes = checkpoint_eagerly(
        changes.select("id", *ARRIVAL_ORDER, status.alias("to_status"))
    )
    transitions = add_running_aggregates(
        changes, ["id"], ARRIVAL_ORDER, from_status=previous_non_null("to_status")
    ).filter(~col("to_status").eqNullSafe(col("from_status")))
    transitions = add_running_aggregates(
        transitions, ["id"], ARRIVAL_ORDER, since=previous_non_null("arrived_at")
    )
    duration_ms = unix_millis("arrived_at") - unix_millis("since")
    return (
        transitions.filter(col("from_status").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("transitions"),
            count_distinct("id").alias("order_count"),
            avg(duration_ms).alias("mean_ms"),
            F.max(duration_ms).alias("max_ms"),
        )
    )


def summarize_join_delays(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Bucket lines and revenue by how long a stream-stream join must wait to match them.

    ``within_s`` is the bucket's upper bound in seconds, or null beyond the largest bound.
    ``paired_share`` is the cumulative share of matched lines up to each bound.
    """
    header_arrivals = deduplicate_headers(headers, "arrived_at").withColumnRenamed(
        "arrived_at", "header_at"
    )
    line_arrivals = deduplicate_lines(lines, "arrived_at", "split_total_amount")
    delay_us = unix_micros("arrived_at") - unix_micros("header_at")
    delay_bucket = coalesce(
        *(when(F.abs(delay_us) <= limit * 10**6, limit) for limit in WAIT_LIMITS_S)
    )
    histogram = (
        lookup(line_arrivals, header_arrivals, "order_id", "inner")
        .groupBy(delay_bucket.alias("within_s"))
        .agg(
            count("*").alias("line_count"),
            count_if(delay_us < 0).alias("line_first"),
            total("split_total_amount").alias("amount"),
        )
    )
    # Unpartitioned windows are safe here: there is only one row per bucket.
    cumulative_count = F.sum("line_count").over(
        Window.orderBy(asc_nulls_last("within_s"))
    )
    return histogram.withColumn(
        "paired_share",
        cumulative_count / F.sum("line_count").over(Window.partitionBy()),
    )


def compute_net_revenue(messages: DataFrame) -> DataFrame:
    """Compute gross order value and net revenue per creation date from each order's latest status.

    The wide order table is built from inserts, so it also counts orders that were never paid.
    """
    fields = select_fields(
        ORDER_HEADER, "id", "order_status", "total_amount", "create_time"
    )
    latest_changes = last_per_key(
        parse_keyed_changes(messages, HEADER_TABLE, fields), ["id"], ARRIVAL_ORDER
    )
    status_groups = {
        "earned": REVENUE_STATUSES,
        **{status: [status] for status in NON_REVENUE_STATUSES},
    }
    amounts = (
        total(when(col("order_status").isin(*statuses), col("total_amount"))).alias(
            name
        )
        for name, statuses in status_groups.items()
    )
    return (
        latest_changes.filter(col("op") != DELETE)
        .groupBy(coalesce_label(extract_day("create_time")).alias("create_date"))
        .agg(
            count("*").alias("order_count"),
            total("total_amount").alias("ordered"),
            *amounts
        )
    )
