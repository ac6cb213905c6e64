"""Clickstream reports: visits, page transitions, the conversion funnel and popular products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    percentile_approx,
    size,
    sort_array,
    struct,
    when,
)

from tillstream.functions.dates import MINUTE_MS, floor_ms, utc_day
from tillstream.functions.json_text import may_contain_string
from tillstream.functions.values import coalesce_label
from tillstream.operators.graphs import compute_absorption_probability, page_rank
from tillstream.operators.joins import lookup
from tillstream.operators.ordered import (
    running_first,
    following,
    previous_non_null,
    running_sum,
    add_running_aggregates,
)
from tillstream.sources.workspace import checkpoint_eagerly, materialize_to_parquet
from tillstream.warehouse import app_log
from tillstream.warehouse.activity import (
    has_timestamp,
    has_device,
    is_entry,
    deduplicate_views,
)

FUNNEL_STEPS = ("product", "cart", "checkout", "payment")
SESSION_GAP_MS = 30 * MINUTE_MS

_VIEW_ORDER = ["ts", "arrival_no"]


def summarize_visits(views: DataFrame) -> DataFrame:
    """Sessionize page views into one row per visit.

    A visit starts at a device's first view and at each of its app entries.
    """
    entry_flag = is_entry().cast("long").alias("entry")
    valid_views = deduplicate_views(
        views.filter(has_device() & has_timestamp())
    ).select("mid", *_VIEW_ORDER, "channel", "page_id", "during_time", entry_flag)
    with_entry_counts = add_running_aggregates(
        valid_views,
        ["mid"],
        _VIEW_ORDER,
        entries=running_sum("entry"),
        opened_by_entry=running_first("entry"),
    )
    visit_no = col("entries") + 1 - col("opened_by_entry")
    sort_key = struct(*_VIEW_ORDER)
    return with_entry_counts.groupBy("mid", visit_no.alias("visit_no")).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        min_by("channel", sort_key).alias("channel"),
        min_by("page_id", sort_key).alias("landing_page"),
        max_by("page_id", sort_key).alias("exit_page"),
        count("*").alias("views"),
        F.sum("during_time").alias("dwell_ms"),
        (count("*") == 1).alias("bounced"),
    )


def compute_page_transitions(views: DataFrame) -> DataFrame:
    """Count page-to-page transitions, with their share of the source page's outgoing total."""
    transitions = checkpoint_eagerly(
        deduplicate_views(views)
        .groupBy(
            coalesce_label("last_page_id", "(entry)").alias("from_page"),
            coalesce_label("page_id").alias("to_page"),
        )
        .agg(count("*").alias("views"), count_distinct("mid").alias("devices"))
    )
    outgoing_totals = transitions.groupBy("from_page").agg(
        F.sum("views").alias("leaving")
    )
    return lookup(transitions, outgoing_totals, "from_page").select(
        *transitions.columns, (col("views") / col("leaving")).alias("share")
    )


def compute_funnel(
    views: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS
) -> DataFrame:
    """Count the devices per day that reach each of ``steps`` in order, at strictly increasing times.

    A device's views for a whole day are never collected into one group. Each minute is reduced to
    a small transition table from start stage to end stage, and the daily result is the composition
    of at most 1,440 such tables.
    """
    step_no = array_position(lit(list(steps)), col("page_id")).cast("int")
    # Sort later steps first on timestamp ties, so simultaneous views advance at most one stage.
    step_event = when(step_no > 0, struct("ts", (-step_no).alias("minus_step")))

    def advance_stage(stage: Column, event: Column) -> Column:
        return when(-event["minus_step"] == stage + 1, stage + 1).otherwise(stage)

    transition_table = array(
        *(
            aggregate("seen", lit(start_stage), advance_stage)
            for start_stage in range(len(steps) + 1)
        )
    )
    events_by_minute = (
        views.filter(has_device() & has_timestamp())
        .groupBy("mid", floor_ms("ts", MINUTE_MS).alias("minute"))
        .agg(sort_array(collect_set(step_event)).alias("seen"))
    )
    minute_transitions = when(
        size("seen") > 0, struct("minute", transition_table.alias("leads_to"))
    )
    final_stage = aggregate(
        sort_array(collect_list(minute_transitions)),
        lit(0),
        lambda stage, minute: get(minute["leads_to"], stage),
    )
    return (
        events_by_minute.groupBy(utc_day("minute").alias("dt"), "mid")
        .agg(final_stage.alias("stage"))
        .groupBy("dt")
        .agg(
            count("*").alias("devices"),
            *(
                count_if(col("stage") >= stage).alias(f"reached_{name}")
                for stage, name in enumerate(steps, start=1)
            ),
        )
    )


def estimate_dwell_quantiles(views: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 dwell time per day and page, with at most 0.05% rank error."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "during_time", [percent / 100 for percent in percentiles], 2000
    )
    return (
        views.filter(has_timestamp() & (col("during_time") > 0))
        .groupBy(utc_day("ts").alias("dt"), coalesce_label("page_id").alias("page_id"))
        .agg(
            count("*").alias("views"),
            *(
                estimates[i].alias(f"p{percent}_ms")
                for i, percent in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitter_products(views: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find each day's most viewed products using a frequent-items sketch.

    The result includes every product with at least ``min_share`` of the day's product views, and
    none with less than half of that. Each task keeps one sketch per day, whose error is far below
    the ``min_share / 4`` margin between the threshold and either bound.
    """
    threshold = 0.75 * min_share
    sketch = expr(
        f"approx_top_k(page_item, {int(2 / min_share)}, {int(30 / min_share)})"
    )
    is_product = (col("page_item_type") == "sku_id") & col("page_item").isNotNull()
    return (
        views.filter(is_product & has_timestamp())
        .groupBy(utc_day("ts").alias("dt"))
        .agg(sketch.alias("leaders"), count("*").alias("day_views"))
        .select("dt", inline("leaders").alias("page_item", "views"), "day_views")
        .filter(col("views") >= threshold * col("day_views"))
    )


def compute_product_centrality(views: DataFrame) -> DataFrame:
    """Compute each product's PageRank in the graph of transitions between product pages."""
    is_product = (col("page_id") == "product") & col("page_item").isNotNull()
    product_views = views.filter(is_product & has_device() & has_timestamp()).select(
        "mid", "ts", "page_item"
    )
    sort_columns = ["ts", "page_item"]
    product_views = add_running_aggregates(
        product_views.distinct(),
        ["mid"],
        sort_columns,
        before=previous_non_null(struct(*sort_columns)),
    )
    is_transition = (col("before.page_item") != col("page_item")) & (
        col("ts") - col("before.ts") <= SESSION_GAP_MS
    )
    edges = materialize_to_parquet(
        product_views.groupBy(
            when(is_transition, col("before.page_item")).alias("source"),
            col("page_item").alias("target"),
        ).agg(count_if(is_transition).alias("weight"))
    )
    nodes = edges.groupBy("target").sum("weight").toDF("node", "in_weight")
    scores = page_rank(nodes, edges.filter(col("source").isNotNull()))
    return scores.join(nodes, "node").withColumnRenamed("node", "page_item")


def compute_conversion_probability(
    views: DataFrame, goal: str = FUNNEL_STEPS[-1]
) -> DataFrame:
    """Compute the probability of reaching ``goal`` from each page and individual product page."""
    state = concat_ws(
        ":", "page_id", when(col("page_id") == "product", col("page_item"))
    )
    valid_views = deduplicate_views(
        views.filter(has_device() & has_timestamp() & col("page_id").isNotNull())
    )
    view_states = valid_views.select(
        "mid", *_VIEW_ORDER, state.alias("source"), is_entry().alias("is_entry")
    )
    view_states = add_running_aggregates(
        view_states, ["mid"], _VIEW_ORDER, after=following(struct("source", "is_entry"))
    )
    next_state = when(~col("after.is_entry"), col("after.source"))
    transitions = materialize_to_parquet(
        view_states.groupBy("source", next_state)
        .count()
        .toDF("source", "target", "weight")
    )
    view_counts = transitions.groupBy("source").sum("weight").toDF("node", "views")
    probabilities = compute_absorption_probability(transitions, goal)
    return view_counts.join(probabilities, "node").withColumnRenamed(
        "node", "page_state"
    )


def find_abandoned_cart_items(messages: DataFrame) -> DataFrame:
    """Return the items each device added to its cart with no later removal or payment page view."""
    records = app_log.parse_candidate_records(messages, "actions", "page")
    item_actions = app_log.actions(records).filter(
        col("action_item").isNotNull() & has_device()
    )
    last_added_ts, last_removed_ts = (
        F.max(when(col("action_id") == action, col("action_ts")))
        for action in ("cart_add", "cart_remove")
    )
    cart_items = item_actions.groupBy("mid", col("action_item").alias("item")).agg(
        last_added_ts.alias("added_ts"), last_removed_ts.alias("removed_ts")
    )
    payment_candidates = messages.filter(may_contain_string("msg_value", "payment"))
    payments = (
        app_log.pages(app_log.parse_candidate_records(payment_candidates, "page"))
        .filter(col("page_id") == "payment")
        .groupBy("mid")
        .agg(F.max("ts").alias("paid_ts"))
    )
    return (
        lookup(cart_items, payments, "mid")
        .filter(col("added_ts") > greatest("removed_ts", "paid_ts", lit(0)))
        .select("mid", "item", "added_ts")
    )
