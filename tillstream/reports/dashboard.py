"""The dashboard's questions: active devices by hour, and sales of the products matching a text.

Each function checks its parameters before any job starts. It takes either a stored table, of which
it opens only the days asked for, or a DataFrame with the columns that it needs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

from tillstream.functions.dates import parse_day, previous_day
from tillstream.functions.text import rounded_score_desc, highlight, matches_all
from tillstream.functions.values import coalesce_label, coalesce_zero, total
from tillstream.operators.ordered import running_count, add_running_aggregates
from tillstream.operators.ranking import paginate, top_rows
from tillstream.operators.search import score_matching_documents
from tillstream.operators.shape import single_row_frame
from tillstream.sources.tables import KeyedTable

# The labels that the dashboard shows; an age band runs from its first age up to the next band's.
GENDER_LABELS = {"F": "女", "M": "男"}
AGE_BANDS = {0: "20岁以下", 20: "20到29岁", 30: "30岁以上"}

DETAIL_COLUMNS = [
    "create_time",
    "order_price",
    "province_name",
    "sku_name",
    "sku_num",
    "total_amount",
    "user_age",
    "user_gender",
]
DEFAULT_PAGE_SIZE = 20
DEFAULT_BUCKETS = 100


@dataclass(frozen=True)
class SearchPage:
    """One page of ``hits``, and a one-row ``total`` that is there even if the page is empty."""

    hits: DataFrame
    total: DataFrame


def _filter_by_days(
    rows: DataFrame | KeyedTable, day_column: str, *days: str
) -> DataFrame:
    days = [str(parse_day(day)) for day in days]
    if isinstance(rows, KeyedTable):
        return rows.read(days)
    return rows.filter(col(day_column).isin(days))


def count_active_devices(daily_active: DataFrame | KeyedTable, day: str) -> DataFrame:
    """A day's devices in total (``dauTotal``) and by hour (``dauTd``).

    The series ``dauYd`` has the hours of the day before. Hours without devices are absent.
    """
    today = str(parse_day(day))
    yesterday = str(previous_day(day))
    whole_day = struct(lit("dauTotal").alias("series"), lit("all").alias("hr"))
    hour_today, hour_yesterday = (
        struct(lit(series).alias("series"), "hr") for series in ("dauTd", "dauYd")
    )
    counts_in = when(col("dt") == today, array(whole_day, hour_today)).otherwise(
        array(hour_yesterday)
    )
    counted = _filter_by_days(daily_active, "dt", today, yesterday).select(
        inline(counts_in), lit(1).alias("devices")
    )
    even_if_none = single_row_frame(
        counted.sparkSession, inline(array(whole_day)), lit(0)
    )
    return (
        counted.union(even_if_none)
        .groupBy("series", "hr")
        .agg(F.sum("devices").alias("devices"))
    )


def _filter_matching_lines(
    lines: DataFrame | KeyedTable, text: str, day: str
) -> DataFrame:
    return _filter_by_days(lines, "create_date", day).filter(
        matches_all("sku_name", text)
    )


def _aggregate_sales_by(matches: DataFrame, field: str) -> DataFrame:
    return (
        matches.filter(col(field).isNotNull())
        .groupBy(field)
        .agg(
            count("*").alias("line_count"), total("split_total_amount").alias("amount")
        )
    )


def get_item_sales(
    lines: DataFrame | KeyedTable, text: str, day: str, by: str
) -> DataFrame:
    """A day's sales of the products whose name holds every token of ``text``, by age or gender."""
    if by not in ("age", "gender"):
        raise ValueError(f"sales can be grouped by 'age' or 'gender', not by {by!r}")
    sales = _aggregate_sales_by(_filter_matching_lines(lines, text, day), f"user_{by}")
    if by == "age":
        return _aggregate_by_age_band(sales)
    gender = col("user_gender")
    named = sales.select(gender.alias("gender"), gender.alias("name"), "amount")
    return named.replace(GENDER_LABELS, subset=["name"])


def _age_band_number() -> Column:
    """The place of the buyer's age band, from 1; null for an unknown age."""
    return sum((col("user_age") >= first_age).cast("int") for first_age in AGE_BANDS)


def _aggregate_by_age_band(sales: DataFrame) -> DataFrame:
    """All bands, empty ones with 0, or none at all if there were no sales."""
    bands = (
        struct(
            lit(number).alias("band_no"),
            lit(label).alias("name"),
            total(when(_age_band_number() == number, col("amount"))).alias("amount"),
        )
        for number, label in enumerate(AGE_BANDS.values(), start=1)
    )
    summed = sales.agg(when(count("*") > 0, array(*bands)).alias("bands"))
    return summed.select(inline("bands"))


def get_item_sales_history(lines: DataFrame, text: str) -> DataFrame:
    """Every day's sales of the products matching ``text``, by gender and age band together.

    Unknown genders and ages are groups of their own, so a day's rows add up to its sales.
    """
    band = try_element_at(lit(list(AGE_BANDS.values())), _age_band_number())
    buyers = coalesce_label("user_gender").alias("gender"), coalesce_label(band).alias(
        "age_band"
    )
    return (
        lines.filter(matches_all("sku_name", text))
        .groupBy("create_date", *buyers)
        .agg(
            count("*").alias("line_count"), total("split_total_amount").alias("amount")
        )
    )


def get_item_sales_buckets(
    lines: DataFrame | KeyedTable,
    text: str,
    day: str,
    field: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """A day's sales of matching products for the values of ``field`` that have the most lines."""
    if field not in lines.schema.names:
        raise ValueError(f"order lines have no field {field!r}")
    sales = _aggregate_sales_by(_filter_matching_lines(lines, text, day), field)
    return top_rows(sales, [desc("line_count"), field], buckets).select(
        "rank_no", *sales.columns
    )


def search_item_details(
    wide: DataFrame | KeyedTable,
    text: str,
    day: str,
    page_no: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> SearchPage:
    """One page of a day's matching order lines, best match first, with the match highlighted.

    The hits have ``hit_no``, ``total`` and ``score`` beside the columns of ``wide``.
    """
    matches = score_matching_documents(
        _filter_by_days(wide, "create_date", day), "sku_name", text
    )
    page = paginate(
        matches,
        [rounded_score_desc("score"), "detail_id"],
        page_no,
        page_size,
        "hit_no",
    )
    hits = page.withColumn("sku_name", highlight("sku_name", text))
    return SearchPage(
        hits, _filter_matching_lines(wide, text, day).agg(count("*").alias("total"))
    )


def paginate_item_details(
    lines: DataFrame, text: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """All matching lines, highlighted and numbered into pages per day, largest amount first."""
    if page_size < 1:
        raise ValueError(f"a page cannot have {page_size} rows")
    amount = coalesce_zero("split_total_amount")
    matches = lines.filter(matches_all("sku_name", text)).withColumn(
        "descending", -amount
    )
    numbered = add_running_aggregates(
        matches,
        ["create_date"],
        ["descending", "detail_id"],
        hit_no=running_count(),
        from_end=running_count(backwards=True),
    )
    return numbered.select(
        "detail_id",
        "create_date",
        "hit_no",
        ceil(col("hit_no") / page_size).alias("page_no"),
        (col("hit_no") + col("from_end") - 1).alias("total"),
        highlight("sku_name", text).alias("sku_name"),
        amount.alias("split_total_amount"),
    )


def build_daily_overview(
    stage_counts: DataFrame, daily_active: DataFrame, wide: DataFrame
) -> DataFrame:
    """Per day: the views and entries that were read, the active devices, and the sales."""
    views = stage_counts.groupBy("dt").agg(
        *(F.sum(stage).alias(stage) for stage in ("page_views", "entry_pages"))
    )
    devices = daily_active.groupBy("dt").agg(
        count("*").alias("devices"),
        count_if(col("user_gender") == "F").alias("female_devices"),
        count_if(col("user_gender") == "M").alias("male_devices"),
    )
    sales = wide.groupBy(col("create_date").alias("dt")).agg(
        count_distinct("order_id").alias("order_count"),
        count("*").alias("line_count"),
        total("split_total_amount").alias("amount"),
    )
    return views.join(devices, "dt", "full").join(sales, "dt", "full").fillna(0)
