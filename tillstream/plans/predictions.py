"""Plans that train models on the tables. Each returns predictions alongside actual outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.models import propensity, seasonality
from tillstream.models.recommendations import recommend
from tillstream.models.segments import segment_buyers
from tillstream.operators.shape import cast_money_to_double
from tillstream.plans.defaults import REPORT_DAY
from tillstream.reports.sales import build_buyer_profiles
from tillstream.sources.catalog import read_orders, read_table, read_topic


def display_click_model(
    spark: SparkSession, data_dir: str, first_scored_day: str = "2024-01-22"
) -> DataFrame:
    """Train on impressions before `first_scored_day` and predict click probability for the rest."""
    return propensity.predict_click_probability(
        read_topic(spark, data_dir, "log_messages"), first_scored_day
    )


def next_day_return_model(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Predict the next-day retention probability for each device active on `day`."""
    return propensity.predict_return_probability(
        read_table(spark, data_dir, "page_log"), day
    )


def gender_from_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's gender from purchases to impute missing values in the gender report."""
    users = read_table(spark, data_dir, "user_info")
    return propensity.predict_gender(users, *read_orders(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, before_day: str = "2024-01-13", k: int = 10
) -> DataFrame:
    """Recommend new products to each buyer based on all purchases before `before_day`."""
    return recommend(*read_orders(spark, data_dir), before_day, k)


def buyer_segments(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Cluster buyers by recency, frequency and monetary value (RFM)."""
    profiles = build_buyer_profiles(read_table(spark, data_dir, "order_info"))
    return cast_money_to_double(segment_buyers(profiles, segments))


def hourly_dau_forecast(
    spark: SparkSession, data_dir: str, day: str = "2024-01-16"
) -> DataFrame:
    """Forecast hourly active devices per channel for `day` from the preceding days."""
    return seasonality.forecast_active_devices(
        read_table(spark, data_dir, "page_log"), day
    )


def traffic_anomaly_detection(
    spark: SparkSession, data_dir: str, threshold: float = 4.0, as_of: str | None = None
) -> DataFrame:
    """Return hourly traffic per channel and sales per province, with anomalies flagged."""
    page_views, headers = (
        read_table(spark, data_dir, name) for name in ("page_log", "order_info")
    )
    return seasonality.detect_hourly_anomalies(page_views, headers, threshold, as_of)
