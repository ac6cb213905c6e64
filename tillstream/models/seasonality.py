"""Seasonality models for hourly traffic forecasts and anomaly detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lit,
    median,
    nullifzero,
    percentile,
    sequence,
    signum,
    sqrt,
    transform,
    try_divide,
    unix_millis,
    weekday,
    when,
)

from tillstream.functions.dates import (
    DAY_MS,
    HOUR_MS,
    day_start_ms,
    floor_ms,
    text_ms,
    format_hour,
    utc_day,
    utc_hour,
)
from tillstream.functions.values import coalesce_label, coalesce_zero, total
from tillstream.schemas import TIMESTAMP, LONG, PAGE_VIEW, STRING
from tillstream.sources.workspace import checkpoint_eagerly
from tillstream.warehouse.activity import first_entries, has_timestamp
from tillstream.warehouse.orders import get_orders_for_days

# The weighted median requires integer weights, so they are scaled up to this maximum.
_WEIGHT_SCALE = 1_000_000
# Device count at which a channel's hourly distribution has the same weight as the shop-wide prior.
_HOURLY_PRIOR_DEVICES = 5000

_SERIES_KEY = ["measure", "segment"]
_MAD_TO_STDDEV = 1.4826


def _is_weekend(epoch_day: Column) -> Column:
    return weekday(date_from_unix_date(epoch_day.try_cast("int"))) >= 5


def forecast_active_devices(
    views: DataFrame, day: str, half_life_days: float = 14
) -> DataFrame:
    """Return forecast and actual active device counts per channel and hour for ``day``.

    The forecast is daily baseline * channel share * hourly share. The baseline is the weighted
    median over days of the same type (weekday or weekend), so it is robust to outliers such as sale
    days. All earlier days contribute, with weights that halve every ``half_life_days``.
    """
    target_day = day_start_ms(day) // DAY_MS
    days_ago = target_day - col("day_no")
    weight = when(days_ago > 0, F.pow(0.5, days_ago / half_life_days))
    counts = checkpoint_eagerly(
        first_entries(views.filter(col("ts") < (target_day + 1) * DAY_MS))
        .withColumns(
            {"day_no": floor(col("ts") / DAY_MS), "channel": coalesce_label("channel")}
        )
        .groupBy("day_no", "channel", "hr")
        .agg(count("*").alias("devices"))
        .withColumn("recent", weight * col("devices"))
    )
    is_same_day_type = _is_weekend(col("day_no")) == _is_weekend(lit(target_day))
    medians = (
        percentile(devices, 0.5, ceil(weight * _WEIGHT_SCALE))
        for devices in (when(is_same_day_type, col("devices")), "devices")
    )
    baseline = (
        counts.filter(days_ago > 0)
        .groupBy("day_no")
        .agg(F.sum("devices").alias("devices"))
        .agg(coalesce(*medians))
    )
    hours = transform(sequence(lit(0), lit(23)), lambda hour: format_hour(hour))
    grid = (
        counts.filter(days_ago > 0)
        .groupBy("channel")
        .agg(total("recent").alias("in_channel"))
        .withColumn("hr", explode(hours))
    )
    channel_hourly_totals = counts.groupBy("channel", "hr").agg(
        F.sum("recent").alias("in_cell"),
        F.sum(when(days_ago == 0, col("devices"))).alias("actual"),
    )
    shop_hourly_totals = counts.groupBy("hr").agg(F.sum("recent").alias("in_hour"))

    shop_total = counts.agg(nullifzero(F.sum("recent"))).scalar()
    prior_count = _HOURLY_PRIOR_DEVICES * col("in_hour") / shop_total
    hour_share = (coalesce_zero("in_cell") + prior_count) / (
        col("in_channel") + _HOURLY_PRIOR_DEVICES
    )
    forecast = baseline.scalar() * col("in_channel") / shop_total * hour_share
    return (
        grid.join(channel_hourly_totals, ["channel", "hr"], "left")
        .join(shop_hourly_totals, "hr", "left")
        .withColumns(
            {"actual": coalesce_zero("actual"), "forecast": coalesce_zero(forecast)}
        )
        .select("channel", "hr", "actual", "forecast")
    )


def detect_hourly_anomalies(
    views: DataFrame,
    headers: DataFrame,
    threshold: float = 4.0,
    as_of: str | None = None,
) -> DataFrame:
    """Detect anomalies in hourly views per channel and hourly sales per province.

    The expected value is the series' median for that hour of the day. ``score`` is a robust z-score
    computed after a square-root transform, which stabilises variance across quiet and busy hours.
    ``anomaly`` is ``spike`` or ``drop`` when the absolute score reaches ``threshold``, else null.

    Every complete hour, including empty ones, is scored from the first on-time row of either input
    up to ``as_of`` (default: the last on-time row), so outages of any length are visible. A row is
    on time if it arrived within an hour of its event time. Hours outside that range are incomplete
    or contain only clock-skewed events; they are returned with ``scored`` set to false.
    """
    totals = checkpoint_eagerly(_aggregate_hourly_totals(views, headers))
    grid = (
        totals.select(*_SERIES_KEY)
        .distinct()
        .withColumn("hour_ms", _generate_hours_to_score(totals, as_of))
    )
    hours = grid.withColumn("scored", lit(True)).join(
        totals, [*_SERIES_KEY, "hour_ms"], "full"
    )
    series = hours.fillna({"observed": 0, "scored": False})
    # Each series now has one row per hour, so window size does not depend on traffic volume.
    series_window = Window.partitionBy(*_SERIES_KEY, "scored")
    hour_window = Window.partitionBy(*_SERIES_KEY, "scored", "hr")
    # Sampling noise alone gives sqrt(sum) a standard deviation of sqrt(typical_term) / 2.
    typical_term = try_divide(
        F.sum("squares").over(series_window), F.sum("size").over(series_window)
    )
    robust_stddev = _MAD_TO_STDDEV * median(F.abs("departure")).over(series_window)
    stddev = greatest(robust_stddev, sqrt(typical_term) / 2)

    def signed_sqrt(column: str) -> Column:
        return signum(column) * sqrt(F.abs(column))

    score = col("score")
    anomaly_type = when(score >= threshold, "spike").when(score <= -threshold, "drop")
    return (
        series.withColumns({"dt": utc_day("hour_ms"), "hr": utc_hour("hour_ms")})
        .withColumn("expected", median("observed").over(hour_window))
        .withColumn("departure", signed_sqrt("observed") - signed_sqrt("expected"))
        .withColumn(
            "score", coalesce_zero(when(col("scored"), try_divide("departure", stddev)))
        )
        .withColumn("anomaly", anomaly_type)
        .select(
            *_SERIES_KEY,
            "dt",
            "hr",
            "observed",
            "expected",
            "score",
            "anomaly",
            "scored",
        )
    )


def _aggregate_hourly_totals(views: DataFrame, headers: DataFrame) -> DataFrame:
    """Sum independent terms (views per device or amount per order) by series and hour."""
    arrived_ms = unix_millis("arrived_at")
    on_time_arrival_ms = when(
        col("ts").between(arrived_ms - HOUR_MS, arrived_ms + HOUR_MS), arrived_ms
    )
    arrival_bounds = F.min("first_ms").alias("first_ms"), F.max("last_ms").alias(
        "last_ms"
    )
    traffic = (
        views.filter(has_timestamp())
        .groupBy(*PAGE_VIEW.names)
        .agg(
            F.min(on_time_arrival_ms).alias("first_ms"),
            F.max(on_time_arrival_ms).alias("last_ms"),
        )
        .withColumns(
            {"segment": coalesce_label("channel"), "hour_ms": floor_ms("ts", HOUR_MS)}
        )
        .groupBy("segment", "hour_ms", "mid")
        .agg(count("*").cast("double").alias("term"), *arrival_bounds)
        .select(lit("channel_views").alias("measure"), "*")
        .drop("mid")
    )
    orders = get_orders_for_days(
        headers, "province_id", "total_amount", "create_time", "arrived_at"
    )
    sales = orders.withColumn("ts", text_ms("create_time")).select(
        lit("province_sales").alias("measure"),
        coalesce_label(col("province_id").cast(STRING)).alias("segment"),
        floor_ms("ts", HOUR_MS).alias("hour_ms"),
        coalesce_zero("total_amount").cast("double").alias("term"),
        on_time_arrival_ms.alias("first_ms"),
        on_time_arrival_ms.alias("last_ms"),
    )
    return (
        traffic.unionByName(sales)
        .groupBy(*_SERIES_KEY, "hour_ms")
        .agg(
            F.round(F.sum("term"), 2).alias("observed"),
            F.sum(F.abs("term")).alias("size"),
            F.sum(col("term") ** 2).alias("squares"),
            *arrival_bounds,
        )
    )


def _generate_hours_to_score(totals: DataFrame, as_of: str | None) -> Column:
    """Return a column that explodes to the start of each hour to score, in epoch milliseconds."""
    end_ms = unix_millis(lit(as_of).cast(TIMESTAMP)) if as_of else F.max("last_ms")
    start, end = totals.agg(
        floor_ms(F.min("first_ms"), HOUR_MS), floor_ms(end_ms, HOUR_MS)
    ).first()
    if start is None or end <= start:
        return explode(array().cast("array<long>"))
    return explode(
        sequence(*(lit(ms).cast(LONG) for ms in (start, end - HOUR_MS, HOUR_MS)))
    )
