"""Test model quality against simple baselines on held-out data, and check for target leakage."""

from collections import Counter, defaultdict
from collections.abc import Container
from decimal import Decimal
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.compare import fetch_sql_rows
from tests.odd_tables import generate_edge_case_tables
from tests.parallel import side_by_side
from tests.rows import (
    DataFolder,
    timestamp_at,
    make_order_header,
    make_order_line,
    make_message,
    epoch_ms_at,
    view,
)
from tillstream.plans import predictions
from tillstream.plans.app_log_sql import DISPLAY_CLICK_THROUGH
from tillstream.plans.shared_sql import FIRST_ENTRIES, SOLD_LINES

pytestmark = side_by_side


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC from score ranks, counting ties as half."""
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / num_negatives


def check_clicks(scored: pd.DataFrame, data_dir: str) -> None:
    def log_loss(probability):
        return -np.log(np.where(scored.clicked, probability, 1 - probability)).mean()

    totals_sql = f"SELECT sum(impressions)::BIGINT, sum(clicks)::BIGINT FROM ({DISPLAY_CLICK_THROUGH})"
    [(impressions, clicks)] = fetch_sql_rows(totals_sql, data_dir)
    training_ctr = (clicks - scored.clicked.sum()) / (impressions - len(scored))
    assert scored.click_chance.between(0, 1, inclusive="neither").all()
    assert log_loss(scored.click_chance) <= 0.97 * log_loss(training_ctr)


def check_returns(scored: pd.DataFrame, data_dir: str) -> None:
    devices_by_day = defaultdict(set)
    for day, mid in fetch_sql_rows(
        f"WITH {FIRST_ENTRIES} SELECT dt, mid FROM first_entries", data_dir
    ):
        devices_by_day[day].add(mid)
    assert sorted(scored.mid) == sorted(devices_by_day["2024-01-15"])
    assert scored.returned.equals(scored.mid.isin(devices_by_day["2024-01-16"]))
    assert compute_auc(scored.return_chance, scored.returned) >= 0.6


def check_genders(scored: pd.DataFrame, data_dir: str) -> None:
    buyers_sql = (
        "SELECT user_id FROM order_info WHERE id IN (SELECT order_id FROM order_detail)"
    )
    known_buyers = fetch_sql_rows(
        f"SELECT id FROM user_info WHERE id IN ({buyers_sql}) ORDER BY id", data_dir
    )
    assert sorted(scored.id) == [user_id for (user_id,) in known_buyers]
    held_out = scored[scored.fold == "test"]
    assert (held_out.id % 5 == 0).all()
    assert compute_auc(held_out.female_chance, held_out.gender == "F") >= 0.7


def check_recommendations(offers: pd.DataFrame, data_dir: str) -> None:
    train_skus = defaultdict(set)
    test_skus = defaultdict(set)
    purchases = fetch_sql_rows(
        f"WITH {SOLD_LINES} SELECT create_date, user_id, sku_id FROM sold_lines"
        " WHERE user_id IS NOT NULL AND sku_id IS NOT NULL",
        data_dir,
    )
    for day, user, sku in purchases:
        (train_skus if day < "2024-01-13" else test_skus)[user].add(sku)
    buyer_counts = Counter(sku for skus in train_skus.values() for sku in skus)
    popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))

    assert set(offers.user_id) == set(train_skus)
    hits = baseline_hits = 0
    for user, user_recs in offers.sort_values("rank_no").groupby("user_id"):
        assert (
            list(user_recs.rank_no) == list(range(1, 11))
            and user_recs.score.is_monotonic_decreasing
        )
        assert len(set(user_recs.sku_id) & buyer_counts.keys() - train_skus[user]) == 10
        best_sellers = [
            sku
            for sku in popular_skus[: 10 + len(train_skus[user])]
            if sku not in train_skus[user]
        ]
        hits += not test_skus[user].isdisjoint(user_recs.sku_id)
        baseline_hits += not test_skus[user].isdisjoint(best_sellers[:10])
    assert hits >= baseline_hits > 0


def check_segments(buyers: pd.DataFrame, _data_dir: str) -> None:
    rfm_features = [
        buyers.recency_days,
        np.log1p(buyers.order_count),
        np.log1p(buyers.amount.clip(0)),
    ]
    points = np.column_stack(
        [(feature - feature.mean()) / feature.std(ddof=0) for feature in rfm_features]
    )
    assert set(buyers.segment) == set(range(5))
    centroids = np.array(
        [points[buyers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
    assert ((points - centroids[buyers.segment]) ** 2).sum() <= 0.35 * (points**2).sum()


def check_forecast(hours: pd.DataFrame, data_dir: str) -> None:
    entries_sql = f"WITH {FIRST_ENTRIES} SELECT dt, coalesce(channel, '(none)'), hr FROM first_entries"
    counts = Counter(fetch_sql_rows(entries_sql, data_dir))
    actual, previous_week = (
        [counts[day, channel, hour] for channel, hour in zip(hours.channel, hours.hr)]
        for day in ("2024-01-16", "2024-01-09")
    )
    assert (
        list(hours.actual) == actual
        and (hours.groupby("channel").hr.nunique() == 24).all()
    )
    assert (hours.forecast - actual).abs().sum() <= (
        hours.actual - previous_week
    ).abs().sum()


def check_anomalies(hours: pd.DataFrame, _data_dir: str) -> None:
    spikes_per_day = (hours.anomaly == "spike").groupby(hours.dt).sum()
    assert spikes_per_day.idxmax() == "2024-01-15", "the sale day should stand out"
    assert hours.anomaly.notna().mean() < 0.02


CHECKS = {
    predictions.display_click_model: check_clicks,
    predictions.next_day_return_model: check_returns,
    predictions.gender_from_purchases: check_genders,
    predictions.product_recommendations: check_recommendations,
    predictions.buyer_segments: check_segments,
    predictions.hourly_dau_forecast: check_forecast,
    predictions.traffic_anomaly_detection: check_anomalies,
}

# For models with a holdout set, the output columns that must not depend on held-out labels.
PREDICTION_COLUMNS = {
    predictions.display_click_model: [
        "msg_partition",
        "msg_offset",
        "pos",
        "click_chance",
    ],
    predictions.next_day_return_model: ["mid", "return_chance"],
    predictions.gender_from_purchases: ["id", "female_chance"],
    predictions.product_recommendations: ["user_id", "rank_no", "sku_id", "score"],
    predictions.hourly_dau_forecast: ["channel", "hr", "forecast"],
}


def make_leakage_test_tables(high_activity: bool) -> dict[str, list[dict]]:
    """Build one of two variants of the edge-case tables that differ only in held-out outcomes."""
    tables = generate_edge_case_tables()
    item = {"item": "1", "item_type": "sku_id"}
    impression = {
        "common": {},
        "page": {},
        "displays": [item],
        "ts": epoch_ms_at(days=8),
    }
    if high_activity:
        impression |= {
            "page": {"during_time": 9000},
            "actions": [{"action_id": "click", **item}],
        }
        tables["order_info"].append(make_order_header(1000, user_id=1))
        tables["order_detail"].append(make_order_line(1000, 1000, sku_id=1))
        for user in tables["user_info"][::5]:
            user["gender"] = {"F": "M", "M": "F"}.get(user["gender"], "F")
    else:
        tables["page_log"] = [
            row for row in tables["page_log"] if row["ts"] < epoch_ms_at(days=1)
        ]
    tables["log_messages"].append(
        make_message(impression, msg_partition=9, msg_offset=0)
    )
    return tables


@pytest.fixture(scope="module")
def two_futures(tmp_path_factory):
    return [
        DataFolder(tmp_path_factory.mktemp("future")).deliver(
            **make_leakage_test_tables(high_activity)
        )
        for high_activity in (False, True)
    ]


@pytest.mark.parametrize("plan", CHECKS)
def test_model_is_accurate_on_held_out_rows(spark, large_dir, plan):
    CHECKS[plan](plan(spark, large_dir).toArrow().to_pandas(), large_dir)


@pytest.mark.parametrize("plan", CHECKS)
def test_model_handles_edge_cases_and_empty_input_without_leakage(
    spark, two_futures, empty_dir, plan
):
    low_activity_df, high_activity_df, empty_df = (
        plan(spark, path).toArrow().to_pandas() for path in (*two_futures, empty_dir)
    )
    assert len(empty_df) == 0 < len(low_activity_df)
    assert np.isfinite(low_activity_df.select_dtypes("number")).all(axis=None)
    if columns := PREDICTION_COLUMNS.get(plan):
        pd.testing.assert_frame_equal(
            *(
                df[columns].sort_values(columns[:-1], ignore_index=True)
                for df in (low_activity_df, high_activity_df)
            )
        )


def make_steady_traffic(
    hours: range, silent: Container[int] = (), rush: int | None = None
) -> dict:
    """Generate page views and orders with no ingestion delay, omitting views in ``silent`` hours."""
    rng, views, headers = Random(6), [], []
    for hour in hours:
        baseline, arrival = 60 if 8 <= hour % 24 < 20 else 12, {
            "arrived_at": timestamp_at(hours=hour)
        }
        num_devices = 0 if hour in silent else baseline + rng.randrange(-3, 4)
        views += [
            view(str(i), epoch_ms_at(hours=hour), channel="web", **arrival)
            for i in range(num_devices)
        ]
        create_time = f"{timestamp_at(hours=hour):%Y-%m-%d %H:%M:%S}"
        for _ in range(60 if hour == rush else baseline // 3):
            order = {"province_id": 1, "total_amount": Decimal(rng.randrange(90, 110))}
            headers.append(
                make_order_header(
                    len(headers), create_time=create_time, **order, **arrival
                )
            )
    return {"page_log": views, "order_info": headers}


def collect_anomalies(spark, data_dir: str, **options: str) -> set[tuple]:
    hourly_df = predictions.traffic_anomaly_detection(spark, data_dir, **options)
    return {(*row[:4], row.anomaly) for row in hourly_df.collect() if row.anomaly}


def test_flags_only_injected_outage_and_sales_spike(spark, data):
    assert collect_anomalies(
        spark, data.deliver(**make_steady_traffic(range(-7 * 24, 24), [10], rush=3))
    ) == {
        ("channel_views", "web", "2024-01-15", "10", "drop"),
        ("province_sales", "1", "2024-01-15", "03", "spike"),
    }


def test_hours_after_last_arrival_are_flagged_only_with_later_as_of(spark, data):
    data.deliver(**make_steady_traffic(range(-7 * 24, 13)))
    data.deliver(
        page_log=[
            view(
                "fast clock",
                epoch_ms_at(hours=18),
                channel="web",
                arrived_at=timestamp_at(hours=11),
            )
        ]
    )
    assert collect_anomalies(spark, data.path) == set()
    assert {
        anomaly[3]
        for anomaly in collect_anomalies(spark, data.path, as_of="2024-01-15T15:30:00Z")
    } == {"13", "14"}


@pytest.mark.parametrize("days", [1, 9])
def test_outage_is_flagged_regardless_of_duration(spark, data, days):
    tables = make_steady_traffic(
        range(-21 * 24, days * 24 + 1), silent=range(days * 24 + 1)
    )
    anomalies = collect_anomalies(spark, data.deliver(**tables))
    assert len(anomalies) == days * 24
    assert {(anomaly[0], anomaly[4]) for anomaly in anomalies} == {
        ("channel_views", "drop")
    }


def test_models_train_on_old_history(spark, data):
    old_views = [
        view(mid, epoch_ms_at(days=-day))
        for day in range(50, 60)
        for mid in ("loyal", str(day))
    ]
    data.deliver(
        page_log=[*old_views, view("loyal", epoch_ms_at()), view("new", epoch_ms_at())]
    )
    probabilities = dict(
        predictions.next_day_return_model(spark, data.path).drop("returned").collect()
    )
    assert probabilities["loyal"] > probabilities["new"]
    forecast_rows = predictions.hourly_dau_forecast(
        spark, data.path, day="2024-01-15"
    ).collect()
    assert sum(row.forecast for row in forecast_rows) == pytest.approx(2)
