"""Tests that sketch-based reports match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tests.compare import fetch_sql_rows
from tests.parallel import side_by_side
from tests.rows import DataFolder, epoch_ms_at, values, view
from tillstream.plans.daily_active import rolling_active_devices_approx
from tillstream.plans.shared_sql import ENTRIES, day_of
from tillstream.plans.traffic import dwell_time_quantiles_approx, heavy_products_approx

pytestmark = side_by_side
parametrize_datasets = pytest.mark.parametrize("tables", ["odd", "supplied", "crowded"])


@pytest.fixture(scope="module")
def folders(odd_dir, large_dir, tmp_path_factory):
    high_cardinality_dir = add_high_cardinality_day(
        DataFolder(tmp_path_factory.mktemp("crowded"))
    )
    return {"odd": odd_dir, "supplied": large_dir, "crowded": high_cardinality_dir}


def add_high_cardinality_day(data: DataFolder) -> str:
    """Write one day with more devices, products and durations than a sketch can track exactly."""
    items = ["hot"] * 20_000 + ["just heavy"] * 600 + ["just light"] * 299
    items += map(str, range(60_000 - len(items)))
    views = [
        view(
            str(i),
            epoch_ms_at(),
            page_item=item,
            page_item_type="sku_id",
            during_time=i * 7919 % 60_001,
        )
        for i, item in enumerate(items)
    ]
    for part in range(3):
        data.deliver(page_log=views[part::3])
    return data.path


@parametrize_datasets
def test_rolling_device_counts_are_within_five_percent(spark, folders, tables):
    data_dir = folders[tables]
    devices_by_day = defaultdict(set)
    for day, mid in fetch_sql_rows(
        f"WITH {ENTRIES} SELECT dt, mid FROM entries WHERE ts > 0", data_dir
    ):
        devices_by_day[date.fromisoformat(day)].add(mid)
    estimates = values(rolling_active_devices_approx(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(map(str, devices_by_day))
    for day, *counts in estimates:
        for window_size, estimate in zip((1, 7, 30), counts, strict=True):
            window_dates = (
                date.fromisoformat(day) - timedelta(offset)
                for offset in range(window_size)
            )
            exact_count = len(
                set().union(*(devices_by_day.get(dt, ()) for dt in window_dates))
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_stored_sketches_merge_new_views_incrementally(spark, odd_dir, data, output):
    def estimate_daily_devices(data_dir):
        estimates_df = rolling_active_devices_approx(spark, data_dir, output)
        return dict(values(estimates_df, "dt", "devices_1d"))

    before = estimate_daily_devices(odd_dir)
    after = estimate_daily_devices(
        data.deliver(
            page_log=[view("mid_0", epoch_ms_at()), view("newcomer", epoch_ms_at())]
        )
    )
    assert after == before | {"2024-01-15": before["2024-01-15"] + 1}


@parametrize_datasets
def test_dwell_quantiles_are_observed_values_within_rank_tolerance(
    spark, folders, tables
):
    data_dir = folders[tables]
    exact_rows = fetch_sql_rows(
        f"SELECT {day_of('ts')}, coalesce(page_id, '(none)'), list_sort(list(during_time))"
        " FROM page_log WHERE ts > 0 AND during_time > 0 GROUP BY ALL ORDER BY ALL",
        data_dir,
    )
    estimates = values(dwell_time_quantiles_approx(spark, data_dir))
    for (*group_key, durations), estimate in zip(exact_rows, estimates, strict=True):
        assert estimate[:3] == (*group_key, len(durations))
        tolerance = 0.002 * len(durations) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            min_rank = bisect_left(durations, value) + 1
            max_rank = bisect_right(durations, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(durations)
                <= max_rank + tolerance
            )


@parametrize_datasets
def test_reports_all_heavy_hitters_and_no_infrequent_products(spark, folders, tables):
    data_dir = folders[tables]
    views = fetch_sql_rows(
        f"SELECT {day_of('ts')}, page_item FROM page_log"
        " WHERE page_item_type = 'sku_id' AND page_item IS NOT NULL AND ts > 0",
        data_dir,
    )
    exact_counts = Counter(views)
    daily_totals = Counter(day for day, _ in views)
    reported = {
        row[:2]: row[2:] for row in values(heavy_products_approx(spark, data_dir))
    }
    assert {
        key
        for key, count in exact_counts.items()
        if 100 * count >= daily_totals[key[0]]
    } <= set(reported)
    for (day, item), (estimate, day_views) in reported.items():
        assert day_views == daily_totals[day]
        assert (
            200 * exact_counts[day, item]
            >= day_views
            >= 200 * abs(estimate - exact_counts[day, item])
        )
