"""Check identity clusters, PageRank and conversion probabilities against Python/NumPy references."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.compare import fetch_sql_rows
from tests.odd_tables import generate_edge_case_tables
from tests.parallel import side_by_side
from tests.rows import view
from tillstream.plans.daily_active import identity_clusters
from tillstream.plans.shared_sql import DISTINCT_VIEWS
from tillstream.plans.traffic import page_conversion_chance, product_browse_rank


def flooded_clusters(data_dir: str) -> dict[str, tuple]:
    neighbours = defaultdict(set)
    for mid, user_id in fetch_sql_rows(
        "SELECT mid, user_id FROM page_log WHERE mid <> ''", data_dir
    ):
        device = ("device", mid)
        neighbour = ("user", user_id) if user_id else device
        neighbours[device].add(neighbour)
        neighbours[neighbour].add(device)
    clusters = {}
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours.pop(node)
            } - component
        mids = [node_id for node_type, node_id in component if node_type == "device"]
        clusters |= dict.fromkeys(
            mids, (min(mids), len(mids), len(component) - len(mids))
        )
    return clusters


def solved_page_rank(data_dir: str) -> dict[str, tuple]:
    product_views = fetch_sql_rows(
        "SELECT DISTINCT mid, ts, page_item FROM page_log WHERE page_id = 'product'"
        " AND mid IS NOT NULL AND page_item IS NOT NULL AND ts > 0 ORDER BY ALL",
        data_dir,
    )
    products = sorted({item for _, _, item in product_views})
    num_products = len(products)
    weights = np.zeros((num_products, num_products))
    for (mid, ts, item), (next_mid, next_ts, next_item) in pairwise(product_views):
        if mid == next_mid and item != next_item and next_ts - ts <= 1_800_000:
            weights[products.index(item), products.index(next_item)] += 1
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1.0)
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_products) - 0.85 * transitions.T,
        np.full(num_products, 0.15) / num_products,
    )
    return dict(zip(products, zip(scores, weights.sum(axis=0))))


def summed_chances(data_dir: str) -> dict[str, tuple]:
    page_views = fetch_sql_rows(
        f"WITH {DISTINCT_VIEWS} SELECT mid, last_page_id IS NOT NULL AS goes_on,"
        " page_id || coalesce(':' || if(page_id = 'product', page_item, NULL), '') AS state"
        " FROM distinct_views WHERE mid IS NOT NULL AND page_id IS NOT NULL AND ts > 0"
        " ORDER BY mid, ts, arrival_no",
        data_dir,
    )
    view_counts = Counter(state for _, _, state in page_views)
    states = list(view_counts)
    transitions = np.zeros((len(states), len(states)))
    for (mid, _, state), (next_mid, continues_session, next_state) in pairwise(
        page_views
    ):
        if mid == next_mid and continues_session and state != "payment":
            transitions[states.index(state), states.index(next_state)] += (
                1 / view_counts[state]
            )
    payment_mask = np.array([state == "payment" for state in states], dtype=float)
    probabilities = (
        np.linalg.matrix_power(transitions + np.diag(payment_mask), 2**20)
        @ payment_mask
    )
    return {
        state: (view_counts[state], probability)
        for state, probability in zip(states, probabilities)
    }


REFERENCE_IMPLEMENTATIONS = {
    identity_clusters: flooded_clusters,
    product_browse_rank: solved_page_rank,
    page_conversion_chance: summed_chances,
}


def make_graph_edge_cases() -> list[dict]:
    """Build a long shared-device chain, a long conversion path, a two-node cycle and a dead end."""
    node_ids = Random(5).sample(range(1000), 300)
    chain = [
        view(f"d{mid}", 1, user_id=f"d{user_id}") for user_id, mid in pairwise(node_ids)
    ]
    chain += [view(f"d{node_id}", 1, user_id=f"d{node_id}") for node_id in node_ids]

    def make_session_views(mid: str, items: list[object], last_page: str) -> list[dict]:
        pages = [*(("product", str(item)) for item in items), (last_page, None)]
        return [
            view(mid, ts, page_id=page, page_item=item, last_page_id="any")
            for ts, (page, item) in enumerate(pages, start=1)
        ]

    return [
        *chain,
        *make_session_views("far", list(range(20)), "payment"),
        *make_session_views("torn", ["left", "right"] * 200, "payment"),
        *make_session_views("lost", ["nowhere", "nowhere"], "home"),
    ]


@side_by_side
@pytest.mark.parametrize("has_views", [True, False])
@pytest.mark.parametrize("plan", REFERENCE_IMPLEMENTATIONS)
def test_plan_matches_reference_implementation(spark, data, plan, has_views):
    if has_views:
        data.deliver(
            page_log=generate_edge_case_tables()["page_log"] + make_graph_edge_cases()
        )
    expected = REFERENCE_IMPLEMENTATIONS[plan](data.path)
    rows = plan(spark, data.path).collect()
    assert sorted(row[0] for row in rows) == sorted(expected)
    for node, *metrics in rows:
        for actual_value, expected_value in zip(metrics, expected[node], strict=True):
            is_close = isinstance(
                actual_value, float
            ) and actual_value == pytest.approx(expected_value, rel=1e-7, abs=1e-9)
            assert actual_value == expected_value or is_close, node
