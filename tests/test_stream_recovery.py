"""Streaming results match batch results regardless of input batching or where a crash occurs."""

import re
from bisect import bisect
from collections import defaultdict
from itertools import batched
from pathlib import Path
from threading import Lock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.compare import assert_same_table, run_duckdb_query
from tests.odd_tables import generate_edge_case_tables
from tests.parallel import side_by_side
from tests.rows import timestamp_at
from tests.statements import REFERENCE_SQL
from tillstream.plans import (
    app_log,
    changes,
    daily_active,
    movies,
    orders,
    sales,
    traffic,
)
from tillstream.plans.whole_warehouse import whole_warehouse_stream

STREAMS = [
    whole_warehouse_stream,
    app_log.log_split_stream,
    changes.change_route_stream,
    changes.entry_live_dimension_lookup,
    daily_active.dau_table_stream,
    daily_active.raw_log_to_dau_dashboard,
    orders.changes_to_order_wide,
    orders.order_wide_stream,
    orders.order_join_expired_stream,
    orders.order_current_state,
    orders.unpaid_order_alerts_stream,
    movies.movie_requests_apply_stream,
    movies.movie_live_reads_stream,
    daily_active.daily_first_entry_stream,
    daily_active.dau_stage_counts,
    traffic.device_sessions_stream,
    traffic.page_traffic_windows_stream,
    traffic.trending_products_stream,
    sales.sales_running_total_stream,
]
INCOMPLETE_INPUT_OPTIONS = dict.fromkeys(
    [orders.order_join_expired_stream, changes.entry_live_dimension_lookup],
    {"input_is_complete": False},
)
ORDER_INDEPENDENT_STREAMS = [orders.order_wide_stream, *INCOMPLETE_INPUT_OPTIONS]
CRASH_MESSAGE = "a crash made up for the test"


class FaultInjector:
    """Fails each job attempt after a write to a new target, until every target has failed once."""

    def __init__(self) -> None:
        self._spent = set()
        self._armed = False
        self._lock = Lock()

    def after_write(self, path: str) -> None:
        target = re.sub("[0-9a-f]{32}", "", path)
        with self._lock:
            if self._armed and target not in self._spent:
                self._spent.add(target)
                self._armed = False
                raise OSError(CRASH_MESSAGE)

    def crashes_until_done(self, job) -> int:
        while True:
            self._armed = True
            try:
                job()
            except StreamingQueryException as exc:
                if CRASH_MESSAGE not in str(exc):
                    raise
            else:
                self._armed = False
                return len(self._spent)


def make_input_batches() -> list[dict[str, list[dict]]]:
    """Split the edge-case tables into three batches by arrival; static tables go in the first."""
    tables = generate_edge_case_tables()
    streaming_tables = {
        name: tables.pop(name)
        for name in list(tables)
        if "arrived_at" in tables[name][0]
    }
    requests = tables.pop("movie_requests")
    batch_size = len(requests) // 3
    batches = [
        defaultdict(list, movie_requests=batch)
        for batch in batched(requests, batch_size)
    ]
    for name, rows in streaming_tables.items():
        for row in rows:
            batches[
                bisect(
                    [timestamp_at(hours=-6), timestamp_at(hours=13)], row["arrived_at"]
                )
            ][name].append(row)
    for replayed_table in ("order_info", "order_detail"):
        batches[2][replayed_table] += (
            batches[0][replayed_table][::3] + batches[1][replayed_table][::3]
        )
    batches[0].update(tables)
    return batches


def delete_last_commits(output: Path) -> None:
    """Delete the latest commit of each checkpoint in ``output`` to simulate a pre-commit crash."""
    for commits_dir in output.glob("*checkpoint/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        for path in (last_commit, *commits_dir.glob(f".{last_commit.name}.crc")):
            path.unlink()


@pytest.fixture(scope="module")
def saboteurs():
    injectors_by_output = {}
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path, **options):
        original_write(writer, path, **options)
        for output, injector in list(injectors_by_output.items()):
            if path.startswith(f"{output}/"):
                injector.after_write(path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_then_fail)
        yield injectors_by_output


@side_by_side
@pytest.mark.parametrize("plan", STREAMS)
def test_stream_matches_batch_after_restarts_crashes_and_replays(
    spark, data, output, odd_dir, saboteurs, plan
):
    def run_stream():
        plan(spark, data.path, output=output, **INCOMPLETE_INPUT_OPTIONS.get(plan, {}))

    first_batch, second_batch, third_batch = make_input_batches()
    data.deliver(**first_batch)
    run_stream()

    data.deliver(**second_batch)
    saboteurs[output] = FaultInjector()
    assert saboteurs[output].crashes_until_done(run_stream) > 0

    data.deliver(**third_batch)
    plan(spark, data.path, output=output)
    delete_last_commits(Path(output))
    result_df = plan(spark, data.path, output=output)
    assert_same_table(
        result_df.toArrow(), run_duckdb_query(REFERENCE_SQL[plan], odd_dir)
    )


@side_by_side
@pytest.mark.parametrize("plan", ORDER_INDEPENDENT_STREAMS)
@pytest.mark.parametrize("newest_first", [True, False])
def test_out_of_order_rows_are_not_dropped(
    file_by_file, data, output, odd_dir, plan, newest_first
):
    tables = generate_edge_case_tables()
    streaming_tables = {
        name: tables.pop(name)
        for name in list(tables)
        if "arrived_at" in tables[name][0]
    }
    if newest_first:
        batches = [
            {name: batch[name] for name in streaming_tables}
            for batch in reversed(make_input_batches())
        ]
    else:
        batches = [
            {name: rows[start::3] for name, rows in streaming_tables.items()}
            for start in range(3)
        ]
    data.deliver(**tables, **batches[0])
    plan(
        file_by_file, data.path, output=output, **INCOMPLETE_INPUT_OPTIONS.get(plan, {})
    )
    for batch in batches[1:]:
        data.deliver(**batch)
    result_df = plan(file_by_file, data.path, output=output)
    assert_same_table(
        result_df.toArrow(), run_duckdb_query(REFERENCE_SQL[plan], odd_dir)
    )


@side_by_side
@pytest.mark.parametrize("lagging", ["log_messages", "db_messages"])
def test_warehouse_tolerates_lag_in_either_raw_topic(
    spark, data, output, odd_dir, lagging
):
    data.deliver(
        **{
            name: rows
            for name, rows in generate_edge_case_tables().items()
            if name != lagging
        }
    )
    for batch in make_input_batches():
        result_df = whole_warehouse_stream(
            spark, data.deliver(**{lagging: batch[lagging]}), output=output
        )
    assert_same_table(
        result_df.toArrow(),
        run_duckdb_query(REFERENCE_SQL[whole_warehouse_stream], odd_dir),
    )
