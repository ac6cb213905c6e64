"""End-to-end CLI tests of the log and CDC pipelines, from raw messages to dashboard queries."""

import json
import re
from pathlib import Path

import pytest

from tests.rows import (
    timestamp_at,
    make_cdc_message,
    make_order_header,
    make_order_line,
    make_message,
    epoch_ms_at,
    values,
)
from tillstream import cli

DAY = "2024-01-15"


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a helper that runs a CLI command in the shared session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command, *flags, **options):
        option_args = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([command, *flags, *option_args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def catch_up(run, output):
    """Provide a helper that runs a service on all available input and returns its output path."""

    def run_service(service, *flags, **options):
        paths = {
            "output": f"{output}/{service}",
            "checkpoint": f"{output}/checkpoints/{service}",
        }
        run(service, *flags, interval="available-now", **paths, **options)
        return paths["output"]

    return run_service


def order_messages() -> list[dict]:
    """Build CDC messages for a three-line order and a user inserted before it and deleted after."""
    lines = [
        {"id": detail_id, "order_id": 5, "sku_name": name, "split_total_amount": 0.1}
        for detail_id, name in enumerate(["Zuvo 手机 case", "Zuvo 手机", "Tea"])
    ]
    created = {"create_time": f"{DAY} 09:00:00"}
    return [
        make_cdc_message(
            "user_info", "insert", id=1, gender="F", birthday="2000-01-01"
        ),
        *(
            make_cdc_message("order_detail", "insert", **line)
            for line in [*lines, lines[0]]
        ),
        make_cdc_message(
            "order_info",
            "insert",
            timestamp_at(hours=1),
            id=5,
            user_id=1,
            province_id=1,
            **created,
        ),
        make_cdc_message(
            "user_info", "delete", timestamp_at(hours=2), id=1, gender="M"
        ),
    ]


def test_raw_log_to_active_devices(run, catch_up, data):
    for mid, ts in (
        ("a", epoch_ms_at(hours=9)),
        ("a", epoch_ms_at(hours=8)),
        ("b", epoch_ms_at(hours=-1)),
    ):
        data.deliver(
            log_messages=[make_message({"common": {"mid": mid}, "page": {}, "ts": ts})]
        )
    source_options = json.dumps({"maxFilesPerTrigger": 2})
    topics_path = catch_up(
        "publish-log", source=data.table("log_messages"), source_options=source_options
    )
    page_source = f"{topics_path}#DWD_PAGE_LOG_TOPIC"
    table_path = catch_up("keep-daily-active", source=page_source, dimensions=data.path)

    def query_active_devices(day):
        return json.loads(run("active-devices", table=table_path, day=day))

    assert query_active_devices(DAY) == {
        "dauTotal": 1,
        "dauTd": {"08": 1},
        "dauYd": {"23": 1},
    }
    assert query_active_devices("2030-01-01") == {
        "dauTotal": 0,
        "dauTd": {},
        "dauYd": {},
    }
    assert str(epoch_ms_at(hours=8)) in run(
        "active-field", table=table_path, day=DAY, field="ts"
    )


def test_raw_cdc_to_item_sales_and_details(run, catch_up, data):
    data.deliver(
        db_messages=order_messages(), base_province=[{"id": 1, "name": "北屿"}]
    )
    source = data.table("db_messages")
    ingested_path = catch_up(
        "take-in-orders", source=source, dimensions=data.path, ages_on=DAY
    )
    table_path = catch_up("join-orders", source=ingested_path)

    def run_query(command, text="手机 zuvo", day=DAY, **options):
        return json.loads(run(command, table=table_path, text=text, day=day, **options))

    assert run_query("item-sales", by="gender") == [{"name": "女", "value": 0.2}]
    assert [band["value"] for band in run_query("item-sales", by="age")] == [0, 0.2, 0]
    assert run_query("item-sales", by="age", text="?") == []
    expected_buckets = [{"rank_no": 1, "user_age": 24, "line_count": 2, "amount": 0.2}]
    assert run_query("item-buckets", field="user_age") == expected_buckets
    assert run_query("item-sales", by="age", day="2030-01-01") == []

    pages = [
        run_query("item-details", page_no=page_no, page_size=1) for page_no in (1, 2, 3)
    ]
    highlighted = "<em>Zuvo</em> <em>手</em><em>机</em>"
    assert [page["total"] for page in pages] == [2, 2, 2]
    names_by_page = [[hit["sku_name"] for hit in page["detail"]] for page in pages]
    assert names_by_page == [[highlighted], [f"{highlighted} case"], []]
    assert pages[0]["detail"][0]["province_name"] == "北屿"
    for no_match_options in ({"day": "2030-01-01"}, {"text": "?"}):
        assert run_query("item-details", **no_match_options) == {
            "total": 0,
            "detail": [],
        }


def test_cdc_router_output_feeds_order_join(spark, run, catch_up, data, output):
    data.deliver(db_messages=order_messages())
    routes_path = f"{output}/routes"
    run(
        "edit-routes", routes=routes_path, tables="order_info,order_detail", kind="fact"
    )
    assert "user_info" in run(
        "edit-routes", routes=routes_path, tables="user_info", kind="dim"
    )
    router_output = catch_up(
        "route-changes", source=data.table("db_messages"), routes=routes_path
    )
    table_path = catch_up(
        "keep-order-wide",
        headers=f"{router_output}/facts#DWD_ORDER_INFO_I",
        lines=f"{router_output}/facts#DWD_ORDER_DETAIL_I",
        dimensions=data.path,
        router_output=router_output,
    )
    wide_df = spark.read.parquet(f"{table_path}/wide")
    assert values(wide_df, "detail_id", "user_gender") == [(0, "M"), (1, "M"), (2, "M")]


def test_service_reports_batch_progress_and_retains_late_rows(spark, run, data, output):
    def run_batch(arrived_at):
        order_id = arrived_at.day
        data.deliver(
            order_info=[make_order_header(order_id, arrived_at=arrived_at)],
            order_detail=[make_order_line(order_id, order_id, arrived_at=arrived_at)],
        )
        sources = {
            "headers": data.table("order_info"),
            "lines": data.table("order_detail"),
        }
        paths = {
            "dimensions": data.path,
            "output": output,
            "checkpoint": f"{output}/checkpoint",
        }
        stdout = run("keep-order-wide", interval="available-now", **sources, **paths)
        return [
            (progress["batch_no"], progress["input_rows"])
            for progress in map(json.loads, stdout.splitlines())
        ]

    assert [run_batch(timestamp_at(days=day)) for day in (5, 6, 0)] == [
        [(0, 2)],
        [(1, 2)],
        [(2, 2)],
    ]
    assert values(spark.read.parquet(f"{output}/wide"), "detail_id") == [15, 20, 21]


def test_warehouse_jobs_run_together_or_independently(run, catch_up, data):
    table_kinds = {"order_info": "fact", "order_detail": "fact", "user_info": "dim"}
    entry_event = {"common": {"mid": "a", "uid": "1"}, "page": {}, "ts": epoch_ms_at()}
    data.deliver(
        log_messages=[make_message(entry_event)],
        db_messages=order_messages(),
        route_config=[
            {"table_name": table, "kind": kind} for table, kind in table_kinds.items()
        ],
    )
    tables = {"log": "log_messages", "changes": "db_messages", "routes": "route_config"}
    sources = {option: data.table(name) for option, name in tables.items()}
    for jobs, expected_dau in (
        ("router,orders,daily_active", 0),
        ("log,daily_active", 1),
    ):
        warehouse_path = catch_up(
            "run-warehouse", jobs=jobs, dimensions=data.path, **sources
        )
        dau_report = json.loads(
            run("active-devices", table=f"{warehouse_path}/daily_active", day=DAY)
        )
        assert dau_report["dauTotal"] == expected_dau
    query_options = {
        "table": f"{warehouse_path}/orders",
        "text": "zuvo",
        "day": DAY,
        "by": "gender",
    }
    assert json.loads(run("item-sales", **query_options)) == [
        {"name": "女", "value": 0.2}
    ]

    tables = {
        "daily_active": f"{warehouse_path}/daily_active",
        "orders": f"{warehouse_path}/orders",
    }
    for expected_days in ([DAY], []):
        erased_days = json.loads(
            run("erase-deleted-users", changes=sources["changes"], **tables)
        )
        assert erased_days == dict.fromkeys(tables, expected_days)
    assert json.loads(run("item-sales", **query_options)) == []


def test_collection_queries_reflect_incremental_updates(run, catch_up, data):
    def ingest_and_query(command, **options):
        collection_path = catch_up(
            "keep-documents", source=data.table("movie_requests")
        )
        return json.loads(run(command, collection=collection_path, **options))

    put_request = {
        "op": "put",
        "name": "Red Sea",
        "score": 7.0,
        "actor_list": [{"name": "Ada"}],
    }
    data.deliver(
        movie_requests=[{**put_request, "request_no": i, "id": str(i)} for i in (1, 2)]
    )
    assert ingest_and_query("get-document", document_id="1")["actor_list"] == [
        {"name": "Ada"}
    ]
    edits = [{"op": "delete", "id": "1"}, {"op": "update", "id": "2", "score": 9.0}]
    data.deliver(
        movie_requests=[{**edit, "request_no": i} for i, edit in enumerate(edits, 3)]
    )
    assert ingest_and_query("get-document", document_id="1") is None
    result = ingest_and_query("search-documents", text="sea", min_score=8)
    assert (result["total"], result["hits"][0]["highlight"]) == (1, "Red <em>Sea</em>")
    assert ingest_and_query("rank-actors") == [
        {"rank_no": 1, "actor": "Ada", "movie_count": 1, "avg_score": 9}
    ]


def test_jobs_doc_lists_every_command():
    jobs_doc = Path(__file__).parents[1] / "JOBS.md"
    documented_commands = re.findall(r"^\| `(\w+)`", jobs_doc.read_text(), re.MULTILINE)
    assert documented_commands == [
        command.__name__ for command in cli.discover_commands()
    ]


def test_plan_accepts_parameters_and_saves_result(spark, run, data, output):
    data.deliver(
        movies=[{"id": str(i), "name": "Blue", "score": float(i)} for i in range(1, 6)]
    )
    search_options = {"text": "blue", "min_score": 2, "start": 1, "k": 2}
    run("movie-filtered-search", data_dir=data.path, save_to=output, **search_options)
    assert values(spark.read.parquet(output), "id", "total") == [("3", 4), ("4", 4)]


@pytest.mark.parametrize(
    ("command", "options"),
    [
        ("active-devices", {"day": "2024-02-30"}),
        ("item-sales", {"day": DAY, "text": "tea", "by": "height"}),
        ("item-details", {"day": DAY, "text": "tea", "page_no": 0}),
        ("item-details", {"day": DAY, "text": "tea", "page_size": 10**6}),
        ("item-buckets", {"day": DAY, "text": "tea", "field": "height"}),
    ],
)
def test_rejects_invalid_query_options(run, output, command, options):
    with pytest.raises(SystemExit):
        run(command, table=output, **options)
