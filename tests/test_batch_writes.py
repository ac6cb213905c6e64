"""Tests for backfills, merges and document updates: options, side outputs and reruns."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_same_rows
from tests.odd_tables import generate_edge_case_tables
from tests.parallel import side_by_side
from tests.rows import (
    timestamp_at,
    make_cdc_message,
    make_order_header,
    make_order_line,
    epoch_ms_at,
    values,
    view,
)
from tillstream import services
from tillstream.plans import changes, daily_active, movies, orders, sales
from tillstream.schemas import MOVIE
from tillstream.streaming.runner import AVAILABLE_NOW
from tillstream.warehouse.activity import daily_active_table
from tillstream.warehouse.erasure import PERSONAL_FIELDS, erase_users
from tillstream.warehouse.orders import OrderTables

pytestmark = side_by_side


def test_dau_backfill_overwrites_only_requested_partitions(spark, data, output):
    data.deliver(
        page_log=[
            view("a", epoch_ms_at(days=day, hours=9), user_id="1") for day in (-1, 0, 1)
        ]
    )
    daily_active.dau_backfill(spark, data.path, output=output)
    data.deliver(
        page_log=[view("a", epoch_ms_at(days=day), user_id="1") for day in (-1, 0, 1)],
        user_info=[{"id": 1, "gender": "M"}],
    )
    day = "2024-01-15"
    for _ in range(2):
        result_df = daily_active.dau_backfill(
            spark, data.path, day, day, enrich=True, output=output
        )
        assert [hour for _, hour in values(result_df, "dt", "hr")] == ["09", "00", "09"]
    assert values(spark.read.parquet(f"{output}/daily_active"), "user_gender") == [
        None,
        None,
        "M",
    ]


def test_backfill_of_streamed_table_preserves_user_and_province_attributes(
    spark, odd_dir, output
):
    columns = "dt", "mid", "ts", "user_gender", "province_name"
    streamed_rows = values(
        daily_active.dau_table_stream(spark, odd_dir, output=output), *columns
    )
    daily_active.dau_backfill(spark, odd_dir, output=output)
    backfilled_df = (
        daily_active_table(spark, f"{output}/daily_active")
        .read()
        .filter("msg_partition < 0")
    )
    assert set(values(backfilled_df, *columns)) <= set(streamed_rows)
    assert any(values(backfilled_df, "province_name"))


def test_erasure_purges_pii_from_all_files_and_skips_unaffected_partitions(
    spark, data, output
):
    data.deliver(user_info=[{"id": 7, "gender": "F", "birthday": "2000-01-01"}])
    first_batch = [
        view("a", epoch_ms_at(days=day, hours=9), user_id=user_id)
        for day, user_id in enumerate(["7", "7", "007"])
    ]
    # The second day's row is superseded by another user's row, but remains in a data file.
    for views in (first_batch, [view("a", epoch_ms_at(days=1), user_id="8")]):
        daily_active.dau_table_stream(
            spark, data.deliver(page_log=views), output=output
        )
    table = daily_active_table(spark, f"{output}/daily_active")
    unaffected_files = table.read(["2024-01-17"]).inputFiles()
    assert erase_users(table, spark.range(7, 8)) == ["2024-01-15", "2024-01-16"]
    assert erase_users(table, spark.range(7, 8)) == []
    all_files_df = spark.read.parquet(
        *map(str, Path(table.folder.path).glob("**/dt=*/*.parquet"))
    )
    assert values(all_files_df, *PERSONAL_FIELDS) == [
        (user_id, None, None) for user_id in (None, "007", "8")
    ]
    assert table.read(["2024-01-17"]).inputFiles() == unaffected_files


def test_stream_and_backfill_assign_same_local_dates(spark, data, output):
    zone, day = "Asia/Shanghai", "2024-01-15"
    data.deliver(page_log=[view("a", epoch_ms_at(hours=hour)) for hour in (-9, -8, 1)])
    table_path = f"{output}/daily_active"
    source = data.table("page_log")
    services.keep_daily_active(
        spark,
        source,
        data.path,
        table_path,
        f"{output}/checkpoint",
        AVAILABLE_NOW,
        zone=zone,
    ).awaitTermination()
    streamed_rows = values(daily_active_table(spark, table_path).read(), "dt", "hr")
    backfilled_df = daily_active.dau_backfill(
        spark, data.path, day, day, zone=zone, output=output
    )
    assert (
        streamed_rows
        == values(backfilled_df, "dt", "hr")
        == [("2024-01-14", "23"), (day, "00")]
    )


def test_order_backfill_overwrites_only_requested_partitions(spark, data, output):
    headers = [
        make_order_header(1, create_time="2024-01-14 23:59:59"),
        make_order_header(2),
    ]
    data.deliver(
        order_info=headers,
        order_detail=[make_order_line(10, 1), make_order_line(20, 2)],
    )
    orders.order_wide_backfill(spark, data.path, output=output)
    data.deliver(order_detail=[make_order_line(11, 1), make_order_line(21, 2)])
    result_df = orders.order_wide_backfill(
        spark, data.path, first_day="2024-01-15", output=output
    )
    assert values(result_df, "detail_id") == [10, 20, 21]


def test_cdc_backfill_inserts_missing_lines_and_preserves_existing_rows(
    spark, data, output
):
    created = {"create_time": "2024-01-15 09:00:00"}
    data.deliver(
        db_messages=[
            make_cdc_message(
                "user_info", "insert", id=1, gender="F", birthday="2000-01-01"
            ),
            make_cdc_message(
                "order_info", "insert", id=5, user_id=1, total_amount="2.50", **created
            ),
            make_cdc_message(
                "order_detail", "insert", id=10, order_id=5, sku_name="Tea"
            ),
            make_cdc_message(
                "user_info", "update", timestamp_at(hours=1), id=1, gender="M"
            ),
            make_cdc_message(
                "order_detail", "insert", timestamp_at(hours=30), id=11, order_id=5
            ),
        ]
    )
    orders.changes_to_order_wide(spark, data.path, output=output)
    wide_table = OrderTables(spark, output).wide
    (streamed_row,) = values(wide_table.read())
    backfilled_df = orders.changes_order_backfill(spark, data.path, output=output)
    assert values(backfilled_df, "detail_id", "user_gender") == [(10, "F"), (11, "F")]
    assert streamed_row in values(wide_table.read())


@pytest.mark.parametrize(
    ("drop_deleted", "users"),
    [(False, [(1, "F", True), (2, None, False)]), (True, [(2, None, False)])],
)
def test_user_changes_merge_incrementally(spark, data, output, drop_deleted, users):
    data.deliver(user_info=[{"id": 1, "gender": "F"}, {"id": 2, "gender": "M"}])
    deletes = [
        make_cdc_message("user_info", "delete", id=user_id, gender="F")
        for user_id in (1, 2)
    ]
    for messages in (
        deletes,
        [make_cdc_message("user_info", "insert", timestamp_at(hours=1), id="2")],
    ):
        data.deliver(db_messages=messages)
        merged_df = changes.user_dimension_merge(spark, data.path, drop_deleted, output)
    assert values(merged_df, "id", "gender", "deleted") == users


def test_each_post_appends_document_with_stable_id(spark, odd_dir, output):
    def append_and_collect(write_id):
        return (
            movies.movie_append_auto_id(spark, odd_dir, write_id, output)
            .toArrow()
            .to_pylist()
        )

    def to_comparable_row(origin, document):
        return origin, *(document[name] for name in MOVIE.names if name != "id")

    tables = generate_edge_case_tables()
    posts = [request for request in tables["movie_requests"] if request["op"] == "post"]
    first_result = append_and_collect("monday")
    assert_same_rows(
        [to_comparable_row(document["origin"], document) for document in first_result],
        [to_comparable_row(f"movie:{movie['id']}", movie) for movie in tables["movies"]]
        + [to_comparable_row(f"post:{post['request_no']}", post) for post in posts],
    )
    initial_files = set(Path(output).rglob("*.parquet"))
    assert len(append_and_collect("monday")) == len(first_result)
    second_result = append_and_collect("tuesday")
    assert len({document["id"] for document in second_result}) == len(
        first_result
    ) + len(posts)
    assert all(document in second_result for document in first_result)
    assert initial_files < set(Path(output).rglob("*.parquet"))


def test_updates_to_unknown_ids_are_written_to_failed_output(spark, data, output):
    requests = [
        {"request_no": request_no, "op": "update", "id": movie_id}
        for request_no, movie_id in enumerate(["1", "2", None])
    ]
    data.deliver(movies=[{"id": "1"}], movie_requests=requests)
    movies.movie_partial_update(spark, data.path, output)
    assert values(spark.read.parquet(f"{output}/failed"), "request_no") == [1, 2]


def test_update_by_query_allows_any_field_except_id(spark, data):
    data.deliver(movies=[{"id": "1", "score": 2.5}, {"id": "2"}])
    updated_df = movies.movie_update_by_query(spark, data.path, "score", "2.5", "3")
    assert values(updated_df, "id", "score", "updated") == [
        ("1", 3.0, True),
        ("2", None, False),
    ]
    with pytest.raises(ValueError):
        movies.movie_update_by_query(spark, data.path, "id", "1", "2")


def test_document_edit_rejects_overwriting_its_input(spark, data):
    with pytest.raises(AnalysisException):
        movies.movie_delete_by_id(spark, data.path, output=data.table("movies"))


def test_item_export_writes_json_partitioned_by_date(spark, data, output):
    lines = [make_order_line(detail_id, 1, sku_name="Tea") for detail_id in (1, 2, 3)]
    data.deliver(order_info=[make_order_header(1)], order_detail=lines)
    sales.detail_by_item_export(spark, data.path, "tea", page_size=2, output=output)
    files = Path(output, "create_date=2024-01-15").glob("*.json")
    hits = [
        json.loads(json_line)
        for path in files
        for json_line in path.read_text().splitlines()
    ]
    assert sorted((hit["detail_id"], hit["page_no"]) for hit in hits) == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
