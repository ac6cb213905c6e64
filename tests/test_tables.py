"""Tests for keyed and append-only Parquet sinks: idempotency, crash recovery and write scope.

Tests that monkeypatch the sinks come first so they finish before the concurrent tests start.
"""

from itertools import product
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tests.parallel import side_by_side
from tests.rows import create_df, values
from tillstream.functions.dates import DayRange
from tillstream.schemas import LONG, STRING, build_schema
from tillstream.sources import tables
from tillstream.sources.folders import HadoopDirectory
from tillstream.sources.tables import (
    AppendOnlyTable,
    KeyedTable,
    sorts_after,
    reread_if_replaced,
)

SCHEMA = build_schema(dt=STRING, id=STRING, value=LONG)
MONDAY = "2024-01-15"
TUESDAY = "2024-01-16"
WEDNESDAY = "2024-01-17"


@pytest.fixture(scope="module")
def rows(spark):
    return lambda *records: create_df(spark, SCHEMA, records)


def make_daily_table(spark, path: str) -> KeyedTable:
    return KeyedTable(spark, path, SCHEMA, ["dt", "id"], "dt")


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def simulate_crash(*_):
    raise OSError("a crash made up for the test")


def test_recovers_from_interrupted_partition_rewrite(spark, rows, output, monkeypatch):
    table = make_daily_table(spark, output)
    table.upsert(rows((MONDAY, "kept", 1), (MONDAY, "changed", 1)))

    def delete_partition_and_crash(*_):
        for path in list_parquet_files(f"{output}/dt={MONDAY}"):
            path.unlink()
        simulate_crash()

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "_overwrite", delete_partition_and_crash)
        table.upsert(rows((MONDAY, "changed", 2)))
        table.rewrite([MONDAY])
    assert values(table.read(), "id", "value") == [("changed", 2), ("kept", 1)]
    table.upsert(rows((MONDAY, "changed", 2)))
    table.upsert(rows((MONDAY, "changed", 3)))
    table.recover()
    assert values(table.read(), "id", "value") == [("changed", 3), ("kept", 1)]


def test_many_small_appends_are_compacted(spark, rows, output, monkeypatch):
    table = make_daily_table(spark, output)
    monkeypatch.setattr(tables, "_SPARE_FILES", 2)
    for i in range(4):
        table.insert_new(rows((MONDAY, str(i), i), (MONDAY, "again", i)))
    assert len(list_parquet_files(output)) <= 2
    assert values(table.read(), "value") == [0, 0, 1, 2, 3]


def test_retrying_partial_append_does_not_duplicate_rows(
    spark, rows, output, monkeypatch
):
    table = AppendOnlyTable(spark, output, SCHEMA, ["dt"])
    batch_df = rows((MONDAY, "a", 1), (TUESDAY, "a", 2))
    original_rename = HadoopDirectory.rename_to
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            HadoopDirectory,
            "rename_to",
            lambda *args: simulate_crash(original_rename(*args)),
        )
        table.append(batch_df, "first")
    assert values(table.read(), "value") == [1]
    table.append(batch_df, "first")
    assert values(table.read(), "value") == [1, 2]
    table.append(batch_df, "second")
    assert values(table.read(), "value") == [1, 1, 2, 2]


@side_by_side
def test_missing_table_or_partition_reads_as_empty(spark, rows, output):
    table = make_daily_table(spark, output)
    assert values(table.read()) == []
    table.upsert(rows((MONDAY, "a", 1), (MONDAY, "b", 1)))
    assert values(table.read([TUESDAY])) == []
    assert values(table.read_field("value", [TUESDAY])) == []
    assert values(table.read_field("value", [MONDAY]), "value") == ["1", "1"]


@side_by_side
def test_upsert_preserves_existing_files_and_is_idempotent(spark, rows, output):
    table = make_daily_table(spark, output)
    table.upsert(rows((MONDAY, "a", 1), (TUESDAY, "a", 1), (WEDNESDAY, "a", 1)))
    files_before = list_parquet_files(output)
    updates_df = rows((TUESDAY, "b", 2), (WEDNESDAY, "a", None))
    table.upsert(updates_df)
    files_after = list_parquet_files(output)
    table.upsert(updates_df)
    assert files_before < files_after == list_parquet_files(output)
    assert values(table.read([TUESDAY, WEDNESDAY]), "value") == [None, 1, 2]


@side_by_side
def test_single_row_upsert_writes_only_one_row(spark, output):
    initial_df = spark.range(100_000).withColumn("value", lit(0))
    table = KeyedTable(spark, output, initial_df.schema, ["id"])
    table.upsert(initial_df)
    files_before = list_parquet_files(output)
    table.upsert(spark.range(7, 8).withColumn("value", lit(1)))
    assert files_before < list_parquet_files(output)
    assert (
        spark.read.parquet(*map(str, list_parquet_files(output) - files_before)).count()
        == 1
    )
    assert table.read().agg(count("*"), F.sum("value")).first() == (100_000, 1)


@side_by_side
@pytest.mark.parametrize(("seed", "divide_by"), [(1, "dt"), (3, None)])
def test_random_upserts_and_deletes_match_dict_model(
    spark, rows, output, seed, divide_by
):
    table = KeyedTable(spark, output, SCHEMA, ["dt", "id"], divide_by)
    keys = [
        (dt, row_id)
        for dt in (MONDAY, "a:b/c=%20 ", None)
        for row_id in ("a", "", None)
    ]
    rng, expected = Random(seed), {}
    for _ in range(4):
        batch = {key: rng.choice([-1, -1, 1, 2, None]) for key in rng.sample(keys, 6)}
        table.upsert(
            rows(*((*key, value) for key, value in batch.items())),
            delete_if=col("value") < 0,
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value != -1
        }
        assert {row[:2]: row[2] for row in values(table.read())} == expected
        assert table.read().count() == len(expected)
    table.rewrite(table.divisions())
    assert {row[:2]: row[2] for row in values(table.read())} == expected
    assert spark.read.parquet(output).count() == len(expected)


@side_by_side
def test_older_row_does_not_replace_newer_row(spark, rows, output):
    table = make_daily_table(spark, output)
    table.upsert(rows((MONDAY, "a", 5), (MONDAY, "b", 5)))
    table.upsert(
        rows((MONDAY, "a", 4), (MONDAY, "b", 6)), replace_if=sorts_after("value")
    )
    assert values(table.read(), "id", "value") == [("a", 5), ("b", 6)]


@side_by_side
def test_read_retries_when_files_are_replaced(spark, rows, output):
    table = make_daily_table(spark, output)
    table.upsert(rows((MONDAY, "a", 1)))

    @reread_if_replaced
    def read_during_overwrite():
        partition_df = table.read([MONDAY])
        if values(partition_df, "value") == [1]:
            table.overwrite(rows((MONDAY, "a", 2)))
        return values(partition_df, "value")

    assert read_during_overwrite() == [2]


@side_by_side
def test_load_once_does_not_restore_deleted_rows(spark, rows, output):
    table = make_daily_table(spark, output)
    initial_df = rows((MONDAY, "a", 1))
    table.load_once(initial_df)
    table.upsert(initial_df, delete_if=lit(True))
    table.load_once(initial_df)
    assert values(table.read()) == []


@side_by_side
def test_overwrite_replaces_only_partitions_in_date_range(spark, rows, output):
    table = make_daily_table(spark, output)
    table.overwrite(rows(*product([MONDAY, TUESDAY, WEDNESDAY], "abcd", [1])))
    table.upsert(rows((TUESDAY, "a", 5), (WEDNESDAY, "a", 5)))
    monday_files = list_parquet_files(f"{output}/dt={MONDAY}")
    table.overwrite(rows((TUESDAY, "z", 2)), DayRange(TUESDAY, WEDNESDAY))
    assert values(table.read([TUESDAY, WEDNESDAY])) == [(TUESDAY, "z", 2)]
    assert list_parquet_files(f"{output}/dt={MONDAY}") == monday_files
    assert values(spark.read.parquet(output), "id") == [*"abcdz"]


@side_by_side
def test_partition_column_must_be_part_of_key(spark, output):
    with pytest.raises(ValueError):
        KeyedTable(spark, output, SCHEMA, ["id"], "dt")
