"""Helpers for comparing query results with expected rows, ignoring row order."""

import json
import math
import os
from collections.abc import Iterable, Iterator
from decimal import Decimal

import duckdb
import pyarrow as pa

from tillstream.sources.catalog import INPUT_SCHEMAS, table_path

_JSON_COLUMNS = ("data", "err")


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a query in an in-process DuckDB with the input tables registered as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = table_path(data_dir, name)
            connection.read_parquet(
                f"{path}/*" if os.path.isdir(path) else path
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query and return its rows as tuples, with JSON columns normalised."""
    return list(_normalised_rows(run_duckdb_query(sql, data_dir)))


def canonical_json(text: str) -> str:
    """Normalise the whitespace, key order and number formatting of a JSON string."""

    def parse_number(number: str) -> dict[str, str]:
        return {"number": f"{Decimal(number).normalize():f}"}

    return json.dumps(
        json.loads(text, parse_float=parse_number, parse_int=parse_number),
        sort_keys=True,
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows."""
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} != {expected_field}"
    assert_same_rows(_normalised_rows(actual), _normalised_rows(expected))


def _normalised_rows(table: pa.Table) -> Iterator[tuple]:
    for row in table.to_pylist():
        yield tuple(
            canonical_json(value) if name in _JSON_COLUMNS else value
            for name, value in row.items()
        )


def _sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(
        [f"{value:.6g}" for value in row if isinstance(value, float)]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11) or repr(left) == repr(right)
    return left == right
