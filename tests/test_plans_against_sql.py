"""Test that every plan with a reference SQL query returns the same result as that query."""

import pytest

from tests.compare import assert_same_table, run_duckdb_query
from tests.parallel import side_by_side
from tests.statements import REFERENCE_SQL

pytestmark = [side_by_side, pytest.mark.parametrize("plan", REFERENCE_SQL)]


def test_matches_sql_on_edge_cases_across_partitions(spread_spark, odd_dir, plan):
    expected = run_duckdb_query(REFERENCE_SQL[plan], odd_dir)
    assert expected.num_rows > 0, "the odd tables do not exercise this plan"
    assert_same_table(plan(spread_spark, odd_dir).toArrow(), expected)


def test_matches_sql_on_sample_tables(spark, small_dir, plan):
    assert_same_table(
        plan(spark, small_dir).toArrow(),
        run_duckdb_query(REFERENCE_SQL[plan], small_dir),
    )


def test_matches_sql_on_empty_tables(spark, empty_dir, plan):
    assert_same_table(
        plan(spark, empty_dir).toArrow(),
        run_duckdb_query(REFERENCE_SQL[plan], empty_dir),
    )
