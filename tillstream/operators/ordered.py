"""Skew-resistant running aggregates over each key's ordered rows.

A plain window sorts all rows of a key in one task. :func:`add_running_aggregates` instead
range-partitions the rows into equal-sized slices, so a hot key spans many tasks. It aggregates each
slice to one row per key, computes prefix aggregates across slices, and prepends each slice's prefix
as an extra row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    first,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tillstream.functions.values import to_column
from tillstream.sources.workspace import checkpoint_eagerly

_SLICE_COLUMN = "_slice"
_IS_ROW_COLUMN = "_is_row"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value`` over a key's rows up to the current row.

    ``fold`` aggregates an ordered window; ``reduce`` aggregates a group, given each row's position.
    """

    value: Column
    fold: Callable[[Column], Column]
    reduce: Callable[[Column, Column], Column]
    includes_current: bool = True
    backwards: bool = False


def running_sum(value: Column | str) -> RunningAggregate:
    """Sum ``value`` up to and including the current row."""
    return RunningAggregate(to_column(value), F.sum, lambda values, _: F.sum(values))


def running_count(backwards: bool = False) -> RunningAggregate:
    """Number each key's rows from 1, starting at the last row if ``backwards`` is set."""
    return replace(running_sum(lit(1).cast("long")), backwards=backwards)


def running_max(value: Column | str) -> RunningAggregate:
    """Take the maximum ``value`` up to and including the current row."""
    return RunningAggregate(to_column(value), F.max, lambda values, _: F.max(values))


def running_first(value: Column | str) -> RunningAggregate:
    """Take the first non-null ``value`` up to and including the current row."""
    return RunningAggregate(
        to_column(value),
        partial(first, ignorenulls=True),
        _make_non_null_reducer(min_by),
    )


def running_last(value: Column | str) -> RunningAggregate:
    """Take the last non-null ``value`` up to and including the current row."""
    return RunningAggregate(
        to_column(value), _last_non_null, _make_non_null_reducer(max_by)
    )


def previous_non_null(value: Column | str) -> RunningAggregate:
    """Take the last non-null ``value`` before each row. Wrap it in a struct to include nulls."""
    return RunningAggregate(
        to_column(value),
        _last_non_null,
        _make_non_null_reducer(max_by),
        includes_current=False,
    )


def following(value: Column | str) -> RunningAggregate:
    """Take the first non-null ``value`` after each row. Wrap it in a struct to include nulls."""
    reducer = _make_non_null_reducer(min_by)
    return RunningAggregate(
        to_column(value),
        _last_non_null,
        reducer,
        includes_current=False,
        backwards=True,
    )


def _last_non_null(values: Column) -> Column:
    return last(values, ignorenulls=True)


def _make_non_null_reducer(
    select_by: Callable[[Column, Column], Column],
) -> Callable[[Column, Column], Column]:
    return lambda values, position: select_by(
        values, when(values.isNotNull(), position)
    )


def add_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over each ``key`` in ascending ``order``.

    ``order`` must be unique within a key. An empty ``key`` treats the whole table as one group.
    The last stage of ``rows`` runs twice, once for sampling, so checkpoint it if it is expensive.
    """
    # Range boundaries are sampled, so checkpoint to give both branches the same slices.
    sliced = checkpoint_eagerly(
        rows.repartitionByRange(*key, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )
    with_values = sliced.withColumns(
        {name: agg.value for name, agg in aggregates.items()}
    )
    window_input = with_values.withColumn(_IS_ROW_COLUMN, lit(True))
    if not sliced.filter(col(_SLICE_COLUMN) > 0).isEmpty():
        prefixes = _compute_slice_prefixes(with_values, key, order, aggregates)
        window_input = window_input.unionByName(prefixes, allowMissingColumns=True)

    def build_slice_window(agg: RunningAggregate) -> WindowSpec:
        direction = desc if agg.backwards else asc
        window = Window.partitionBy(*key, _SLICE_COLUMN).orderBy(
            _IS_ROW_COLUMN, *map(direction, order)
        )
        return window.rowsBetween(
            Window.unboundedPreceding, 0 if agg.includes_current else -1
        )

    aggregated = window_input.withColumns(
        _build_window_columns(aggregates, build_slice_window)
    )
    return aggregated.filter(_IS_ROW_COLUMN).drop(_SLICE_COLUMN, _IS_ROW_COLUMN)


def _compute_slice_prefixes(
    sliced: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """For keys spanning multiple slices, return one row per slice aggregating those before it."""
    position = struct(*order)
    slice_totals = sliced.groupBy(*key, _SLICE_COLUMN).agg(
        *(
            agg.reduce(col(name), position).alias(name)
            for name, agg in aggregates.items()
        )
    )
    # Each key now has at most one row per slice, so this window stays small even for hot keys.
    key_window = Window.partitionBy(*key)

    def build_prefix_window(agg: RunningAggregate) -> WindowSpec:
        direction = desc if agg.backwards else asc
        return key_window.orderBy(direction(_SLICE_COLUMN)).rowsBetween(
            Window.unboundedPreceding, -1
        )

    prefixes = slice_totals.withColumns(
        {
            **_build_window_columns(aggregates, build_prefix_window),
            "_slices": count("*").over(key_window),
        }
    )
    return (
        prefixes.filter(col("_slices") > 1)
        .drop("_slices")
        .withColumn(_IS_ROW_COLUMN, lit(False))
    )


def _build_window_columns(
    aggregates: dict[str, RunningAggregate],
    build_window: Callable[[RunningAggregate], WindowSpec],
) -> dict[str, Column]:
    return {
        name: agg.fold(col(name)).over(build_window(agg))
        for name, agg in aggregates.items()
    }
