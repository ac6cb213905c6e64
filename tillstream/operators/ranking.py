"""Deduplication, top-k selection and pagination. Each task prunes its rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, monotonically_increasing_id

from tillstream.operators.ordered import running_count, add_running_aggregates
from tillstream.sources.workspace import checkpoint_eagerly

SortOrder = Sequence[Column | str]

# Maximum number of rows each task may send to the single task that computes the global top-k.
_MAX_TOP_K_ROWS = 10_000


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    k: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit before and after the shuffle, so even a skewed group shuffles at most
    ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_per_key(rows: DataFrame, key: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in ``order``."""
    return top_per_group(rows, key, order, 1, "_place").drop("_place")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the last row in ``order``."""
    return first_per_key(rows, key, [desc(name) for name in order])


def top_rows(
    rows: DataFrame, order: SortOrder, k: int, skip: int = 0, rank_col: str = "rank_no"
) -> DataFrame:
    """Return the ``k`` rows after the first ``skip``, with their global rank in ``rank_col``.

    Deep pagination sorts and numbers all rows across multiple tasks.
    """
    if k < 0 or skip < 0:
        raise ValueError(f"cannot take {k} rows after skipping {skip}")
    if skip + k > _MAX_TOP_K_ROWS:
        sorted_rows = rows.orderBy(*order).withColumn(
            "_rising", monotonically_increasing_id()
        )
        ranked = add_running_aggregates(
            checkpoint_eagerly(sorted_rows),
            [],
            ["_rising"],
            **{rank_col: running_count()},
        )
        page = ranked.filter(col(rank_col).between(skip + 1, skip + k))
        return page.select(*rows.columns, col(rank_col).cast("int"))
    limited_rows = rows.orderBy(*order).limit(skip + k)
    ranked = limited_rows.withColumn(
        rank_col, F.row_number().over(Window.orderBy(*order))
    )
    return ranked.filter(col(rank_col) > skip)


def paginate(
    rows: DataFrame, order: SortOrder, page_no: int, page_size: int, rank_col: str
) -> DataFrame:
    """Return one page of the sorted rows. Page numbers start at 1."""
    if page_no < 1 or page_size < 1:
        raise ValueError(f"there is no page {page_no} of size {page_size}")
    return top_rows(rows, order, page_size, (page_no - 1) * page_size, rank_col)
