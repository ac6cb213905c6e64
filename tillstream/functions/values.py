"""Column helpers for null handling and exact monetary sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

NONE_LABEL = "(none)"


def to_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def coalesce_label(column: Column | str, label: str = NONE_LABEL) -> Column:
    """Replace nulls with ``label`` so that they form a visible group in reports."""
    return coalesce(column, lit(label))


def coalesce_zero(column: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(column, lit(0))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for an all-null group. Decimals stay exact to the cent."""
    return coalesce_zero(F.sum(column))
