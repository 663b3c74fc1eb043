"""Small helpers for composing and evaluating Column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often it is used."""
    return F.transform(F.array(value), func)[0]


def with_optimiser_barrier(value: ColumnOrName) -> Column:
    """Wrap the value in a barrier that blocks projection collapsing and predicate pushdown.

    The result is a single-row generator, so it must be used as a top-level output column.
    """
    return F.explode(F.array(value))


def filter_not_null(df: DataFrame, col_name: str) -> DataFrame:
    """Drop rows where an expensive column is null; a plain filter would evaluate it twice."""
    return df.withColumn(col_name, with_optimiser_barrier(col_name)).filter(
        F.isnotnull(col_name)
    )
