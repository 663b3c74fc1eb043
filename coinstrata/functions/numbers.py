"""Safe arithmetic that returns null for undefined results instead of an error or infinity."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinstrata.functions.columns import ColumnOrName, as_column


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value, or null if it is infinite or NaN."""
    return F.when(F.abs(value) <= sys.float_info.max, as_column(value))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null on division by zero or overflow."""
    return finite_or_null(F.try_divide(numerator, denominator))


def safe_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage, or null on division by zero or overflow."""
    return finite_or_null(F.try_divide(numerator, denominator) * 100)


def percent_change(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return the percentage change from ``before`` to ``after``."""
    return (F.try_divide(after, before) - 1) * 100


def is_null_or_non_positive(value: ColumnOrName) -> Column:
    """Check whether the value is null, zero or negative. Never returns null."""
    return F.isnull(value) | (as_column(value) <= 0)


def widen_to_decimal(amount: ColumnOrName) -> Column:
    """Cast a 64-bit amount to decimal, so that its sums are exact and cannot overflow."""
    return as_column(amount).cast("decimal(20,0)")
