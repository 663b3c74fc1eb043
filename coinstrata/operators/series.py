"""Helpers for per-coin daily time series in the Silver history.

The history has one row per coin and date, so the number of dates bounds the length of each series.
Per-coin windows and arrays therefore stay small regardless of the number of coins.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coinstrata.functions.columns import ColumnOrName


def coin_window() -> WindowSpec:
    """Return a per-coin window ordered by date. All coin windows share its shuffle and sort."""
    return Window.partitionBy("coin_id").orderBy(F.unix_date("snapshot_date"))


def coin_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-coin window over the calendar-day offsets ``start`` to ``end``, inclusive."""
    return coin_window().rangeBetween(start, end)


def coin_preceding_window() -> WindowSpec:
    """Return a per-coin window over all rows before the current row's date."""
    return coin_range_window(Window.unboundedPreceding, -1)


def value_at_day_offset(column: ColumnOrName, offset: int) -> Column:
    """Return the coin's value ``offset`` calendar days later, or null if that date is missing."""
    return F.first(column).over(coin_range_window(offset, offset))


def log_return() -> Column:
    """Compute the log return since the previous calendar day, or null if that date is missing."""
    return F.log(
        F.try_divide("current_price", value_at_day_offset("current_price", -1))
    )


def daily_returns(history: DataFrame) -> DataFrame:
    """Return ``coin_id``, ``snapshot_date`` and ``log_return``, excluding null returns."""
    returns = history.select(
        "coin_id", "snapshot_date", log_return().alias("log_return")
    )
    return returns.filter(F.isnotnull("log_return"))


def collect_series(*columns: ColumnOrName) -> Column:
    """Aggregate a coin's rows into an array of ``snapshot_date`` and ``columns``, oldest first."""
    return F.sort_array(F.collect_list(F.struct("snapshot_date", *columns)))


def global_date_window() -> WindowSpec:
    """Return an unpartitioned window ordered by date. Use only on data with one row per date."""
    return Window.orderBy(F.unix_date("snapshot_date"))


def snapshot_calendar(df: DataFrame) -> DataFrame:
    """Return each distinct date with its ``ordinal``, ``previous_date`` and ``next_date``."""
    dates = df.select("snapshot_date").distinct()
    return dates.select(
        "snapshot_date",
        F.row_number().over(global_date_window()).alias("ordinal"),
        F.lag("snapshot_date").over(global_date_window()).alias("previous_date"),
        F.lead("snapshot_date").over(global_date_window()).alias("next_date"),
    )


def latest_date(df: DataFrame) -> Column:
    """Return the latest snapshot date as a scalar subquery."""
    return df.agg(F.max("snapshot_date")).scalar()
