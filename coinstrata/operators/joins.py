"""Joins that are robust to skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 1_000_000

_ALL_PARTITIONS = 2**31 - 1


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to an aggregate with one row per join key.

    AQE splits a skewed key across tasks only if both sides come directly from a shuffle. An
    aggregate is already partitioned by its key and would skip that shuffle, so a no-op coalesce
    hides its partitioning from the planner.
    """
    return df.join(lookup_df.coalesce(_ALL_PARTITIONS), list(on), how)


def join_by_date(
    df: DataFrame, daily_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a table with a few narrow rows per date, to avoid shuffling ``df``.

    A century has 36,525 dates, so the broadcast stays small regardless of the size of ``df``.
    """
    return df.join(F.broadcast(daily_df), on if isinstance(on, str) else list(on), how)


def broadcast_if_small(df: DataFrame, max_row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its known row bound is within the limit."""
    return F.broadcast(df) if max_row_count <= BROADCAST_ROW_LIMIT else df
