"""Skew-resistant row numbers, running totals and previous values within groups of any size.

A window partitioned by a date or a hot coin key sends the whole group to one task. These operators
instead split the sorted data into evenly sized range partitions, ignoring group boundaries. Each
partition is processed independently, and a summary of about one row per partition carries state
across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.columns import ColumnOrName
from coinstrata.session import checkpoint

_PARTITION_COLUMN = "_slice"
_SEQUENCE_COLUMN = "_sequence"


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort ``df`` and add a partition id and an increasing number, consecutive within a partition.

    Range boundaries are sampled, so the checkpoint keeps them stable across later reads and retries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index_columns = {
        _PARTITION_COLUMN: F.spark_partition_id(),
        _SEQUENCE_COLUMN: F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(index_columns))


def rank_within_group(
    df: DataFrame,
    group_key: str,
    order_by: Sequence[ColumnOrName],
    amount: Column | None = None,
) -> DataFrame:
    """Number each group's rows from 1 by ``order_by``, which must have no ties within a group.

    Adds ``position`` and the group's ``row_count``. If ``amount`` is given, also adds
    ``running_total``, including the current row, and the group's ``total``. One row per group is
    broadcast, so the group key must have bounded cardinality, as calendar dates do.
    """
    partitioned = _range_partition_and_sort(df, [group_key, *order_by])
    segment_keys = [group_key, _PARTITION_COLUMN]
    group_window = Window.partitionBy(group_key)
    preceding_window = group_window.orderBy(_PARTITION_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )

    segment_stats = partitioned.groupBy(*segment_keys).agg(
        F.min(_SEQUENCE_COLUMN).alias("first"),
        F.count("*").alias("rows"),
        F.sum(F.lit(0) if amount is None else amount).alias("amount"),
    )
    # One row per group, plus at most one per partition boundary.
    offsets = segment_stats.select(
        *segment_keys,
        (F.zeroifnull(F.sum("rows").over(preceding_window)) + 1 - F.col("first")).alias(
            "_shift"
        ),
        F.zeroifnull(F.sum("amount").over(preceding_window)).alias("_carried"),
        F.sum("rows").over(group_window).alias("row_count"),
        F.sum("amount").over(group_window).alias("total"),
    )

    new_columns = [
        (F.col(_SEQUENCE_COLUMN) + F.col("_shift")).alias("position"),
        "row_count",
    ]
    if amount is not None:
        running_window = Window.partitionBy(*segment_keys).orderBy(_SEQUENCE_COLUMN)
        new_columns += [
            (F.col("_carried") + F.sum(amount).over(running_window)).alias(
                "running_total"
            ),
            "total",
        ]
    return partitioned.join(F.broadcast(offsets), segment_keys).select(
        *df.columns, *new_columns
    )


def with_previous_value(
    df: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` with the last non-null ``value`` in preceding rows of the same key."""
    partitioned = _range_partition_and_sort(df, [key, *order_by])

    def previous_non_null(column: ColumnOrName, window: Window) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(column, ignorenulls=True).over(preceding_window)

    non_null_entry = F.when(
        value.isNotNull(), F.struct(_SEQUENCE_COLUMN, key, value.alias("value"))
    )
    last_entries = partitioned.groupBy(_PARTITION_COLUMN).agg(
        F.max(non_null_entry).alias("tail")
    )
    # One row per partition, so the size is bounded by the number of shuffle partitions.
    carry_over = last_entries.select(
        _PARTITION_COLUMN,
        previous_non_null("tail", Window.orderBy(_PARTITION_COLUMN)).alias("_carried"),
    )

    local_value = previous_non_null(
        value, Window.partitionBy(key, _PARTITION_COLUMN).orderBy(_SEQUENCE_COLUMN)
    )
    carried_value = F.when(
        F.col(f"_carried.{key}") == F.col(key), F.col("_carried.value")
    )
    return partitioned.join(F.broadcast(carry_over), _PARTITION_COLUMN).select(
        *df.columns, F.coalesce(local_value, carried_value).alias(output_column)
    )


def join_as_of(
    df: DataFrame,
    states: DataFrame,
    key: str,
    row_time: str,
    state_time: str,
    row_id: str,
) -> DataFrame:
    """Add ``state``: the key's latest row of ``states`` at or before each row's time, or null.

    ``states`` must be unique by key and time, and ``df`` by ``row_id``. Both are unioned into one
    timeline, so the join costs a sort and avoids a Cartesian product of rows and states.
    """
    state = F.struct(*[name for name in states.columns if name != key])
    timeline = df.withColumn("_at", F.col(row_time)).unionByName(
        states.select(key, F.col(state_time).alias("_at"), state.alias("_state")),
        allowMissingColumns=True,
    )
    order_by = ["_at", F.asc_nulls_first(row_id)]
    matched = with_previous_value(timeline, key, order_by, F.col("_state"), "state")
    return matched.filter(F.isnull("_state")).select(*df.columns, "state")
