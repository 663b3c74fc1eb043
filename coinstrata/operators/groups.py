"""Deduplication and top-N selection without shuffling a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.columns import ColumnOrName


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep each key's greatest row by ``order_by``, then by the other columns; nulls sort lowest.

    Partial aggregation means each input partition shuffles at most one row per key. The result
    does not depend on row order or duplicates, and streaming input is supported.
    """
    other_cols = [
        name for name in df.columns if name not in key_cols and name not in order_by
    ]
    deduplicated = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("best")
    )
    return deduplicated.select(
        *[name if name in key_cols else f"best.{name}" for name in df.columns]
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Keep each group's first ``limit`` rows, numbered from 1 in ``position``.

    Each input partition is first reduced to its local top N per group. Spark does this
    automatically for small limits; for larger ones it is done explicitly.
    """

    def take_top_n(
        candidates: DataFrame, partition_by: Sequence[ColumnOrName]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn("position", row_number).filter(
            F.col("position") <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(df, [*group_cols, F.spark_partition_id()])
    return take_top_n(df, group_cols).withColumn(
        "position", F.col("position").cast("long")
    )
