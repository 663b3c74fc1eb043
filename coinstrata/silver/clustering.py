"""Cluster Silver by coin ID so that a single-coin lookup reads one file per date partition.

A single load already writes disjoint ID ranges, but later appends to a partition overlap them.
"""

import dataclasses

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.operators.ordering import rank_within_group
from coinstrata.sources.inventory import build_inventory, verify_inventory
from coinstrata.sources.table import Table

ROWS_PER_FILE = 1_000_000


def cluster_by_coin(
    source: Table, target: Table, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Copy Silver to an empty table, with up to ``rows_per_file`` consecutive coin IDs per file.

    Raises if any partition's rows differ in the copy. Returns ``files`` and ``rows`` per date.
    """
    if rows_per_file <= 0:
        raise ValueError("the target file size must be positive")
    if target.open().dates():
        raise ValueError(f"{target.path} already holds data")
    ranked_df = rank_within_group(source.read(), "snapshot_date", ["coin_id"])
    # A task may write several files per date. All but the last are full, so file boundaries align.
    clustered_df = (
        ranked_df.repartition(
            "snapshot_date", F.floor((F.col("position") - 1) / rows_per_file)
        )
        .select(*source.schema.names)
        .sortWithinPartitions("snapshot_date", "coin_id")
    )
    dataclasses.replace(target, rows_per_file=rows_per_file).save(
        clustered_df, "append"
    )
    return verify_inventory(target.open(), build_inventory(source)).drop("checksum")


def with_file_numbers(silver: Table) -> DataFrame:
    """Add ``file_no`` to each row, numbering each date's files from 1 by minimum coin ID."""
    silver_df = silver.scan().select("*", "_metadata.file_path")
    files_df = silver_df.groupBy("snapshot_date", "file_path").agg(
        F.min("coin_id").alias("least")
    )
    file_number = F.row_number().over(
        Window.partitionBy("snapshot_date").orderBy("least")
    )
    file_numbers_df = files_df.select(
        "file_path", file_number.cast("long").alias("file_no")
    )
    return silver_df.join(file_numbers_df, "file_path").drop("file_path")
