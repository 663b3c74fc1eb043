"""Per-partition statistics and checksums for reconciling a rewritten table with its source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.numbers import widen_to_decimal
from coinstrata.session import checkpoint
from coinstrata.sources.table import Table


def build_inventory(table: Table) -> DataFrame:
    """Compute each partition's file count, byte size, row count and order-independent checksum."""
    columns = table.schema.names
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*columns, *[F.isnull(name) for name in columns])
    file_stats_df = (
        table.scan()
        .groupBy(table.partition_by, "_metadata.file_path", "_metadata.file_size")
        .agg(
            F.count("*").alias("rows"),
            F.sum(widen_to_decimal(row_hash)).alias("checksum"),
        )
    )
    partition_stats_df = file_stats_df.groupBy(table.partition_by).agg(
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("rows").alias("rows"),
        F.sum("checksum").alias("checksum"),
    )
    return checkpoint(partition_stats_df)


def verify_inventory(table: Table, expected_df: DataFrame) -> DataFrame:
    """Return the table's inventory; raise if row counts or checksums differ from those expected."""
    actual_df = build_inventory(table)
    match_counts_df = (
        expected_df.unionByName(actual_df)
        .groupBy(table.partition_by, "rows", "checksum")
        .count()
    )
    if not match_counts_df.filter(F.col("count") != 2).isEmpty():
        raise RuntimeError(f"{table.path} does not hold the same rows as its source")
    return actual_df
