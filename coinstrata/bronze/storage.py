"""Bronze storage: partitioned writes, external table registration and file compaction."""

import dataclasses

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.times import readable_date
from coinstrata.operators.joins import join_by_date
from coinstrata.sources.inventory import build_inventory, verify_inventory
from coinstrata.sources.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def store_snapshots(snapshots_df: DataFrame, bronze_table: Table) -> int:
    """Append raw rows partitioned by date. Rows with unparseable dates go to the null partition."""
    return bronze_table.append(
        snapshots_df.withColumn("dt", readable_date("snapshot_date"))
    )


def register_external_table(bronze_table: Table, table_name: str) -> Table:
    """Register Bronze as an external table partitioned by ``dt``, if not already registered.

    Appends through the returned table are immediately visible under ``table_name``. Registering
    again discovers partitions added by other writers.
    """
    return dataclasses.replace(bronze_table, catalog_name=table_name).open()


def _with_null_safe_key(df: DataFrame) -> DataFrame:
    """Wrap ``dt`` in a struct to make it a null-safe join key."""
    return df.withColumn("partition", F.struct("dt")).drop("dt")


def compact(
    source: Table, target: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact Bronze into a new directory with files of about the target size.

    The source is not modified and no partition's file count increases. Raises if any partition's
    row count or checksum differs in the target. Returns one row per ``dt`` with the target's row,
    run and coin counts and the file counts before and after.
    """
    if target_file_bytes <= 0:
        raise ValueError("the target file size must be positive")
    if target.open().dates():
        raise ValueError(f"{target.path} already holds data")

    source_inventory_df = build_inventory(source)
    _write_balanced_files(source, target, source_inventory_df, target_file_bytes)
    target_inventory_df = verify_inventory(target.open(), source_inventory_df)

    metrics_df = (
        target.read()
        .groupBy("dt")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("extracted_at").alias("run_count"),
            F.count_distinct("coin_id").alias("coin_count"),
        )
    )
    report_df = _with_null_safe_key(metrics_df)
    for column_name, inventory_df in (
        ("files_before", source_inventory_df),
        ("files_after", target_inventory_df),
    ):
        file_counts_df = _with_null_safe_key(
            inventory_df.select("dt", F.col("files").alias(column_name))
        )
        report_df = join_by_date(report_df, file_counts_df, "partition")
    return report_df.select("partition.dt", *report_df.columns[1:])


def _write_balanced_files(
    source: Table, target: Table, inventory_df: DataFrame, target_file_bytes: int
) -> None:
    """Write one output file per task, distributing each date's rows evenly across its files."""
    file_count = F.least(F.ceil(F.col("bytes") / target_file_bytes), "files")
    layout_df = inventory_df.select("dt", file_count.alias("file_count")).withColumn(
        "first_task",
        F.sum("file_count").over(Window.orderBy("dt")) - F.col("file_count"),
    )
    task_count = layout_df.agg(F.sum("file_count")).first()[0]
    if not task_count:
        return
    # File path and row index are deterministic across retries and differ between duplicate rows.
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    source_df = source.scan().select(
        "*", position_hash.alias("place"), F.struct("dt").alias("partition")
    )
    partition_id = (F.col("first_task") + F.pmod("place", "file_count")).cast("int")
    repartitioned_df = join_by_date(
        source_df, _with_null_safe_key(layout_df), "partition"
    ).repartitionById(task_count, partition_id)
    target.save(
        repartitioned_df.select(*target.schema.names).sortWithinPartitions(
            "dt", "extracted_at"
        ),
        "append",
    )
