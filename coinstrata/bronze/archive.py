"""Archival of old Bronze partitions, to keep daily jobs small without losing raw data.

Each lake keeps a registry of its archives. Jobs that rebuild a partition must read them too, or a
late-arriving file would be mistaken for the complete data of an archived date.
"""

from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.times import date_literal
from coinstrata.silver.rules import MARKETS
from coinstrata.sources import files
from coinstrata.sources.lake import Lake
from coinstrata.sources.table import Dates, Table, collect_distinct_dates

_ARCHIVE_REGISTRY_DIR = "_archives"


def _list_archive_roots(lake: Lake) -> set[str]:
    """Return the root paths of the lake's registered archives.

    Empty entries from interrupted writes are safe to skip, as registration precedes any file move.
    """
    registry_dir = lake.path(_ARCHIVE_REGISTRY_DIR)
    filenames = files.list_dir(lake.spark, registry_dir)
    return {
        files.read_text(lake.spark, f"{registry_dir}/{name}") for name in filenames
    } - {""}


def _register_archive(lake: Lake, archive: Lake) -> None:
    root = files.qualify_path(lake.spark, archive.root)
    if root == files.qualify_path(lake.spark, lake.root):
        raise ValueError(f"{lake.root} cannot be its own archive")
    archive.bronze.open()
    if root not in _list_archive_roots(lake):
        files.write_text(
            lake.spark, lake.path(f"{_ARCHIVE_REGISTRY_DIR}/{uuid4().hex}"), root
        )


def list_bronze_tables(lake: Lake) -> list[Table]:
    """Return the live Bronze table, followed by the Bronze table of each registered archive."""
    return [
        lake.bronze,
        *(Lake(lake.spark, root).bronze for root in sorted(_list_archive_roots(lake))),
    ]


def read_bronze_with_archives(lake: Lake, dates: Dates | None = None) -> DataFrame:
    """Union live and archived rows; with ``dates``, only those partitions are listed and read."""
    return reduce(
        DataFrame.union, [table.read(dates) for table in list_bronze_tables(lake)]
    )


def find_pending_keys(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the ``(coin_id, dt)`` keys that have a valid Bronze row but no Silver row."""
    keys = (
        bronze.filter(MARKETS.has_content & F.isnotnull("dt"))
        .select("coin_id", "dt")
        .distinct()
    )
    return keys.join(
        silver.withColumnRenamed("snapshot_date", "dt"), keys.columns, "left_anti"
    )


def archive_old_partitions(
    lake: Lake, archive: Lake, cutoff: date
) -> dict[str, list[date]]:
    """Move partitions before ``cutoff`` to ``archive``, except those with keys missing from Silver.

    Files are renamed rather than copied, so an interrupted run leaves each in exactly one location.
    The archive must therefore be on the lake's file system. Returns the 'archived' and 'held' dates.
    """
    old_dates = {day for day in lake.bronze.dates() if day and day < cutoff}
    held_dates = collect_distinct_dates(
        find_pending_keys(lake.bronze.read(old_dates), lake.silver.read(old_dates)),
        "dt",
    )
    _register_archive(lake, archive)
    lake.bronze.move_dates(old_dates - held_dates, archive.bronze)
    return {"archived": sorted(old_dates - held_dates), "held": sorted(held_dates)}


def get_archive_status(lake: Lake, archive: Lake, cutoff: date) -> DataFrame:
    """Return the status, pending key count, and live and archived row counts for each ``dt``."""
    metric_sources = {
        "pending_keys": find_pending_keys(
            read_bronze_with_archives(lake), lake.silver.read()
        ),
        "live_rows": lake.bronze.read(),
        "archived_rows": archive.bronze.read(),
    }
    pending_keys, live_rows, archived_rows = (
        df.select("dt", F.lit(name).alias("kind"))
        for name, df in metric_sources.items()
    )
    count_aggs = [
        F.count_if(F.col("kind") == name).alias(name) for name in metric_sources
    ]
    is_old = F.col("dt") < date_literal(cutoff)
    status = F.when(is_old & (F.col("pending_keys") > 0), "held").when(
        is_old, "archived"
    )
    daily_counts = (
        pending_keys.union(live_rows)
        .union(archived_rows)
        .groupBy("dt")
        .agg(*count_aggs)
    )
    return daily_counts.select(
        "dt", status.otherwise("live").alias("status"), *metric_sources
    )
