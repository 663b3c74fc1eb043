"""Bronze-to-Silver loads: incremental inserts, full rebuilds and run-level staging."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.times import readable_date, readable_time
from coinstrata.operators.joins import broadcast_if_small
from coinstrata.session import checkpoint
from coinstrata.silver.rules import (
    MARKETS,
    Source,
    get_latest_rows,
    is_on_dates,
    get_staged_rows,
    get_latest_valid_rows,
)
from coinstrata.sources.lake import Lake
from coinstrata.sources.merge import insert_absent
from coinstrata.sources.table import Table, collect_distinct_dates

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load; ``undated_rows`` counts rows excluded only for an unparseable date."""

    location: str
    rows_added: int
    undated_rows: int


def _get_key_counts(
    bronze_df: DataFrame, source: Source, tallies: DataFrame | None = None
) -> DataFrame:
    """Return the ID and raw date string of the staged rows, weighted by a ``rows`` count."""
    if tallies is None:
        return bronze_df.filter(source.has_content).select(
            *source.key, F.lit(1).alias("rows")
        )
    row_count = F.col("rows_loaded") - F.col(f"null_{source.measure_label}_count")
    staged_df = tallies.filter(F.isnotnull(source.id_column) & (row_count > 0))
    return staged_df.select(*source.key, row_count.alias("rows"))


def _count_rows_by_date(keys_df: DataFrame) -> dict[date | None, int]:
    return dict(keys_df.groupBy(readable_date("snapshot_date")).sum("rows").collect())


def count_staged_rows_by_date(
    bronze_df: DataFrame, source: Source = MARKETS
) -> dict[date | None, int]:
    """Count staged rows per date; rows without a parseable date are counted under ``None``."""
    return _count_rows_by_date(_get_key_counts(bronze_df, source))


def _find_dates_to_load(
    keys_df: DataFrame, silver: Table, source: Source, row_counts: dict[date, int]
) -> set[date]:
    """Return the dates in ``row_counts`` for which Silver may be missing keys.

    In a typical daily run, most of Bronze is already loaded. An anti-join on the keys alone then
    identifies the complete dates, so their other columns are neither read nor shuffled.
    """
    existing_dates = silver.dates() & set(row_counts)
    if 2 * sum(row_counts[day] for day in existing_dates) <= sum(row_counts.values()):
        return set(row_counts)
    day = readable_date("snapshot_date").alias("snapshot_date")
    typed_df = (
        keys_df.filter(is_on_dates(existing_dates))
        .select(source.id_column, day)
        .distinct()
    )
    missing_df = typed_df.join(silver.read(existing_dates), source.key, "left_anti")
    return (set(row_counts) - existing_dates) | collect_distinct_dates(
        missing_df, "snapshot_date"
    )


def load_new_keys(
    bronze_df: DataFrame,
    silver: Table,
    source: Source = MARKETS,
    tallies: DataFrame | None = None,
) -> LoadReport:
    """Append the latest valid row for each key missing from Silver, regardless of its date.

    The latest row wins within a load, but existing rows are never updated by later loads. Only
    the keys for dates in ``bronze_df`` are read from Silver. Pass the persisted output of
    ``compute_entity_stats`` for ``bronze_df`` as ``tallies`` to scan Bronze only once.
    """
    silver.open()
    keys_df = _get_key_counts(bronze_df, source, tallies)
    row_counts = _count_rows_by_date(keys_df)
    undated_rows = row_counts.pop(None, 0)
    if undated_rows:
        logger.warning(
            "%d rows with an unreadable date stay out of %s", undated_rows, silver.path
        )
    dates = _find_dates_to_load(keys_df, silver, source, row_counts)
    latest_df = get_latest_valid_rows(bronze_df.filter(is_on_dates(dates)), source)
    rows_added = insert_absent(silver, latest_df, source.key, dates)
    return LoadReport(silver.path, rows_added, undated_rows)


def get_pending_rows(
    bronze_df: DataFrame, history: DataFrame, source: Source = MARKETS
) -> DataFrame:
    """Return the rows that ``load_new_keys`` would add to ``history``, without writing them."""
    pending_df = get_latest_valid_rows(bronze_df, source).join(
        history, source.key, "left_anti"
    )
    return pending_df.select(*history.columns)


def reprocess_history(
    bronze_df: DataFrame, silver: Table, source: Source = MARKETS
) -> LoadReport:
    """Build a new Silver table from all of Bronze.

    Raises if Silver is not empty, as it may contain dates whose Bronze files have been archived.
    """
    if silver.dates():
        raise ValueError(
            f"{silver.path} already holds data; reprocess into a new folder"
        )
    return load_new_keys(bronze_df, silver, source)


def import_history(history: DataFrame, silver: Table, source: Source = MARKETS) -> int:
    """Insert missing keys from already typed historical data, such as a warehouse export."""
    dates = collect_distinct_dates(history, "snapshot_date")
    latest_df = get_latest_rows(history.filter(source.has_content), source)
    return insert_absent(silver.open(), latest_df, source.key, dates)


def stage_valid_runs(bronze_df: DataFrame, lake: Lake) -> DataFrame:
    """Stage the runs whose rows all have a parseable date and return per-run validation results.

    This is stricter than a load, which drops individual rows: one undated row rejects its whole
    run. The results for rejected runs are also written to a quarantine table.
    """
    has_content = MARKETS.has_content
    is_undated = readable_date("snapshot_date").isNull()
    has_invalid_timestamp = (
        F.isnotnull("last_updated") & readable_time("last_updated").isNull()
    )
    run_counts_df = bronze_df.groupBy("extracted_at").agg(
        F.count_if(has_content).alias("staged_rows"),
        F.count_if(has_content & is_undated).alias("null_dates"),
        F.count_if(has_content & has_invalid_timestamp).alias("lost_update_times"),
    )
    results_df = checkpoint(
        run_counts_df.select(
            "extracted_at",
            readable_time("extracted_at").alias("run_at"),
            "staged_rows",
            "null_dates",
            "lost_update_times",
            (F.col("null_dates") == 0).alias("accepted"),
        )
    )
    rejected_df = lake.publish("quarantine/runs", results_df.filter(~F.col("accepted")))
    rejected_keys_df = broadcast_if_small(
        rejected_df.select("extracted_at"), rejected_df.count()
    )
    lake.staged_runs.replace(
        get_staged_rows(bronze_df.join(rejected_keys_df, "extracted_at", "left_anti"))
    )
    return results_df
