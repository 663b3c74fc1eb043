"""Upserts and backfills, which modify existing Silver rows, unlike the insert-only daily load."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.times import days_between, is_in_dates
from coinstrata.session import checkpoint
from coinstrata.silver.load import count_staged_rows_by_date
from coinstrata.silver.rules import MARKETS, Source, is_on_dates, get_latest_valid_rows
from coinstrata.sources.merge import commit_interrupted_appends, replace_groups
from coinstrata.sources.table import Table, collect_distinct_dates

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def merge_corrections(
    bronze_df: DataFrame, silver: Table, source: Source = MARKETS
) -> DataFrame:
    """Upsert Bronze into Silver, updating a row only if Bronze has a strictly later extraction.

    Only partitions with an updated row are rewritten; new keys on other dates are appended.
    Returns the changed keys, each with its ``action``.
    """
    commit_interrupted_appends(silver.open())
    existing_df = silver.read(count_staged_rows_by_date(bronze_df, source)).select(
        *source.key, F.struct("extracted_at").alias("stored")
    )
    # Inside a struct, a null timestamp compares as the earliest.
    action = F.when(F.isnull("stored"), INSERTED).when(
        F.struct("extracted_at") > F.col("stored"), UPDATED
    )
    changes_df = checkpoint(
        get_latest_valid_rows(bronze_df, source)
        .join(existing_df, source.key, "left")
        .select(*silver.schema.names, action.alias("action"))
        .filter(F.isnotnull("action"))
    )

    updated_keys_df = changes_df.filter(F.col("action") == UPDATED).select(*source.key)
    rewrite_dates = collect_distinct_dates(updated_keys_df, "snapshot_date")
    is_rewrite_date = is_in_dates("snapshot_date", rewrite_dates)
    upserts_df = changes_df.drop("action")
    if rewrite_dates:
        replace_groups(
            silver, updated_keys_df, upserts_df.filter(is_rewrite_date), rewrite_dates
        )
    silver.append(upserts_df.filter(~is_rewrite_date))
    return changes_df.select(*source.key, "action")


def backfill_dates(
    bronze_df: DataFrame,
    silver: Table,
    start_date: date,
    end_date: date,
    source: Source = MARKETS,
) -> int:
    """Rebuild an inclusive date range from Bronze and return the number of rows written.

    Partitions for which Bronze has no valid rows are left unchanged.
    """
    in_range_df = bronze_df.filter(is_on_dates(days_between(start_date, end_date)))
    return silver.open().replace_dates(get_latest_valid_rows(in_range_df, source))
