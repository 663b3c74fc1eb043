"""Silver jobs that run on a directory of input tables. Each writes to a new scratch lake."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions.times import readable_time
from coinstrata.silver import clustering, corrections, load, replay
from coinstrata.silver.rules import EXCHANGES, MARKETS, get_rejected_rows
from coinstrata.sources.inputs import create_lake_with_history, read_input
from coinstrata.sources.lake import Lake


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new Bronze keys into the history and return the full Silver table.

    There is one row per coin and date. Existing rows never change, so the load is idempotent.
    """
    silver = create_lake_with_history(spark, data_dir).silver
    load.load_new_keys(read_input(spark, data_dir, "bronze_markets"), silver)
    return silver.read()


def silver_cluster_by_coin(
    spark: SparkSession, data_dir: str, rows_per_file: int = 0
) -> DataFrame:
    """Cluster Silver into files with disjoint ID ranges and return each row with its file number.

    A single-coin lookup then reads one file per date. ``rows_per_file`` defaults to a quarter of
    the largest partition's row count.
    """
    silver = create_lake_with_history(spark, data_dir).silver
    clustered = Lake.scratch(spark).silver
    if not rows_per_file:
        row_counts_df = silver.read().groupBy("snapshot_date").count()
        rows_per_file = row_counts_df.agg(F.ceil(F.max("count") / 4)).first()[0] or 1
    clustering.cluster_by_coin(silver, clustered, rows_per_file)
    clustered_df = clustering.with_file_numbers(clustered)
    return clustered_df.select(*MARKETS.key, "current_price", "market_cap", "file_no")


def silver_pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the daily load and return the rows that it would add to the history.

    The load never updates existing rows, so use this to inspect suspect data beforehand.
    """
    return load.get_pending_rows(
        read_input(spark, data_dir, "bronze_markets"),
        read_input(spark, data_dir, "market_history"),
    )


def silver_reprocess_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from Bronze alone.

    Use this when the rules change or Silver is lost. Each key gets its latest valid row, which
    may differ from the one that the daily loads inserted.
    """
    silver = Lake.scratch(spark).silver
    load.reprocess_history(read_input(spark, data_dir, "bronze_markets"), silver)
    return silver.read()


def silver_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Bronze into the history and return the full Silver table with each row's ``action``.

    Unlike the daily load, this lets a later rerun correct an existing row.
    """
    silver = create_lake_with_history(spark, data_dir).silver
    changes_df = corrections.merge_corrections(
        read_input(spark, data_dir, "bronze_markets"), silver
    )
    action = F.coalesce("action", F.lit(corrections.KEPT)).alias("action")
    return (
        silver.read()
        .join(changes_df, MARKETS.key, "left")
        .select(*silver.schema.names, action)
    )


def silver_backfill_dates(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 2, 10),
    last: date = date(2025, 3, 5),
) -> DataFrame:
    """Backfill a date range of the history from Bronze and return the full Silver table.

    Whole partitions are overwritten, so this also removes coins that were loaded by mistake.
    """
    silver = create_lake_with_history(spark, data_dir).silver
    corrections.backfill_dates(
        read_input(spark, data_dir, "bronze_markets"), silver, first, last
    )
    return silver.read()


def silver_replay_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each Silver key to the scheduled run that inserted it and the quote that was loaded.

    This explains why Silver has an older quote than Bronze: a late-arriving file or an early run.
    """
    return replay.replay_schedule(
        read_input(spark, data_dir, "bronze_markets"),
        read_input(spark, data_dir, "bronze_uploads"),
        read_input(spark, data_dir, "transform_runs"),
    )


def silver_not_null_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only the runs whose rows all have a date and return per-run validation results.

    Use this when skipping a whole run is preferable to a partial load.
    """
    bronze_df = read_input(spark, data_dir, "bronze_markets")
    return load.stage_valid_runs(bronze_df, Lake.scratch(spark))


def bronze_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that fail Silver validation, each with its rejection reason.

    Rejected and valid rows together account for all of Bronze, so nothing is silently dropped.
    """
    rejected_df = get_rejected_rows(read_input(spark, data_dir, "bronze_markets"))
    return Lake.scratch(spark).publish("quarantine/rejected_rows", rejected_df)


def exchange_silver_load(
    spark: SparkSession,
    data_dir: str,
    first_load_at: datetime = datetime(2025, 2, 19, 16, tzinfo=UTC),
) -> DataFrame:
    """Load the exchange Silver table from rows extracted before ``first_load_at``, then all rows.

    There is one row per exchange and date. As with coins, rows from the first load never change.
    """
    bronze_df = read_input(spark, data_dir, "bronze_exchanges")
    silver = Lake.scratch(spark).exchange_silver
    for batch_df in (
        bronze_df.filter(readable_time("extracted_at") < first_load_at),
        bronze_df,
    ):
        load.load_new_keys(batch_df, silver, EXCHANGES)
    return silver.read().drop("coin_ids")
