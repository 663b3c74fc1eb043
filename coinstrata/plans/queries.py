"""Multi-step jobs that run on a directory of input tables. Each writes to a new scratch lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.bronze.archive import archive_old_partitions, get_archive_status
from coinstrata.bronze.ingest import ingest_responses
from coinstrata.bronze.storage import store_snapshots
from coinstrata.functions.times import is_in_dates
from coinstrata.gold.releases import open_release, publish_release
from coinstrata.plans.acceptance import run_acceptance
from coinstrata.plans.catch_up import process_new_days
from coinstrata.plans.drill import interrupt_release, run_recovery_drill
from coinstrata.plans.end_to_end import run_from_responses
from coinstrata.plans.scheduled import run_daily_job
from coinstrata.session import checkpoint
from coinstrata.silver.load import load_new_keys
from coinstrata.silver.rules import MARKETS
from coinstrata.sources.inputs import (
    resolve_input_path,
    create_lake_with_history,
    read_input,
)
from coinstrata.sources.lake import Lake


def _count_performance_rows(lake: Lake) -> DataFrame:
    by_date = lake.performance.read().groupBy("snapshot_date")
    return by_date.agg(F.count("*").alias("performance_rows"))


def scheduled_silver_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return the overview with daily performance and Bronze row counts.

    The job loads Silver, then rebuilds the quality report and Gold. The two counts show that the
    stored tables are consistent.
    """
    lake = create_lake_with_history(spark, data_dir)
    run_daily_job(lake, read_input(spark, data_dir, "bronze_markets"))
    by_date = lake.quality_report.read().groupBy("snapshot_date")
    return (
        lake.overview.read()
        .join(_count_performance_rows(lake), "snapshot_date", "left")
        .join(
            by_date.agg(F.sum("rows_loaded").alias("rows_loaded")),
            "snapshot_date",
            "left",
        )
    )


def responses_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the landed API responses through every layer and return the performance table.

    Runs the pipeline end to end, starting from an empty lake.
    """
    lake = Lake.scratch(spark)
    run_from_responses(read_input(spark, data_dir, "api_responses"), lake)
    return lake.performance.read()


def catch_up_new_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the raw snapshots, ingest the landed responses and reprocess only affected dates.

    Returns the overview, with ``reprocessed`` flagging the dates processed by the second run.
    """
    lake = Lake.scratch(spark)
    store_snapshots(read_input(spark, data_dir, "bronze_markets"), lake.bronze)
    process_new_days(lake)
    ingest_responses(read_input(spark, data_dir, "api_responses"), lake)
    reprocessed_dates = process_new_days(lake).dates
    return lake.overview.read().withColumn(
        "reprocessed", is_in_dates("snapshot_date", reprocessed_dates)
    )


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recovery drill and reconcile Silver with both Gold tables per day.

    The job is deliberately interrupted twice to verify that a restart neither loses nor
    duplicates data.
    """
    lake = create_lake_with_history(spark, data_dir)
    run_recovery_drill(lake, read_input(spark, data_dir, "bronze_markets"))
    history = read_input(spark, data_dir, "market_history")
    silver_counts = (
        lake.silver.read()
        .join(
            history.select(*MARKETS.key, F.lit(True).alias("known")),
            MARKETS.key,
            "left",
        )
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("silver_rows"),
            F.count_if(F.isnull("known")).alias("added_rows"),
        )
    )
    overview = lake.overview.read().select(
        "snapshot_date", "num_coins", "total_market_cap"
    )
    return silver_counts.join(
        _count_performance_rows(lake), "snapshot_date", "left"
    ).join(overview, "snapshot_date", "left")


def _capture_reader_view(reader_name: str, release: Lake) -> DataFrame:
    overview = release.overview.read().select(
        "snapshot_date", "num_coins", "total_market_cap"
    )
    by_date = release.performance.read().groupBy("snapshot_date")
    performance = by_date.agg(
        F.count("*").alias("performance_rows"),
        F.sum("market_cap").alias("performance_market_cap"),
    )
    joined = overview.join(performance, "snapshot_date", "full")
    return checkpoint(joined.select(F.lit(reader_name).alias("reader"), "*"))


def gold_atomic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a Gold release midway, retry it and return what three readers see per day.

    One reads after the interruption, one opens the release then but reads after the retry, and one
    opens it after the retry. The first two see the old version of both tables and the third sees
    the new version. No reader sees mixed versions.
    """
    lake = create_lake_with_history(spark, data_dir)
    publish_release(lake)
    load_new_keys(read_input(spark, data_dir, "bronze_markets"), lake.silver)
    interrupt_release(lake)
    after_stop = _capture_reader_view("after_stop", open_release(lake))
    old_release = open_release(lake)
    publish_release(lake)
    across_publish = _capture_reader_view("across_publish", old_release)
    return after_stop.union(across_publish).union(
        _capture_reader_view("after_publish", open_release(lake))
    )


def bronze_archive_old_days(
    spark: SparkSession,
    data_dir: str,
    loaded_from: date = date(2025, 3, 1),
    cutoff: date = date(2025, 3, 15),
) -> DataFrame:
    """Load Silver from recent Bronze partitions and archive the partitions before the cutoff.

    Returns each partition's archive status. A partition stays in live Bronze while any of its keys
    are missing from Silver.
    """
    lake = create_lake_with_history(spark, data_dir)
    archive = Lake.scratch(spark)
    store_snapshots(read_input(spark, data_dir, "bronze_markets"), lake.bronze)
    recent_dates = [day for day in lake.bronze.dates() if day and day >= loaded_from]
    load_new_keys(lake.bronze.read(recent_dates).drop("dt"), lake.silver)
    archive_old_partitions(lake, archive, cutoff)
    return get_archive_status(lake, archive, cutoff)


def acceptance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job twice and count the violations of each acceptance criterion.

    Returns one row per criterion. Use it to validate a new deployment.
    """
    stored_bronze = spark.read.parquet(
        resolve_input_path(spark, data_dir, "bronze_markets")
    ).drop("dt")
    bronze = read_input(spark, data_dir, "bronze_markets")
    return run_acceptance(
        create_lake_with_history(spark, data_dir), bronze, stored_bronze.schema
    )
