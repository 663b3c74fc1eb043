"""Reconciliation checks across the lake layers and operational logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.bronze.runs import summarise_extractor_runs, summarise_uploaded_files
from coinstrata.functions import times
from coinstrata.functions.columns import filter_not_null
from coinstrata.functions.run_files import extract_file_timestamp, run_file_name
from coinstrata.silver.rules import MARKETS, get_valid_rows

# The daily job starts this long after the extractor, so a file uploaded later can miss it.
UPLOAD_MARGIN_SECONDS = 30 * 60


def reconcile_bronze_with_silver(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count pending, Silver-only, outdated and current keys per day."""
    # The struct is null when a join side lacks the key; inside it, a null timestamp sorts first.
    version = F.struct("extracted_at")
    bronze_keys = (
        get_valid_rows(bronze)
        .groupBy(*MARKETS.key)
        .agg(F.max("extracted_at").alias("extracted_at"))
    )
    joined_keys = bronze_keys.select(*MARKETS.key, version.alias("raw")).join(
        silver.select(*MARKETS.key, version.alias("stored")), MARKETS.key, "full"
    )
    return joined_keys.groupBy("snapshot_date").agg(
        F.count_if(F.isnull("stored")).alias("pending_keys"),
        F.count_if(F.isnull("raw")).alias("history_only_keys"),
        F.count_if(F.col("raw") > F.col("stored")).alias("outdated_keys"),
        F.count_if(F.col("raw") <= F.col("stored")).alias("current_keys"),
    )


def _get_timestamped_runs(bronze: DataFrame) -> DataFrame:
    return filter_not_null(summarise_extractor_runs(bronze), "run_at")


def reconcile_uploads_with_runs(bronze: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the row count, upload count and status of each run file in Bronze or the upload log."""
    run_files = (
        _get_timestamped_runs(bronze)
        .groupBy(run_file_name("run_at").alias("file_name"))
        .agg(F.sum("row_count").alias("bronze_rows"))
    )
    upload_delay = times.seconds_between(
        extract_file_timestamp("file_name"), "first_upload_at"
    )
    status = (
        F.when(F.isnull("upload_count"), "not_logged")
        .when(F.isnull("bronze_rows"), "no_rows")
        .when(upload_delay > UPLOAD_MARGIN_SECONDS, "late")
        .otherwise("on_time")
    )
    return run_files.join(
        summarise_uploaded_files(uploads), "file_name", "full"
    ).select(
        "file_name",
        F.zeroifnull("bronze_rows").alias("bronze_rows"),
        F.zeroifnull("upload_count").alias("upload_count"),
        "first_upload_at",
        status.alias("status"),
    )


def _summarise_daily_extractions(bronze: DataFrame) -> DataFrame:
    """Return the row count, run count and longest idle gap for each ``run_date`` with runs.

    Gaps are reported in whole seconds, so only each second's first and last run matter. This
    limits the window sort to 86,400 rows per day.
    """
    runs_per_second = (
        _get_timestamped_runs(bronze)
        .groupBy(times.floor_time("run_at", 1).alias("second"))
        .agg(
            F.sum("row_count").alias("rows"),
            F.count_distinct("run_at").alias("runs"),
            F.min("run_at").alias("first"),
            F.max("run_at").alias("last"),
        )
        .withColumn("midnight", times.floor_time("second", times.SECONDS_PER_DAY))
    )
    previous_run_at = F.lag("last").over(
        Window.partitionBy("midnight").orderBy("second")
    )
    gap = times.seconds_between(F.coalesce(previous_run_at, "midnight"), "first")
    end_of_day_gap = times.SECONDS_PER_DAY - times.seconds_between(
        "midnight", F.max("last")
    )
    return (
        runs_per_second.withColumn("gap", gap)
        .groupBy("midnight")
        .agg(
            times.utc_date("midnight").alias("run_date"),
            F.sum("rows").alias("bronze_rows"),
            F.sum("runs").alias("extract_runs"),
            F.floor(F.greatest(F.max("gap"), end_of_day_gap)).alias(
                "longest_gap_seconds"
            ),
        )
        .drop("midnight")
    )


def build_run_calendar(bronze: DataFrame, transform_runs: DataFrame) -> DataFrame:
    """Summarise daily extractor and job activity over the job's lifetime, including idle days."""
    dated_runs = transform_runs.withColumn("run_date", times.utc_date("started_at"))
    date_spine = dated_runs.agg(
        F.sequence(F.min("run_date"), F.max("run_date")).alias("days")
    ).select(F.explode("days").alias("run_date"))
    transform_counts = dated_runs.groupBy("run_date").agg(
        F.count("*").alias("transforms_started"),
        F.count_if(F.col("outcome") == "succeeded").alias("transforms_succeeded"),
    )
    status = (
        F.when(F.col("bronze_rows") == 0, "no_data")
        .when(F.col("transforms_succeeded") == 0, "not_transformed")
        .otherwise("ok")
    )
    return (
        date_spine.join(_summarise_daily_extractions(bronze), "run_date", "left")
        .join(transform_counts, "run_date", "left")
        .fillna({"longest_gap_seconds": times.SECONDS_PER_DAY})
        .fillna(0)
        .withColumn("status", status)
    )
