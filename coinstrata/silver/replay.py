"""Reconstruct Silver lineage from the logs: which scheduled run inserted which quote.

A key is inserted by the first successful run that sees any of its rows, so there is no need to
replay runs sequentially. Each row is joined to the first run that sees it, and a single aggregation
selects each key's earliest run and that run's latest row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.bronze.runs import summarise_uploaded_files
from coinstrata.functions.columns import filter_not_null
from coinstrata.functions.run_files import extract_file_timestamp
from coinstrata.functions.times import floor_time, utc_date
from coinstrata.operators.joins import lookup_join
from coinstrata.session import checkpoint
from coinstrata.silver.rules import MARKETS, get_valid_rows


def _with_arrival_time(df: DataFrame, uploads_df: DataFrame) -> DataFrame:
    """Add ``arrived_at``: the first upload time of the row's file, or else ``extracted_at``."""
    files_df = summarise_uploaded_files(uploads_df).select(
        extract_file_timestamp("file_name").alias("run_second"), "first_upload_at"
    )
    df = df.withColumn("run_second", floor_time("extracted_at", 1))
    return lookup_join(df, files_df, ["run_second"], "left").withColumn(
        "arrived_at", F.coalesce("first_upload_at", "extracted_at")
    )


def _with_first_run(arrivals_df: DataFrame, transform_runs_df: DataFrame) -> DataFrame:
    """Join each row to the first successful run that starts at or after its arrival, if any.

    Each run covers the interval since the previous run. Exploding the intervals by day turns the
    range join into an equi-join with only one or two runs per day.
    """
    runs_df = transform_runs_df.filter(F.col("outcome") == "succeeded")
    # There are only a few runs per day at any data volume, so a global sort and broadcast are safe.
    prev_start = F.lag("started_at").over(Window.orderBy("started_at", "run_id"))
    covered_days = F.sequence(
        utc_date(F.coalesce("since", "started_at")), utc_date("started_at")
    )
    intervals_df = runs_df.select(
        "run_id", "started_at", prev_start.alias("since")
    ).withColumn("covered_day", F.explode(covered_days))

    first_start = runs_df.agg(F.min("started_at")).scalar()
    dated_df = arrivals_df.withColumn(
        "day", utc_date(F.greatest("arrived_at", first_start))
    )
    join_condition = (
        (F.col("day") == F.col("covered_day"))
        & (F.col("arrived_at") <= F.col("started_at"))
        & (F.isnull("since") | (F.col("arrived_at") > F.col("since")))
    )
    return dated_df.join(F.broadcast(intervals_df), join_condition, "left")


def _aggregate_by_second_and_run(df: DataFrame) -> DataFrame:
    """Compute the row count and latest quote per key, extraction second and first run.

    A key's buckets never overlap in time, so they can be compared as a whole. This also limits a
    continuously polled coin to roughly one bucket per second of the day.
    """
    return df.groupBy(*MARKETS.key, "run_second", "started_at", "run_id").agg(
        F.count("*").alias("rows"),
        F.max(F.struct("extracted_at", "current_price")).alias("quote"),
    )


def replay_schedule(
    bronze_df: DataFrame, uploads_df: DataFrame, transform_runs_df: DataFrame
) -> DataFrame:
    """Return the run that inserted each key, the quote it loaded and the number of newer rows."""
    key_columns = MARKETS.key
    valid_df = filter_not_null(get_valid_rows(bronze_df), "extracted_at")
    buckets_df = checkpoint(
        _aggregate_by_second_and_run(
            _with_first_run(_with_arrival_time(valid_df, uploads_df), transform_runs_df)
        )
    )
    negated_start = (-F.unix_micros("started_at")).alias("earliness")
    inserted_df = (
        buckets_df.filter(F.isnotnull("run_id"))
        .groupBy(*key_columns)
        .agg(F.max(F.struct(negated_start, "run_id", "quote")).alias("taken"))
    )
    newer_row_count = F.when(
        F.col("quote") > F.col("taken.quote"), F.col("rows")
    ).otherwise(0)
    # Group by a struct: the plain key would reuse the join's partitioning and block skew splitting.
    return (
        lookup_join(buckets_df, inserted_df, key_columns, "inner")
        .groupBy(F.struct(*key_columns).alias("key"), "taken")
        .agg(F.sum(newer_row_count).alias("newer_rows"))
        .select("key.*", "taken.run_id", "taken.quote.*", "newer_rows")
    )
