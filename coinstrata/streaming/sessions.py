"""Sessionization of each coin's push quotes by inactivity gap.

Spark's session window needs a watermark to emit incremental results, and would then drop late
quotes. Instead, the sessions table serves as the state, and new quotes are merged into it.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinstrata.functions.times import (
    SECONDS_PER_HOUR,
    floor_time,
    partition_date,
    seconds_between,
)
from coinstrata.session import checkpoint
from coinstrata.sources.lake import Lake
from coinstrata.sources.merge import replace_groups
from coinstrata.sources.table import Table, collect_distinct_dates
from coinstrata.streaming.quote_log import Hours, QuoteLog, extract_valid_quotes
from coinstrata.streaming.runner import StreamJob

SESSION_GAP_SECONDS = 30 * 60


def _build_partial_sessions(quotes: DataFrame) -> DataFrame:
    """Pre-aggregate each coin's quotes into time buckets too short to contain a session gap.

    This reduces even the most active coin to a few dozen rows per day.
    """
    time_bucket = floor_time("last_updated", SESSION_GAP_SECONDS).alias("period")
    partial_sessions = quotes.groupBy("coin_id", "batch_id", time_bucket).agg(
        F.min("last_updated").alias("session_start"),
        F.max("last_updated").alias("last_quote_at"),
        F.count("*").alias("quote_count"),
        F.min("current_price").alias("low_price"),
        F.max("current_price").alias("high_price"),
    )
    return partial_sessions.drop("period")


def _merge_sessions(intervals: DataFrame, already_merged: Column) -> DataFrame:
    """Merge each coin's intervals that overlap or are at most the session gap apart.

    An ``already_merged`` interval already counts the quotes of every interval it merges with.
    """
    coin_window = Window.partitionBy("coin_id").orderBy("session_start")
    max_previous_end = F.max("last_quote_at").over(
        coin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        seconds_between(max_previous_end, "session_start") > SESSION_GAP_SECONDS
    )
    quote_count = F.col("quote_count")
    return (
        intervals.withColumn("after_silence", is_new_session)
        .withColumn("session", F.count_if("after_silence").over(coin_window))
        .groupBy("coin_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("last_quote_at").alias("last_quote_at"),
            F.coalesce(
                F.sum(F.when(already_merged, quote_count)), F.sum(quote_count)
            ).alias("quote_count"),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
            F.max("batch_id").alias("batch_id"),
            partition_date(F.max("last_quote_at")).alias("dt"),
        )
        .drop("session")
    )


def _read_adjacent_sessions(
    table: Table, partial_sessions: DataFrame, hours: Hours
) -> DataFrame:
    """Read the stored sessions that a partial session from ``hours`` extends or overlaps.

    Sessions are partitioned by end date, so any later partition may hold a match. The filter on
    session start is pushed down to the scan, where file statistics skip most of those files.
    """
    (min_date, _), (_, max_hour) = min(hours), max(hours)
    dates = {day for day in table.dates() if min_date - day <= timedelta(days=1)}
    max_start = F.timestamp_seconds(
        F.lit((max_hour + 1) * SECONDS_PER_HOUR + SESSION_GAP_SECONDS)
    )
    existing = (
        table.read(dates).filter(F.col("session_start") <= max_start).alias("stored")
    )
    gap_seconds = F.greatest(
        seconds_between("stored.last_quote_at", "new.session_start"),
        seconds_between("new.last_quote_at", "stored.session_start"),
    )
    join_condition = (F.col("stored.coin_id") == F.col("new.coin_id")) & (
        gap_seconds <= SESSION_GAP_SECONDS
    )
    return checkpoint(
        existing.join(partial_sessions.alias("new"), join_condition, "left_semi")
    )


def start_feed_sessions(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``lake.feed_sessions``, including open sessions; a late quote can merge two.

    A batch rewrites only the old and new end-date partitions of the sessions it changes. Each
    session records the last batch merged into it, so a replayed batch is not counted twice.
    """
    job = StreamJob(lake, "feed_sessions")
    table = lake.feed_sessions
    quote_log = QuoteLog(job)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hours = quote_log.record(batch_df, batch_id)
        if not hours:
            return
        is_current_batch = F.col("batch_id") == batch_id
        partial_sessions = checkpoint(
            _build_partial_sessions(quote_log.read(hours).filter(is_current_batch))
        )
        existing = _read_adjacent_sessions(table.open(), partial_sessions, hours)
        intervals = partial_sessions.unionByName(existing, allowMissingColumns=True)
        sessions = checkpoint(
            _merge_sessions(
                intervals, already_merged=F.isnotnull("dt") & is_current_batch
            )
        )
        dates = collect_distinct_dates(sessions.unionByName(existing), "dt")
        replace_groups(
            table, existing.select("coin_id", "session_start"), sessions, dates
        )

    return job.start(extract_valid_quotes(messages), process_batch, interval)
