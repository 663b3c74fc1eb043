"""Event-time window aggregations of each coin's push quotes, updated when late quotes arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinstrata.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    add_seconds,
    floor_time,
    partition_date,
)
from coinstrata.gold.performance import intraday_range_pct
from coinstrata.session import checkpoint
from coinstrata.sources.lake import Lake
from coinstrata.sources.table import collect_distinct_dates
from coinstrata.streaming.quote_log import (
    QuoteLog,
    extract_valid_quotes,
    hour_partition_columns,
)
from coinstrata.streaming.runner import StreamJob

SLIDE_SECONDS = 6 * SECONDS_PER_HOUR


def _sortable_quote_struct() -> Column:
    """Build a struct whose min and max are the first and last quote of a group."""
    return F.struct("last_updated", "message_id", "current_price")


def hourly_candles(quotes: DataFrame) -> DataFrame:
    """Aggregate deduplicated quotes into OHLC candles per coin and hour."""
    hour_start = floor_time("last_updated", SECONDS_PER_HOUR).alias("hour_start")
    return quotes.groupBy("coin_id", hour_start).agg(
        F.min(_sortable_quote_struct())["current_price"].alias("open_price"),
        F.max("current_price").alias("high_price"),
        F.min("current_price").alias("low_price"),
        F.max(_sortable_quote_struct())["current_price"].alias("close_price"),
        F.count("*").alias("quote_count"),
    )


def start_hourly_candles(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``lake.hourly_candles`` by recomputing the hours that each batch affects."""
    job = StreamJob(lake, "hourly_candles")
    quote_log = QuoteLog(job)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candles = hourly_candles(quote_log.read(quote_log.record(batch_df, batch_id)))
        lake.hourly_candles.replace_dates(
            candles.select("*", *hour_partition_columns("hour_start"))
        )

    return job.start(extract_valid_quotes(messages), process_batch, interval)


def _compute_window_extremes(quotes: DataFrame) -> DataFrame:
    """Compute each coin's high, low and last quote per slide, exploded to each enclosing window."""
    slide_start = floor_time("last_updated", SLIDE_SECONDS).alias("slide")
    slide_stats = quotes.groupBy("coin_id", slide_start).agg(
        F.max("current_price").alias("high_24h"),
        F.min("current_price").alias("low_24h"),
        F.max(_sortable_quote_struct()).alias("last_quote"),
    )
    offsets = F.sequence(
        F.lit(SLIDE_SECONDS - SECONDS_PER_DAY), F.lit(0), F.lit(SLIDE_SECONDS)
    )
    return (
        slide_stats.withColumn("offset", F.explode(offsets))
        .withColumn("window_start", add_seconds("slide", F.col("offset")))
        .drop("slide", "offset")
    )


def _merge_window_ranges(extremes: DataFrame) -> DataFrame:
    window_stats = extremes.groupBy("coin_id", "window_start").agg(
        F.max("high_24h").alias("high_24h"),
        F.min("low_24h").alias("low_24h"),
        F.max("last_quote").alias("last_quote"),
    )
    return (
        window_stats.withColumn("last_price", F.col("last_quote.current_price"))
        .withColumn("intraday_range_pct", intraday_range_pct("last_price"))
        .withColumn("dt", partition_date("window_start"))
    )


def start_rolling_ranges(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``lake.rolling_ranges``: 24-hour sliding windows that start every six hours.

    Min and max are idempotent, so each batch is merged directly into the stored windows for its
    dates, with no need to detect redeliveries or replays.
    """
    table = lake.rolling_ranges

    def process_batch(batch_df: DataFrame, _: int) -> None:
        extremes = checkpoint(_compute_window_extremes(batch_df))
        dates = collect_distinct_dates(extremes, partition_date("window_start"))
        existing = table.open().read(dates).select(*extremes.columns)
        table.rewrite_dates(_merge_window_ranges(extremes.unionByName(existing)), dates)

    return StreamJob(lake, "rolling_ranges").start(
        extract_valid_quotes(messages), process_batch, interval
    )
