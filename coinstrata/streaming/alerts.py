"""Streaming alerts for price jumps between consecutive push feed quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinstrata.analytics.feed import QUOTE_COLUMNS
from coinstrata.functions import times
from coinstrata.operators.joins import lookup_join
from coinstrata.operators.ordering import with_previous_value
from coinstrata.session import checkpoint
from coinstrata.sources.lake import Lake
from coinstrata.sources.merge import replace_groups
from coinstrata.sources.table import collect_distinct_dates
from coinstrata.streaming.quote_log import (
    QuoteLog,
    extract_valid_quotes,
    collect_distinct_hours,
)
from coinstrata.streaming.runner import StreamJob

# No alert is raised when the ratio of the current to the previous price is within this range.
NO_ALERT_RATIO_RANGE = (0.95, 1.05)


def detect_price_jumps(quotes_df: DataFrame) -> DataFrame:
    """Return distinct quotes whose price jumped within an hour of the coin's previous quote."""
    quote = F.struct(*QUOTE_COLUMNS)
    lagged_df = with_previous_value(
        quotes_df, "coin_id", ["last_updated", "message_id"], quote, "previous"
    )
    ratio = F.col("current_price") / F.col("previous.current_price")
    elapsed = times.seconds_between("previous.last_updated", "last_updated")
    return lagged_df.filter(
        (elapsed <= times.SECONDS_PER_HOUR) & ~ratio.between(*NO_ALERT_RATIO_RANGE)
    ).select(
        *quotes_df.columns,
        F.col("previous.message_id").alias("previous_message_id"),
        F.col("previous.current_price").alias("previous_price"),
        ratio.alias("price_ratio"),
    )


def _expand_hours(hours_df: DataFrame, min_offset: int, max_offset: int) -> DataFrame:
    """Expand each (coin, hour) pair over an inclusive range of hour offsets and deduplicate."""
    exploded_df = hours_df.withColumn(
        "step", F.explode(F.sequence(F.lit(min_offset), F.lit(max_offset)))
    )
    hour_start = times.add_seconds("hour_start", F.col("step") * times.SECONDS_PER_HOUR)
    return exploded_df.select("coin_id", hour_start.alias("hour_start")).distinct()


def start_price_alerts(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``lake.price_alerts``. Late quotes can add or retract alerts.

    A quote affects only its own hour and the next, and evaluating those also needs the previous
    hour. So for each hour in a batch, three hours of the quote log are read and two are replaced.
    """
    job = StreamJob(lake, "price_alerts")
    table = lake.price_alerts
    quote_log = QuoteLog(job)
    hour_start = times.floor_time("last_updated", times.SECONDS_PER_HOUR).alias(
        "hour_start"
    )
    join_keys = ["coin_id", "hour_start"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quote_log.record(batch_df, batch_id)
        hours_df = checkpoint(batch_df.select("coin_id", hour_start).distinct())
        required_df = _expand_hours(hours_df, -1, 1)
        affected_df = _expand_hours(hours_df, 0, 1)
        log_df = quote_log.read(collect_distinct_hours(required_df, "hour_start"))
        quotes_df = lookup_join(
            log_df.select(*QUOTE_COLUMNS, "dt", hour_start),
            required_df,
            join_keys,
            "left_semi",
        )
        alerts_df = lookup_join(
            detect_price_jumps(quotes_df), affected_df, join_keys, "left_semi"
        )
        dates = collect_distinct_dates(affected_df, times.partition_date("hour_start"))
        replace_groups(table.open(), affected_df, alerts_df, dates)

    return job.start(extract_valid_quotes(messages), process_batch, interval)
