"""Validation and deduplication of push feed quotes, and as-of joins to batch data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.columns import filter_not_null
from coinstrata.functions.numbers import is_null_or_non_positive, percent_change
from coinstrata.functions.times import (
    SECONDS_PER_DAY,
    add_seconds,
    partition_date,
    seconds_between,
)
from coinstrata.operators.joins import lookup_join
from coinstrata.operators.ordering import join_as_of
from coinstrata.operators.series import coin_preceding_window
from coinstrata.silver.rules import get_staged_rows

STORED = "stored"
MESSAGE_KEY = ["message_id"]
QUOTE_COLUMNS = ("message_id", "coin_id", "last_updated", "current_price")
SNAPSHOT_COLUMNS = ("coin_id", "snapshot_date", "symbol", "current_price")


def message_status() -> Column:
    """Return a push message's first validation error, or 'stored' if it is a valid quote."""
    return (
        F.when(F.isnull("coin_id"), "null_coin_id")
        .when(is_null_or_non_positive("current_price"), "bad_price")
        .when(F.isnull("last_updated"), "no_time")
        .otherwise(STORED)
    )


def filter_valid_quotes(messages: DataFrame) -> DataFrame:
    """Keep messages with a coin ID, a timestamp and a positive price, including redeliveries."""
    return messages.filter(
        F.isnotnull("coin_id")
        & F.isnotnull("last_updated")
        & (F.col("current_price") > 0)
    )


def deduplicate_quotes(messages: DataFrame) -> DataFrame:
    """Deduplicate valid quotes by message ID. Redeliveries are identical, so any can be kept."""
    return (
        filter_valid_quotes(messages).select(*QUOTE_COLUMNS).dropDuplicates(MESSAGE_KEY)
    )


def join_latest_run_asof(
    messages: DataFrame, bronze: DataFrame, max_age_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """As-of join each push quote to the coin's latest extracted price; stale matches become null.

    Runs outside the feed's time range, extended back by ``max_age_seconds``, are filtered out
    before the shuffle.
    """
    range_start = add_seconds(F.min("last_updated"), -max_age_seconds).alias("first")
    time_range = messages.agg(
        F.struct(range_start, F.max("last_updated").alias("last"))
    ).scalar()
    batch_prices = (
        filter_not_null(get_staged_rows(bronze), "extracted_at")
        .filter(F.col("extracted_at").between(time_range["first"], time_range["last"]))
        .groupBy("coin_id", F.col("extracted_at").alias("snapshot_at"))
        .agg(F.max("current_price").alias("snapshot_price"))
    )
    joined = join_as_of(
        deduplicate_quotes(messages),
        batch_prices,
        "coin_id",
        "last_updated",
        "snapshot_at",
        "message_id",
    )
    is_recent = seconds_between("state.snapshot_at", "last_updated") <= max_age_seconds
    return (
        joined.withColumn("state", F.when(is_recent, F.col("state")))
        .select(*QUOTE_COLUMNS, "state.*")
        .withColumn("price_ratio", F.col("current_price") / F.col("snapshot_price"))
    )


def join_daily_snapshot_asof(quotes: DataFrame, history: DataFrame) -> DataFrame:
    """Enrich each quote with the coin's latest Silver row before ``dt`` and the price change since.

    The snapshot is looked up once per coin and date, not per quote. ``dt`` is the quote's date.
    """
    dated_quotes = quotes.withColumn("dt", partition_date("last_updated"))
    lookup_keys = dated_quotes.select(
        "coin_id", "dt", F.col("dt").alias("snapshot_date")
    ).distinct()
    snapshot = F.struct(
        "snapshot_date", "symbol", F.col("current_price").alias("snapshot_price")
    )
    snapshots = history.join(lookup_keys, "coin_id", "left_semi").select(
        "coin_id", "snapshot_date", snapshot.alias("snapshot")
    )
    previous_snapshot = F.last("snapshot", ignorenulls=True).over(
        coin_preceding_window()
    )
    snapshot_lookup = (
        lookup_keys.unionByName(snapshots, allowMissingColumns=True)
        .select("coin_id", "dt", previous_snapshot.alias("snapshot"))
        .filter(F.isnotnull("dt"))
    )
    return lookup_join(dated_quotes, snapshot_lookup, ["coin_id", "dt"], "left").select(
        "message_id",
        "coin_id",
        "current_price",
        "snapshot.*",
        percent_change("snapshot.snapshot_price", "current_price").alias("change_pct"),
        "dt",
    )
