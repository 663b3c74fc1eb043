"""Gold tables that join the exchanges source with the coin history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.numbers import safe_percent
from coinstrata.market import BITCOIN
from coinstrata.operators.series import global_date_window
from coinstrata.silver.rules import EXCHANGES, get_latest_rows, get_valid_rows

MIN_TRUST_SCORE = 7


def exchange_overview(exchanges: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the daily exchange count, total volume and top exchange from raw snapshots.

    Volumes are reported in BTC and converted to USD at the latest price on or before each day.
    """
    volume = F.col(EXCHANGES.measure)
    volumes = get_valid_rows(exchanges, EXCHANGES).select(
        *EXCHANGES.key, "extracted_at", volume
    )
    daily = (
        get_latest_rows(volumes, EXCHANGES)
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("num_exchanges"),
            F.sum(volume).alias("total_volume_btc"),
            F.min(F.struct(-volume, "exchange_id"))["exchange_id"].alias(
                "top_exchange_id"
            ),
            safe_percent(F.max(volume), F.sum(volume)).alias("top_share_pct"),
        )
    )
    btc_prices = history.filter(F.col("coin_id") == BITCOIN).select(
        "snapshot_date", F.struct("snapshot_date", "current_price").alias("quote")
    )
    daily_with_price = daily.join(btc_prices, "snapshot_date", "full").withColumn(
        "quote", F.last("quote", ignorenulls=True).over(global_date_window())
    )
    return daily_with_price.filter(F.isnotnull("num_exchanges")).select(
        "snapshot_date",
        "num_exchanges",
        "total_volume_btc",
        (F.col("total_volume_btc") * F.col("quote.current_price")).alias(
            "total_volume_usd"
        ),
        F.col("quote.snapshot_date").alias("price_date"),
        "top_exchange_id",
        "top_share_pct",
    )


def compute_exchange_coverage(exchanges: DataFrame, history: DataFrame) -> DataFrame:
    """Count total and trusted exchanges per day and traded coin, and flag matches in history."""
    keys = ["snapshot_date", "coin_id"]
    listings = get_valid_rows(exchanges, EXCHANGES).select(
        "snapshot_date",
        "exchange_id",
        "trust_score",
        F.explode("coin_ids").alias("coin_id"),
    )
    coverage = (
        listings.filter(F.isnotnull("coin_id"))
        .groupBy(*keys, "exchange_id")
        .agg(F.max("trust_score").alias("trust_score"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("exchange_count"),
            F.count_if(F.col("trust_score") >= MIN_TRUST_SCORE).alias("trusted_count"),
        )
    )
    history_lookup = history.select(
        *keys, F.lit(True).alias("in_history"), "market_cap"
    )
    return coverage.join(history_lookup, keys, "left").fillna({"in_history": False})
