"""Daily and hourly market-wide aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.columns import filter_not_null
from coinstrata.functions.numbers import safe_percent
from coinstrata.functions.times import SECONDS_PER_HOUR
from coinstrata.market import BITCOIN, ETHEREUM
from coinstrata.operators.groups import deduplicate_by_key
from coinstrata.silver.rules import get_staged_rows

QUOTE_TTL_HOURS = 24


def _coin_market_cap(coin_id: str) -> Column:
    return F.sum(F.when(F.col("coin_id") == coin_id, F.col("market_cap")))


def _dominance(coin_cap: Column, total_cap: Column) -> Column:
    """Return a coin's percentage of the total market cap, treating a null coin cap as 0."""
    return safe_percent(F.zeroifnull(coin_cap), total_cap)


def _market_aggregates(btc_id: str, eth_id: str) -> list[Column]:
    total_cap = F.sum("market_cap")
    return [
        total_cap.alias("total_market_cap"),
        F.sum("total_volume").alias("total_volume_24h"),
        F.count("*").alias("num_coins"),
        _dominance(_coin_market_cap(btc_id), total_cap).alias("btc_dominance_pct"),
        _dominance(_coin_market_cap(eth_id), total_cap).alias("eth_dominance_pct"),
        F.avg("price_change_pct_24h").alias("avg_price_change_24h"),
    ]


def compute_market_totals(
    silver: DataFrame, btc_id: str = BITCOIN, eth_id: str = ETHEREUM
) -> DataFrame:
    """Compute daily market cap, volume, coin count, BTC and ETH dominance and average change."""
    return silver.groupBy("snapshot_date").agg(*_market_aggregates(btc_id, eth_id))


def build_market_overview(
    silver: DataFrame,
    ignore_nulls: bool = False,
    btc_id: str = BITCOIN,
    eth_id: str = ETHEREUM,
) -> DataFrame:
    """Compute daily market totals with the top gainer and loser; ties go to the smaller id.

    A null price change ranks lowest, making that coin the top loser. With ``ignore_nulls`` such
    coins are excluded from the ranking. The movers are aggregated alongside the totals, so the
    overview takes a single scan and shuffles one row per date and task.
    """
    change = F.col("price_change_pct_24h")

    def aggregate_mover(prefix: str, *sort_keys: Column) -> list[Column]:
        entry = F.struct(*sort_keys, "coin_id", "symbol", change.alias("change"))
        top = F.min(F.when(change.isNotNull(), entry) if ignore_nulls else entry)
        return [
            top["symbol"].alias(f"{prefix}_symbol"),
            top["change"].alias(f"{prefix}_pct_24h"),
        ]

    return silver.groupBy("snapshot_date").agg(
        *_market_aggregates(btc_id, eth_id),
        *aggregate_mover("top_gainer", change.isNull(), -change),
        *aggregate_mover("top_loser", change),
    )


def build_hourly_overview(bronze: DataFrame) -> DataFrame:
    """Compute market totals as of each hour, from each coin's latest quote in the prior 24 hours.

    Quotes are first deduplicated by coin and hour, so frequently polled coins are not overweighted.
    Each quote is then valid from its hour until the coin's next quote or until its TTL expires.
    Quotes with the same validity interval are pre-aggregated before being exploded into hours.
    """
    previous_microsecond = F.timestamp_micros(F.unix_micros("extracted_at") - 1)
    ceil_hour = F.floor(F.unix_seconds(previous_microsecond) / SECONDS_PER_HOUR) + 1
    quotes = filter_not_null(get_staged_rows(bronze), "extracted_at").select(
        "coin_id",
        ceil_hour.alias("first_hour"),
        "extracted_at",
        "market_cap",
        "total_volume",
    )
    hourly_quotes = deduplicate_by_key(
        quotes, ["coin_id", "first_hour"], ["extracted_at"]
    )

    next_quote_hour = F.lead("first_hour").over(
        Window.partitionBy("coin_id").orderBy("first_hour")
    )
    last_hour = F.least(next_quote_hour, F.col("first_hour") + QUOTE_TTL_HOURS) - 1
    interval_totals = (
        hourly_quotes.withColumn("last_hour", last_hour)
        .groupBy("first_hour", "last_hour")
        .agg(
            F.count("*").alias("coins"),
            F.sum("market_cap").alias("cap"),
            F.sum("total_volume").alias("volume"),
            _coin_market_cap(BITCOIN).alias("btc_cap"),
        )
    )
    fresh_coins = F.when(
        F.col("hour") == F.col("first_hour"), F.col("coins")
    ).otherwise(0)
    return (
        interval_totals.withColumn(
            "hour", F.explode(F.sequence("first_hour", "last_hour"))
        )
        .groupBy(F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("as_of"))
        .agg(
            F.sum("coins").alias("num_coins"),
            F.sum(fresh_coins).alias("fresh_coins"),
            F.sum("cap").alias("total_market_cap"),
            F.sum("volume").alias("total_volume_24h"),
            _dominance(F.sum("btc_cap"), F.sum("cap")).alias("btc_dominance_pct"),
        )
    )
