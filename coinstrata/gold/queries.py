"""Gold jobs that run on a directory of input tables. Jobs that write use a new scratch lake."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coinstrata.gold import dashboard, exchanges, overview
from coinstrata.gold.performance import coin_performance
from coinstrata.gold.tables import refresh_gold
from coinstrata.market import BITCOIN, ETHEREUM
from coinstrata.silver.load import load_new_keys
from coinstrata.sources.inputs import create_lake_with_history, read_input
from coinstrata.sources.lake import Lake


def gold_market_overview_daily(
    spark: SparkSession, data_dir: str, btc_id: str = BITCOIN, eth_id: str = ETHEREUM
) -> DataFrame:
    """Rebuild the daily market overview from the history and return the stored table.

    One row per day with the dashboard's headline metrics: totals, BTC and ETH dominance, the
    average price change, and the top gainer and loser.
    """
    table = Lake.scratch(spark).overview
    history = read_input(spark, data_dir, "market_history")
    table.replace(overview.build_market_overview(history, btc_id=btc_id, eth_id=eth_id))
    return table.read()


def gold_coin_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild per-coin performance from the history and return the stored table.

    One row per coin and day. The intraday range and volume-to-market-cap ratio make coins of any
    size comparable.
    """
    table = Lake.scratch(spark).performance
    table.replace(coin_performance(read_input(spark, data_dir, "market_history")))
    return table.read()


def gold_refresh_day(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = (date(2025, 3, 3), date(2025, 3, 4)),
) -> DataFrame:
    """Build Gold, load Bronze into Silver, refresh only ``days`` and return the overview.

    Other days are left unchanged. Each incremental refresh reads only one day of Silver.
    """
    lake = create_lake_with_history(spark, data_dir)
    refresh_gold(lake)
    load_new_keys(read_input(spark, data_dir, "bronze_markets"), lake.silver)
    for day in days:
        refresh_gold(lake, [day])
    return lake.overview.read()


def hourly_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market totals as of each hour, from each coin's latest raw quote.

    Reads Bronze, since Silver keeps only one quote per day. A quote is valid for at most 24 hours.
    """
    return overview.build_hourly_overview(read_input(spark, data_dir, "bronze_markets"))


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers over 24 hours, 7 days and 30 days.

    One row per leaderboard position. Coins with a null price change are excluded.
    """
    return dashboard.compute_top_movers(read_input(spark, data_dir, "market_history"))


def market_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the weekly and monthly market rollup and return the stored table.

    Long-range charts read this small table instead of the full history.
    """
    rollup = dashboard.build_period_rollup(
        read_input(spark, data_dir, "market_history")
    )
    return Lake.scratch(spark).publish("gold/market_period_rollup", rollup)


def dashboard_tier_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for every combination of month, rank tier and price direction.

    Distinct counts and averages are non-additive, so a dashboard needs every subtotal precomputed.
    """
    return dashboard.build_tier_cube(read_input(spark, data_dir, "market_history"))


def exchange_gold_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily overview of exchange trading and return the stored table.

    Exchanges report volume in BTC, which is converted to USD using prices from the coin history.
    """
    daily = exchanges.exchange_overview(
        read_input(spark, data_dir, "bronze_exchanges"),
        read_input(spark, data_dir, "market_history"),
    )
    table = Lake.scratch(spark).exchange_overview
    table.replace(daily)
    return table.read()


def coin_exchange_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exchanges trading each coin per day, and flag whether it is in the history.

    Identifies coins that depend on few or low-trust exchanges, and traded coins that are missing
    from the market listing.
    """
    return exchanges.compute_exchange_coverage(
        read_input(spark, data_dir, "bronze_exchanges"),
        read_input(spark, data_dir, "market_history"),
    )
