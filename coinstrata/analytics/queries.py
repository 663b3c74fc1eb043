"""Entry points that run each analytics query on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from coinstrata.analytics import (
    correlations,
    feed,
    indices,
    listings,
    prices,
    structure,
    trend,
)
from coinstrata.sources.inputs import read_input
from coinstrata.sources.lake import Lake


def coin_dominance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's daily rank, market share and cumulative share.

    Extends the overview's dominance metric from two coins to all and adds the 7-day rank change.
    """
    return structure.compute_dominance_ranking(
        read_input(spark, data_dir, "market_history")
    )


def market_concentration_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily market cap concentration metrics.

    One row per day. Higher concentration makes market totals less representative of most coins.
    """
    return structure.compute_market_concentration(
        read_input(spark, data_dir, "market_history")
    )


def market_breadth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of advancing and declining coins, and of new 30-day highs and lows.

    Distinguishes a broad rally from one driven by a few large coins.
    """
    return structure.compute_market_breadth(
        read_input(spark, data_dir, "market_history")
    )


def market_cap_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily change in total market cap by cause.

    The total is affected by supply changes and listing entries and exits as well as by prices.
    """
    return structure.compute_cap_change_attribution(
        read_input(spark, data_dir, "market_history")
    )


def momentum_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 7-day forward returns by date and 30-day momentum quintile.

    If momentum persists, the fifth quintile outperforms the first.
    """
    return structure.compute_momentum_returns(
        read_input(spark, data_dir, "market_history")
    )


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a price index of the 250 largest coins, rebalanced at every snapshot.

    Unlike total market cap, the index does not jump when its constituents change.
    """
    return indices.compute_price_index(read_input(spark, data_dir, "market_history"))


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily market-cap weights, capped at 10% per coin.

    One row per coin and day. Capping keeps the largest coins from dominating a portfolio.
    """
    return indices.compute_capped_weights(read_input(spark, data_dir, "market_history"))


def top_listing_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rank tier transitions, entries and exits between consecutive snapshots.

    One row per day and tier pair. Measures the stability of the listing.
    """
    return listings.compute_tier_turnover(read_input(spark, data_dir, "market_history"))


def coin_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each coin was continuously listed.

    Distinguishes consistently listed coins from intermittent ones, whose time series have gaps.
    """
    return listings.compute_listing_spells(
        read_input(spark, data_dir, "market_history")
    )


def coin_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IDs that refer to the same asset across renames and migrations.

    One row per ID. Without this mapping, a rename looks like a delisting and a new listing.
    """
    return listings.compute_lineage_groups(
        read_input(spark, data_dir, "market_history")
    )


def coin_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for every coin ever listed.

    Serves as a reference table for lookups and joins, and includes delisted coins.
    """
    return prices.get_latest_state(read_input(spark, data_dir, "market_history"))


def coin_weekly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly open, high, low and close prices per coin.

    Downsamples the daily history to a seventh of the rows for long-range charts.
    """
    return prices.compute_weekly_candles(read_input(spark, data_dir, "market_history"))


def coin_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moving averages and 30-day volatility per coin and day.

    Windows are defined in calendar days, so gaps in the data do not extend them.
    """
    return prices.compute_rolling_metrics(read_input(spark, data_dir, "market_history"))


def coin_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's maximum drawdown with its peak, trough and recovery dates.

    This is the largest loss a holder of the coin could have incurred.
    """
    return prices.compute_max_drawdown(read_input(spark, data_dir, "market_history"))


def coin_price_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily price series per coin.

    For charts and models that need a continuous series; ``days_stale`` is 0 only on observed days.
    """
    return prices.fill_price_gaps(read_input(spark, data_dir, "market_history"))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a coin's volume was at least three times its trailing average.

    Spikes can indicate news, manipulation or data quality issues.
    """
    return prices.detect_volume_spikes(read_input(spark, data_dir, "market_history"))


def supply_dilution_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly supply growth and fully diluted value per coin.

    Market cap can grow through new issuance alone, which dilutes existing holders.
    """
    return prices.compute_supply_dilution(read_input(spark, data_dir, "market_history"))


def coin_ema_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exponential moving averages and the relative strength index per coin and day.

    Each value depends on the coin's entire prior history.
    """
    return trend.compute_trend_indicators(read_input(spark, data_dir, "market_history"))


def coin_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the beta, alpha and correlation of each coin's daily returns against bitcoin.

    One row per coin with enough common dates. Separates market risk from idiosyncratic risk.
    """
    return correlations.compute_market_beta(
        read_input(spark, data_dir, "market_history")
    )


def coin_return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of daily returns for the latest listing.

    One row per pair of listed coins. Shows which coins help diversify a portfolio.
    """
    return correlations.compute_listing_correlations(
        read_input(spark, data_dir, "market_history")
    )


def coin_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 dimension of symbols and names, and return the published table.

    Lets historical reports show the name a coin had at the time.
    """
    versions = listings.build_identity_scd(
        read_input(spark, data_dir, "market_history")
    )
    return Lake.scratch(spark).publish("gold/coin_identity_history", versions)


def push_snapshot_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each push quote to the latest batch-extracted price for its coin.

    One row per quote. A price ratio far from 1 means that the two feeds disagree.
    """
    return feed.join_latest_run_asof(
        read_input(spark, data_dir, "push_quotes"),
        read_input(spark, data_dir, "bronze_markets"),
    )
