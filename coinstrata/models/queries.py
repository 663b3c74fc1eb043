"""Queries that train and apply the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from coinstrata.models import (
    comovement,
    delisting,
    quote_scores,
    range_forecast,
    regimes,
    segments,
    volatility,
)
from coinstrata.sources.inputs import read_input


def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins with similar daily price changes.

    Returns one row per coin. Members of a cluster, such as wrapped tokens, are effectively the
    same investment.
    """
    return comovement.cluster_by_similarity(
        read_input(spark, data_dir, "market_history")
    )


def similar_coin_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's five approximate nearest neighbours by daily price changes.

    This identifies comparable coins without an all-pairs comparison.
    """
    return comovement.find_similar_coins(read_input(spark, data_dir, "market_history"))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each coin's variation explained by the first principal component.

    Returns one row per coin. A low share means the coin moves independently of the market.
    """
    return comovement.compute_factor_loadings(
        read_input(spark, data_dir, "market_history")
    )


def coin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into six segments by size, liquidity and volatility.

    Returns one row per coin. Segments are peer groups that rank alone does not capture.
    """
    return segments.segment_coins(read_input(spark, data_dir, "market_history"))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each day's market regime as calm, trending or stressed.

    Regimes give context to other metrics: an outlier on a calm day can be normal on a stressed one.
    """
    return regimes.label_regimes(read_input(spark, data_dir, "market_history"))


def next_day_range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's predicted and actual intraday range for the last two weeks.

    Those weeks are held out from training, so the result also serves as a backtest.
    """
    return range_forecast.forecast_ranges(read_input(spark, data_dir, "market_history"))


def delisting_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's predicted delisting risk and actual outcome.

    Coins are scored as of two weeks before the history ends, using only data available by then.
    """
    return delisting.score_delisting(read_input(spark, data_dir, "market_history"))


def coin_volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each coin's returns and forecast the next-day variance.

    The model captures volatility clustering, so it reacts faster than simple rolling volatility.
    """
    return volatility.fit_volatility(read_input(spark, data_dir, "market_history"))


def bad_quote_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every Bronze row relative to valid historical quotes.

    Static rules catch only known failure modes. The score prioritises rows for review, and the
    main signal identifies what is anomalous.
    """
    model = quote_scores.fit_quote_model(read_input(spark, data_dir, "market_history"))
    return quote_scores.score_quotes(
        read_input(spark, data_dir, "bronze_markets"), model
    )
