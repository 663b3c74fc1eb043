"""Coin segmentation by size, liquidity and volatility."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.market import filter_positive_market_cap
from coinstrata.operators.kmeans import assign_clusters
from coinstrata.session import checkpoint

NUM_SEGMENTS = 6
MIN_TRADED_DAYS = 20


def segment_coins(history: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster regularly traded coins on their mean log size, log turnover and absolute change."""
    features = {
        "log_size": F.log("market_cap"),
        "log_turnover": F.log(F.col("total_volume") / F.col("market_cap")),
        "mean_abs_change": F.abs("price_change_pct_24h"),
    }
    means = [F.avg(feature).alias(name) for name, feature in features.items()]
    coins = (
        filter_positive_market_cap(history)
        .filter((F.col("total_volume") > 0) & F.isnotnull("price_change_pct_24h"))
        .groupBy("coin_id")
        .agg(F.count("*").alias("days"), *means)
        .filter(F.col("days") >= MIN_TRADED_DAYS)
        .drop("days")
    )
    clustered = assign_clusters(
        checkpoint(coins), "coin_id", list(features), num_segments
    )
    return clustered.withColumnRenamed("cluster", "segment")
