"""Daily performance metrics per coin."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.numbers import safe_percent, safe_ratio
from coinstrata.schemas import COIN_PERFORMANCE


def intraday_range_pct(price_col: str = "current_price") -> Column:
    """Return the 24-hour high-low range as a percentage of the price."""
    return safe_percent(F.col("high_24h") - F.col("low_24h"), price_col)


def coin_performance(silver: DataFrame) -> DataFrame:
    """Compute the intraday range and volume-to-market-cap ratio for every Silver row."""
    derived_cols = {
        "intraday_range_pct": intraday_range_pct(),
        "volume_to_mcap_ratio": safe_ratio("total_volume", "market_cap"),
    }
    return silver.withColumns(derived_cols).select(*COIN_PERFORMANCE.names)
