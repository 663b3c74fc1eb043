"""Market constants and helpers shared across layers."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids of the two coins whose market dominance is reported in the overviews.
BITCOIN = "bitcoin"
ETHEREUM = "ethereum"

# The number of top coins by market cap in a full listing.
LISTING_SIZE = 250

# The inclusive upper rank bound of each tier.
TIER_LIMITS = (10, 50, 250)


class Horizon(NamedTuple):
    """A period over which the source reports a price change."""

    label: str
    days: int
    column: str


CHANGE_HORIZONS = (
    Horizon("24h", 1, "price_change_pct_24h"),
    Horizon("7d", 7, "price_change_pct_7d"),
    Horizon("30d", 30, "price_change_pct_30d"),
)


def rank_tier() -> Column:
    """Bucket the source-reported rank into 'top10', 'top50', 'top250', 'rest' or 'unranked'."""
    rank = F.col("market_cap_rank")
    tier = F.when(rank.isNull(), "unranked")
    for limit in TIER_LIMITS:
        tier = tier.when(rank <= limit, f"top{limit}")
    return tier.otherwise("rest")


def filter_positive_market_cap(df: DataFrame) -> DataFrame:
    """Keep rows with a positive market cap, and therefore a non-zero market weight."""
    return df.filter(F.col("market_cap") > 0)


def market_cap_order() -> list[Column]:
    """Return the listing sort order: market cap descending with nulls last, then coin id."""
    return [F.desc_nulls_last("market_cap"), F.asc("coin_id")]
