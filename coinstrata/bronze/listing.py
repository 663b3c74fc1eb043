"""The tracked listing: the top coins by market cap in each extractor run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.market import LISTING_SIZE, market_cap_order
from coinstrata.operators.groups import top_n_per_group


def get_top_coins(bronze_df: DataFrame, listing_size: int = LISTING_SIZE) -> DataFrame:
    """Return the top ``listing_size`` distinct coins by market cap for each run."""
    coins_df = (
        bronze_df.filter(F.isnotnull("coin_id"))
        .groupBy("extracted_at", "coin_id")
        .agg(F.max("market_cap").alias("market_cap"))
    )
    return top_n_per_group(
        coins_df, ["extracted_at"], market_cap_order(), listing_size
    ).select("extracted_at", "position", "coin_id", "market_cap")
