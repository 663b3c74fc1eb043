"""Market indices built from each day's largest coins by market cap."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.numbers import widen_to_decimal
from coinstrata.market import LISTING_SIZE, filter_positive_market_cap, market_cap_order
from coinstrata.operators.groups import top_n_per_group
from coinstrata.operators.joins import broadcast_if_small, join_by_date
from coinstrata.operators.series import global_date_window, snapshot_calendar
from coinstrata.session import checkpoint

BASE_LEVEL = 100
WEIGHT_LIMIT = 0.1


def compute_price_index(history: DataFrame, size: int = LISTING_SIZE) -> DataFrame:
    """Compute a chain-linked, cap-weighted index of the largest coins, rebalanced each snapshot."""
    calendar = checkpoint(snapshot_calendar(history))
    top_coins = top_n_per_group(
        filter_positive_market_cap(history), ["snapshot_date"], market_cap_order(), size
    )
    baskets = join_by_date(top_coins, calendar, "snapshot_date").select(
        "coin_id",
        F.col("next_date").alias("snapshot_date"),
        F.col("market_cap").cast("double").alias("weight"),
        F.col("current_price").alias("bought_at"),
    )
    constituents = history.join(
        broadcast_if_small(baskets, size * calendar.count()),
        ["coin_id", "snapshot_date"],
    )
    price_ratio = F.col("current_price") / F.col("bought_at")
    growth_factors = constituents.groupBy("snapshot_date").agg(
        F.count("*").alias("member_count"),
        (F.sum(F.col("weight") * price_ratio) / F.sum("weight")).alias("growth_factor"),
    )
    return (
        calendar.select("snapshot_date")
        .join(growth_factors, "snapshot_date", "left")
        .fillna({"member_count": 0, "growth_factor": 1.0})
        .withColumn(
            "index_level",
            BASE_LEVEL * F.product("growth_factor").over(global_date_window()),
        )
    )


def compute_capped_weights(
    history: DataFrame, limit: float = WEIGHT_LIMIT
) -> DataFrame:
    """Compute daily market-cap weights, redistributing any excess over ``limit`` proportionally.

    If the k largest coins are capped, the others are weighted by market cap times a scale factor:
    ``1 - k * limit`` divided by their total market cap. Redistribution converges at the k that
    maximises this factor. Fewer than ``1 / limit`` coins can be capped, so the daily total and the
    top few coins give a closed-form solution. With too few coins to satisfy the limit, all are
    weighted equally.
    """
    if not 0 < limit <= 1:
        raise ValueError("the weight limit must be above 0 and at most 1")
    caps = filter_positive_market_cap(history).select(
        "snapshot_date", "coin_id", "market_cap"
    )
    daily_totals = caps.groupBy("snapshot_date").agg(
        F.sum(widen_to_decimal("market_cap")).alias("total"),
        F.count("*").alias("coins"),
    )
    top_coins = top_n_per_group(
        caps, ["snapshot_date"], market_cap_order(), math.ceil(1 / limit)
    )
    running_window = Window.partitionBy("snapshot_date").orderBy("position")
    larger_caps = F.sum(widen_to_decimal("market_cap")).over(running_window) - F.col(
        "market_cap"
    )
    remaining_weight = 1 - limit * (F.col("position") - 1)
    remaining_caps = (F.col("total") - F.col("larger_caps")).cast("double")
    scale_factors = (
        top_coins.withColumn("larger_caps", larger_caps)
        .join(daily_totals, "snapshot_date")
        .groupBy(*daily_totals.columns)
        .agg(F.max(remaining_weight / remaining_caps).alias("scale"))
    )
    capped_weight = F.when(F.col("coins") * limit <= 1, 1 / F.col("coins")).otherwise(
        F.least(F.lit(limit), F.col("market_cap") * F.col("scale"))
    )
    return join_by_date(caps, scale_factors, "snapshot_date").select(
        "snapshot_date",
        "coin_id",
        (F.col("market_cap") / F.col("total").cast("double")).alias("raw_weight"),
        capped_weight.alias("capped_weight"),
    )
