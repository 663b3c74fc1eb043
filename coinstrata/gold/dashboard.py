"""Small, pre-aggregated tables that a dashboard can load in full."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.market import CHANGE_HORIZONS, rank_tier
from coinstrata.operators.groups import top_n_per_group
from coinstrata.operators.joins import join_by_date

PERIOD_GRAINS = ("week", "month")
LEADERBOARD_SIZE = 10


def _filter_top_mover_candidates(history: DataFrame, top_n: int) -> DataFrame:
    """Prune rows that cannot rank on any daily leaderboard, to avoid sorting them.

    Each day's coins are hashed into ``top_n`` buckets. Every bucket has a coin at or above the
    smallest bucket maximum, so no coin below that threshold can be a top gainer; the reverse holds
    for losers. If any bucket has no reported change, all of the day's coins are kept.
    """
    change_cols = [horizon.column for horizon in CHANGE_HORIZONS]
    buckets = history.groupBy(
        "snapshot_date", F.pmod(F.hash("coin_id"), F.lit(top_n))
    ).agg(
        *[F.max(name).alias(f"high_{name}") for name in change_cols],
        *[F.min(name).alias(f"low_{name}") for name in change_cols],
    )
    thresholds = buckets.groupBy("snapshot_date").agg(
        *[F.min(f"high_{name}").alias(f"high_{name}") for name in change_cols],
        *[F.max(f"low_{name}").alias(f"low_{name}") for name in change_cols],
        *[
            (F.count(f"low_{name}") < top_n).alias(f"few_{name}")
            for name in change_cols
        ],
    )
    predicates = [
        F.expr(f"few_{name} OR {name} >= high_{name} OR {name} <= low_{name}")
        for name in change_cols
    ]
    return join_by_date(history, thresholds, "snapshot_date").filter(
        reduce(operator.or_, predicates)
    )


def compute_top_movers(history: DataFrame, top_n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Rank the top gainers and losers by reported price change, per day and horizon."""
    entries = [
        F.struct(
            F.lit(horizon.label).alias("horizon"),
            F.lit(side).alias("side"),
            F.col(horizon.column).alias("change_pct"),
            (F.col(horizon.column) * sign).alias("standing"),
        )
        for horizon in CHANGE_HORIZONS
        for side, sign in (("gainer", -1), ("loser", 1))
    ]
    group_keys = ["snapshot_date", "horizon", "side"]
    candidates = _filter_top_mover_candidates(history, top_n).select(
        "snapshot_date", "coin_id", "symbol", F.inline(F.array(*entries))
    )
    valid_candidates = candidates.filter(F.isnotnull("change_pct"))
    return top_n_per_group(
        valid_candidates, group_keys, ["standing", "coin_id"], top_n
    ).select(*group_keys, "position", "coin_id", "symbol", "change_pct")


def _explode_periods() -> Column:
    """Generate a ``grain`` and ``period_start`` for each period containing the row's date."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("snapshot_date", grain).alias("period_start"),
        )
        for grain in PERIOD_GRAINS
    ]
    return F.inline(F.array(*periods))


def _additive_measures() -> list[Column]:
    """Return sums and counts that roll up into totals and averages at any coarser grain."""
    return [
        F.sum("total_volume").alias("volume"),
        F.sum("price_change_pct_24h").alias("change_sum"),
        F.count("price_change_pct_24h").alias("change_count"),
    ]


def _combined_measures() -> list[Column]:
    return [
        F.sum("volume").alias("total_volume"),
        F.try_divide(F.sum("change_sum"), F.sum("change_count")).alias(
            "avg_price_change_24h"
        ),
    ]


def build_period_rollup(history: DataFrame) -> DataFrame:
    """Aggregate total market cap (OHLC), volume and average price change by week and month."""
    period_keys = ["grain", "period_start"]
    daily = history.groupBy("snapshot_date").agg(
        F.sum("market_cap").alias("cap"), *_additive_measures()
    )
    measures = [
        F.min_by("cap", "snapshot_date").alias("open_market_cap"),
        F.max_by("cap", "snapshot_date").alias("close_market_cap"),
        F.max("cap").alias("high_market_cap"),
        F.min("cap").alias("low_market_cap"),
        *_combined_measures(),
    ]
    totals = (
        daily.select("*", _explode_periods())
        .groupBy(*period_keys)
        .agg(F.count("*").alias("day_count"), F.struct(*measures).alias("measures"))
    )
    coin_counts = (
        history.select("coin_id", _explode_periods())
        .groupBy(*period_keys)
        .agg(F.count_distinct("coin_id").alias("distinct_coins"))
    )
    return totals.join(coin_counts, period_keys).select(
        *period_keys, "day_count", "distinct_coins", "measures.*"
    )


def build_tier_cube(history: DataFrame) -> DataFrame:
    """Build a cube over month, rank tier and daily price direction; 'all' marks subtotals.

    Rows are pre-aggregated per coin, because the cube expands each row into eight grouping sets.
    """
    change = F.col("price_change_pct_24h")
    direction = (
        F.when(change > 0, "up").when(change < 0, "down").when(change == 0, "flat")
    ).otherwise("unknown")
    dimensions = {
        "month_label": F.substring(F.col("snapshot_date").cast("string"), 1, 7),
        "tier": rank_tier(),
        "direction": direction,
    }
    per_coin = (
        history.withColumns(dimensions)
        .groupBy(*dimensions, "coin_id")
        .agg(F.count("*").alias("rows"), *_additive_measures())
    )
    cube = per_coin.cube(*dimensions).agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("coin_id").alias("distinct_coins"),
        *_combined_measures(),
    )
    return cube.fillna("all", list(dimensions))
