"""Approximate monitoring metrics, computed from sketches in a single scan with bounded memory."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from coinstrata.operators.series import global_date_window
from coinstrata.quality.snapshots import filter_parseable_dates

# 2**14 hashes give a standard error of 0.8% and use at most 128 KB per date.
COIN_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# With this many counters, the count error is below 0.05% of all rows. The threshold therefore
# includes every coin with at least 1% of the rows and excludes any with less than 0.5%.
MAX_TRACKED_COINS = 6_000
HEAVY_HITTER_THRESHOLD = 0.0075


def build_coin_sketches(bronze: DataFrame) -> DataFrame:
    """Return the row count and a mergeable sketch of coin IDs for each date.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect it. IDs
    are hashed first because the sketch would otherwise ignore the empty string.
    """
    coin_hash = F.when(F.isnotnull("coin_id"), F.xxhash64("coin_id"))
    return (
        filter_parseable_dates(bronze)
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("rows_loaded"),
            F.theta_sketch_agg(coin_hash, COIN_SKETCH_BITS).alias("coins"),
        )
    )


def estimate_distinct_coins(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct coin counts from the sketches."""

    def estimate_over(window: WindowSpec) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg("coins", COIN_SKETCH_BITS).over(window)
        )

    return sketches.select(
        "snapshot_date",
        "rows_loaded",
        F.theta_sketch_estimate("coins").alias("coins_day"),
        estimate_over(global_date_window().rangeBetween(-6, 0)).alias("coins_7d"),
        estimate_over(global_date_window()).alias("coins_to_date"),
    )


def estimate_change_quantiles(history: DataFrame) -> DataFrame:
    """Estimate daily percentiles of the 24-hour price change across all coins."""
    change_column = "price_change_pct_24h"
    percentiles = F.percentile_approx(
        change_column, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return history.groupBy("snapshot_date").agg(
        F.count(change_column).alias("value_count"),
        *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def find_heavy_hitter_coins(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find the coins that account for roughly 1% or more of each table's rows."""
    top_k = F.call_function(
        "approx_top_k",
        F.col("coin_id"),
        F.lit(int(2 / HEAVY_HITTER_THRESHOLD)),
        F.lit(MAX_TRACKED_COINS),
    )

    def estimate_top_coins(table_name: str, df: DataFrame) -> DataFrame:
        summary = df.filter(F.isnotnull("coin_id")).agg(
            top_k.alias("candidates"), F.count("*").alias("total_rows")
        )
        return summary.select(
            F.lit(table_name).alias("source_table"),
            F.inline("candidates").alias("coin_id", "estimated_rows"),
            "total_rows",
        )

    top_coins = reduce(
        DataFrame.unionByName, (estimate_top_coins(*table) for table in tables.items())
    )
    return top_coins.filter(
        F.col("estimated_rows") >= HEAVY_HITTER_THRESHOLD * F.col("total_rows")
    )
