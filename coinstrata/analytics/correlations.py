"""Market beta and pairwise correlations of daily coin returns."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.arrays import to_padded
from coinstrata.market import (
    BITCOIN,
    LISTING_SIZE,
    filter_positive_market_cap,
    market_cap_order,
)
from coinstrata.operators.groups import top_n_per_group
from coinstrata.operators.joins import broadcast_if_small, join_by_date
from coinstrata.operators.series import daily_returns, latest_date, collect_series

MIN_COMMON_DAYS = 20
COINS_PER_BLOCK = 64


def _has_distinct_values(column: str) -> Column:
    """Check whether a group's values vary. Avoids variance, which rounding can leave nonzero."""
    return F.min(column) < F.max(column)


def compute_market_beta(history: DataFrame, benchmark: str = BITCOIN) -> DataFrame:
    """Regress each coin's daily returns on the benchmark's returns over their common dates."""
    is_benchmark = F.col("coin_id") == benchmark
    benchmark_returns = daily_returns(history.where(is_benchmark)).select(
        "snapshot_date", F.col("log_return").alias("market")
    )
    pairs = join_by_date(
        daily_returns(history.where(~is_benchmark)), benchmark_returns, "snapshot_date"
    )
    covariance = F.covar_pop("market", "log_return")
    beta = F.when(
        _has_distinct_values("market"), F.try_divide(covariance, F.var_pop("market"))
    )
    correlation = F.try_divide(
        covariance, F.stddev_pop("market") * F.stddev_pop("log_return")
    )
    regression_stats = pairs.groupBy("coin_id").agg(
        F.count("*").alias("pair_count"),
        beta.alias("beta"),
        (F.avg("log_return") - beta * F.avg("market")).alias("alpha"),
        F.when(
            _has_distinct_values("market") & _has_distinct_values("log_return"),
            correlation,
        ).alias("correlation"),
    )
    return regression_stats.where(F.col("pair_count") >= MIN_COMMON_DAYS)


def _build_returns_matrix(coins: pa.Table) -> np.ndarray:
    """Build a coin-by-date matrix of returns, with NaN for missing values."""
    days, valid_mask = to_padded(coins["days"])
    dates, date_indices = np.unique(days[valid_mask], return_inverse=True)
    returns = np.full((len(coins), len(dates)), np.nan)
    returns[np.nonzero(valid_mask)[0], date_indices] = to_padded(coins["returns"])[0][
        valid_mask
    ]
    return returns


def _standardise_rows(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Centre and L2-normalise each row over the dates in ``mask``; constant rows become NaN."""
    values = np.broadcast_to(values, mask.shape)
    agg_kwargs = {"axis": 1, "where": mask, "keepdims": True}
    varies = values.min(initial=np.inf, **agg_kwargs) < values.max(
        initial=-np.inf, **agg_kwargs
    )
    centred = np.where(mask, values - values.mean(**agg_kwargs), 0)
    return centred / np.where(
        varies, np.linalg.norm(centred, axis=1, keepdims=True), np.nan
    )


def _correlate_tile(key: tuple[pa.Scalar, ...], coins: pa.Table) -> pa.Table:
    """Compute correlations between a tile's two blocks, or within one block for a diagonal tile."""
    returns = _build_returns_matrix(coins)
    blocks = coins["block"].to_numpy()
    has_return = ~np.isnan(returns)
    is_diagonal_tile = key[0] == key[1]
    pair_tables = []
    for coin_index in range(len(coins)):
        overlap_mask = has_return & has_return[coin_index]
        other_indices = np.flatnonzero(
            (np.arange(len(coins)) > coin_index)
            & ((blocks == blocks[coin_index]) == is_diagonal_tile)
            & (overlap_mask.sum(axis=1) >= MIN_COMMON_DAYS)
        )
        overlap_mask = overlap_mask[other_indices]
        products = _standardise_rows(
            returns[coin_index], overlap_mask
        ) * _standardise_rows(returns[other_indices], overlap_mask)
        pair_columns = {
            "one": coins["coin_id"].take(np.full(len(other_indices), coin_index)),
            "other": coins["coin_id"].take(other_indices),
            "day_count": overlap_mask.sum(axis=1),
            "correlation": pa.array(products.sum(axis=1).clip(-1, 1), from_pandas=True),
        }
        pair_tables.append(pa.table(pair_columns))
    return pa.concat_tables(pair_tables).combine_chunks()


def compute_listing_correlations(
    history: DataFrame, size: int = LISTING_SIZE
) -> DataFrame:
    """Compute the latest listing's return correlation matrix, using each pair's common dates.

    Only the listed coins' rows are shuffled. The matrix is split into tiles, one per pair of coin
    blocks. A task computes each tile from the coins' return series, avoiding a self-join on date.
    """
    latest = filter_positive_market_cap(history).where(
        F.col("snapshot_date") == latest_date(history)
    )
    listing = top_n_per_group(
        latest, ["snapshot_date"], market_cap_order(), size
    ).select(
        "coin_id", F.floor((F.col("position") - 1) / COINS_PER_BLOCK).alias("block")
    )
    listing = broadcast_if_small(listing, size)
    return_series = (
        daily_returns(history.join(listing, "coin_id"))
        .groupBy("coin_id")
        .agg(
            collect_series(
                F.unix_date("snapshot_date").alias("day"), "log_return"
            ).alias("series")
        )
        .join(listing, "coin_id")
    )
    block_ids = F.sequence(F.lit(0), F.lit(math.ceil(size / COINS_PER_BLOCK) - 1))
    tiled_series = return_series.withColumn("partner", F.explode(block_ids)).select(
        "coin_id",
        "block",
        F.col("series.day").alias("days"),
        F.col("series.log_return").alias("returns"),
        F.least("block", "partner").alias("row"),
        F.greatest("block", "partner").alias("column"),
    )
    correlations = tiled_series.groupBy("row", "column").applyInArrow(
        _correlate_tile, "one string, other string, day_count long, correlation double"
    )
    return correlations.select(
        F.least("one", "other").alias("coin_a"),
        F.greatest("one", "other").alias("coin_b"),
        "day_count",
        "correlation",
    )
