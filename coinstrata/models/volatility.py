"""Per-coin GARCH(1,1) models that forecast next-day variance from the current variance and return.

The long-run variance is fixed at the mean squared return (variance targeting), which leaves two
parameters. They are fitted by a coarse-to-fine grid search, vectorised across coins.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.arrays import to_padded
from coinstrata.operators.series import daily_returns, collect_series

MIN_RETURNS = 30

# Just below the 0.999 limit on alpha + beta, to leave a margin for floating-point error.
MAX_PERSISTENCE = 0.999 - 1e-9

INITIAL_ALPHAS = (0, 0.05, 0.1, 0.2, 0.4)
INITIAL_BETAS = (0, 0.25, 0.5, 0.75, 0.85, 0.92)
GRID_REFINEMENT_STEPS = (0.08, 0.04, 0.04, 0.02, 0.02, 0.01, 0.005, 0.002)

# Small enough for the variances of all candidates in a chunk to fit in the CPU cache.
COINS_PER_CHUNK = 512

_MODEL_SCHEMA = (
    "coin_id string, return_count long, base_variance double, alpha double, beta double, "
    "log_likelihood double, next_variance double"
)


def _select_best_params(
    sq_returns: np.ndarray,
    mask: np.ndarray,
    base_var: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
) -> list[np.ndarray]:
    """Return alpha, beta, log-likelihood and next variance for each coin's best-fit candidate."""
    omega = base_var[:, None] * (1 - alpha - beta)
    variance = np.broadcast_to(base_var[:, None], omega.shape).copy()
    deviance = np.zeros(omega.shape)
    for sq_return, is_valid in zip(sq_returns.T[:, :, None], mask.T[:, :, None]):
        np.add(
            deviance,
            np.log(variance) + sq_return / variance,
            out=deviance,
            where=is_valid,
        )
        np.copyto(variance, omega + alpha * sq_return + beta * variance, where=is_valid)
    best_indices = np.arange(len(base_var)), deviance.argmin(axis=1)
    fit = (alpha, beta, -deviance / 2, variance)
    return [np.broadcast_to(values, omega.shape)[best_indices] for values in fit]


def _fit_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
    returns, mask = to_padded(chunk["returns"])
    sq_returns, counts = returns**2, mask.sum(axis=1)
    base_var = sq_returns.sum(axis=1) / counts

    grid = [
        (a, b)
        for a in INITIAL_ALPHAS
        for b in INITIAL_BETAS
        if a + b <= MAX_PERSISTENCE
    ]
    fit = _select_best_params(sq_returns, mask, base_var, *np.array(grid).T)
    # The first offset is (0, 0), so a refinement step can never worsen the fit.
    alpha_offsets, beta_offsets = np.array(
        [(a, b) for a in (0, -1, 1) for b in (0, -1, 1)]
    ).T
    for step in GRID_REFINEMENT_STEPS:
        alpha = np.clip(fit[0][:, None] + step * alpha_offsets, 0, MAX_PERSISTENCE)
        beta = np.clip(
            fit[1][:, None] + step * beta_offsets, 0, MAX_PERSISTENCE - alpha
        )
        fit = _select_best_params(sq_returns, mask, base_var, alpha, beta)

    names = [column.split()[0] for column in _MODEL_SCHEMA.split(",")]
    return pa.record_batch([chunk["coin_id"], counts, base_var, *fit], names)


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), COINS_PER_CHUNK):
            yield _fit_chunk(batch.slice(start, COINS_PER_CHUNK))


def fit_volatility(history: DataFrame) -> DataFrame:
    """Fit a model for every coin with enough daily returns, at least one of them non-zero."""
    coins = (
        daily_returns(history)
        .groupBy("coin_id")
        .agg(
            collect_series("log_return")["log_return"].alias("returns"),
            F.bool_or(F.col("log_return") != 0).alias("moved"),
        )
    )
    eligible_coins = coins.filter(
        F.col("moved") & (F.array_size("returns") >= MIN_RETURNS)
    )
    return eligible_coins.select("coin_id", "returns").mapInArrow(
        _fit_batches, _MODEL_SCHEMA
    )
