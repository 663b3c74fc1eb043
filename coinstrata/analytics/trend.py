"""Recursive trend indicators (EMA and RSI), where each value depends on all prior days."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.arrays import from_padded, to_padded
from coinstrata.operators.series import collect_series

EMA_SPANS = (12, 26)
RSI_PERIOD = 14
INDICATORS = (*[f"ema_{span}" for span in EMA_SPANS], f"rsi_{RSI_PERIOD}")


def _compute_ema(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute each row's exponential moving average with smoothing factor ``alpha``."""
    ema = values.T.copy()
    for step in range(1, len(ema)):
        ema[step] = ema[step - 1] + alpha * (ema[step] - ema[step - 1])
    return ema.T


def _compute_batch_indicators(series: pa.Array) -> pa.Array:
    """Compute all indicators for a batch of price series, vectorised across the series."""
    prices, valid_mask = to_padded(series)
    price_changes = np.diff(prices, axis=1)
    avg_gain = _compute_ema(np.maximum(price_changes, 0), 1 / RSI_PERIOD)
    avg_abs_change = avg_gain + _compute_ema(
        np.maximum(-price_changes, 0), 1 / RSI_PERIOD
    )
    rsi = np.full(prices.shape, np.nan)
    np.divide(100 * avg_gain, avg_abs_change, out=rsi[:, 1:], where=avg_abs_change > 0)
    indicators = [*[_compute_ema(prices, 2 / (span + 1)) for span in EMA_SPANS], rsi]
    return pa.StructArray.from_arrays(
        [from_padded(values, valid_mask) for values in indicators], INDICATORS
    )


def compute_trend_indicators(history: DataFrame) -> DataFrame:
    """Compute EMAs and RSI per coin, treating each row as one period regardless of date gaps."""
    indicators_udf = F.arrow_udf(
        _compute_batch_indicators,
        ", ".join(f"{name} array<double>" for name in INDICATORS),
    )
    trend = indicators_udf("series.current_price")
    return (
        history.groupBy("coin_id")
        .agg(collect_series("current_price").alias("series"))
        .select("coin_id", "series.snapshot_date", trend.alias("trend"))
        .select("coin_id", "snapshot_date", "trend.*")
        .select("coin_id", F.inline(F.arrays_zip("snapshot_date", *INDICATORS)))
    )
