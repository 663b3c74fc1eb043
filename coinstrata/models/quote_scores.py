"""Anomaly scoring of raw quotes against valid historical quotes.

The model uses two kinds of feature. For a boolean feature, such as a missing field, it learns the
base rate. For a numeric feature, such as price times supply over market cap, it learns a band that
contains nearly all values. Both are robust to the few bad rows in the history and independent of a
coin's size, so one model covers all coins, including new ones.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.columns import with_optimiser_barrier
from coinstrata.functions.numbers import finite_or_null, is_null_or_non_positive
from coinstrata.functions.times import readable_date, readable_time, seconds_between
from coinstrata.market import CHANGE_HORIZONS
from coinstrata.quality.consistency import consistency_violation_conditions
from coinstrata.schemas import SILVER_MARKETS
from coinstrata.silver.rules import MARKETS

NORMAL_BAND_QUANTILES = (0.02, 0.98)

# Numeric features are on a log scale, so this minimum band width is about five percent.
MIN_BAND_WIDTH = 0.05
BIN_WIDTH = 0.005

# A boolean feature with this base rate indicates a bad quote with even odds.
EVEN_ODDS_RATE = 0.01

SUSPECT_SCORE_THRESHOLD = 0.5


@dataclass(frozen=True)
class QuoteModel:
    """Base rates of the boolean features and normal bands of the numeric features."""

    rates: dict[str, float]
    bands: dict[str, tuple[float, float]]


def _boolean_features() -> dict[str, Column]:
    coin_id = F.col("coin_id")
    return {
        **{f"no_{name}": F.isnull(name) for name in SILVER_MARKETS.names},
        "no_current_price": is_null_or_non_positive("current_price"),
        "no_market_cap": is_null_or_non_positive("market_cap"),
        "malformed_id": (coin_id == "") | coin_id.rlike(r"[\p{Lu}\s]"),
        "quoted_in_future": F.col("last_updated") > F.col("extracted_at"),
        **consistency_violation_conditions(),
    }


def _numeric_features() -> dict[str, Column]:
    def log_return(pct_col: str) -> Column:
        return F.log1p(F.col(pct_col) / 100)

    log_price = F.log("current_price")
    log_cap = F.log("market_cap")
    return {
        "price_against_cap": log_price + F.log("circulating_supply") - log_cap,
        "price_against_range": log_price - (F.log("high_24h") + F.log("low_24h")) / 2,
        "price_against_ath": log_price
        - F.log("ath")
        - log_return("ath_change_percentage"),
        "price_against_atl": log_price
        - F.log("atl")
        - log_return("atl_change_percentage"),
        "range_width": F.log("high_24h") - F.log("low_24h"),
        "turnover": F.log("total_volume") - log_cap,
        "quote_age": F.asinh(seconds_between("last_updated", "extracted_at") / 60),
        **{
            f"change_{horizon.label}": log_return(horizon.column)
            for horizon in CHANGE_HORIZONS
        },
    }


def _fit_rates(history: DataFrame) -> dict[str, float]:
    rates = [
        (F.count_if(condition) / (F.count("*") + 1)).alias(name)
        for name, condition in _boolean_features().items()
    ]
    return history.agg(*rates).first().asDict()


def _fit_bands(history: DataFrame) -> dict[str, tuple[float, float]]:
    """Estimate quantile bands from histograms. The log scale bounds the number of bins."""
    features = _numeric_features()
    histogram = (
        history.select(
            F.posexplode(F.array(*features.values())).alias("index", "value")
        )
        .groupBy("index", F.rint(finite_or_null("value") / BIN_WIDTH).alias("bin"))
        .agg(F.count("*").alias("rows"))
        .filter(F.isnotnull("bin"))
    )
    feature_window = Window.partitionBy("index")
    cdf = F.sum("rows").over(feature_window.orderBy("bin")) / F.sum("rows").over(
        feature_window
    )
    bounds = [
        F.min(F.when(F.col("reached") >= q, F.col("bin")))
        for q in NORMAL_BAND_QUANTILES
    ]
    bands = histogram.withColumn("reached", cdf).groupBy("index").agg(*bounds).collect()
    names = list(features)
    return {
        names[index]: (low * BIN_WIDTH, high * BIN_WIDTH) for index, low, high in bands
    }


def fit_quote_model(history: DataFrame) -> QuoteModel:
    """Fit the rates and bands on the full history. A feature with no values gets no band."""
    return QuoteModel(_fit_rates(history), _fit_bands(history))


def _anomaly_signals(model: QuoteModel) -> dict[str, Column]:
    """Return each feature's anomaly signal, scaled so that 1 means even odds of a bad quote.

    A numeric feature reaches 1 when it lies one band width outside its band.
    """
    signals = {
        name: F.when(condition, math.sqrt(EVEN_ODDS_RATE / (model.rates[name] + 1e-4)))
        for name, condition in _boolean_features().items()
    }
    for name, feature in _numeric_features().items():
        if name in model.bands:
            low, high = model.bands[name]
            scale = 1 / max(high - low, MIN_BAND_WIDTH)
            signals[name] = (
                F.abs(feature - (low + high) / 2) - (high - low) / 2
            ) * scale
    return signals


def score_quotes(bronze: DataFrame, model: QuoteModel) -> DataFrame:
    """Add a ``fault_score`` from 0 to 1 to every Bronze row, and a ``main_signal`` to suspect rows.

    The score is for ranking only; without labelled data it cannot be calibrated as a probability.
    """
    parsed_cols = {name: readable_time(name) for name in MARKETS.time_columns}
    parsed_cols["snapshot_date"] = readable_date("snapshot_date")
    parsed_df = bronze.withColumn("text", F.struct(*parsed_cols)).withColumns(
        parsed_cols
    )
    original_cols = [
        f"text.{name}" if name in parsed_cols else name for name in bronze.columns
    ]

    signals = _anomaly_signals(model)
    max_signal = F.col("strongest")
    score = F.col("fault_score")
    odds = F.greatest(max_signal, F.lit(0.0)) ** 4
    signal_name = F.get(
        F.lit(list(signals)), (F.array_position("signals", max_signal) - 1).cast("int")
    )
    # Inlining the signals into the score would generate a method too large for the JVM to compile.
    return (
        parsed_df.withColumn(
            "signals", with_optimiser_barrier(F.array(*signals.values()))
        )
        .withColumn("strongest", F.array_max("signals"))
        .withColumn("fault_score", 1 - 1 / (1 + odds))
        .select(
            *original_cols,
            score,
            (score >= SUSPECT_SCORE_THRESHOLD).alias("is_suspect"),
            F.when(score >= SUSPECT_SCORE_THRESHOLD, signal_name).alias("main_signal"),
        )
    )
