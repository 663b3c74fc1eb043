"""Per-coin time series metrics for price, volume and supply."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.numbers import percent_change
from coinstrata.operators.series import (
    coin_range_window,
    coin_window,
    latest_date,
    log_return,
)

TRADING_DAYS_PER_YEAR = 365
SPIKE_MULTIPLE = 3
BASELINE_DAYS = 30
BASELINE_MIN_DAYS = 10


def get_latest_state(history: DataFrame) -> DataFrame:
    """Return the date range, latest quote and cumulative return of every coin ever listed."""
    quote = F.struct("symbol", "name", "current_price", "market_cap", "market_cap_rank")
    coins = history.groupBy("coin_id").agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.count("*").alias("day_count"),
        F.max_by(quote, "snapshot_date").alias("last"),
        F.min_by("current_price", "snapshot_date").alias("first_price"),
    )
    return coins.select(
        "coin_id",
        "first_date",
        "last_date",
        "day_count",
        "last.*",
        percent_change("first_price", "last.current_price").alias(
            "return_since_first_pct"
        ),
        (F.col("last_date") == latest_date(history)).alias("is_listed"),
    )


def compute_weekly_candles(history: DataFrame) -> DataFrame:
    """Aggregate each coin's daily prices into weekly OHLC candles. Weeks start on Monday."""
    return history.groupBy(
        "coin_id", F.trunc("snapshot_date", "week").alias("week_start")
    ).agg(
        F.min_by("current_price", "snapshot_date").alias("open_price"),
        F.max("current_price").alias("high_price"),
        F.min("current_price").alias("low_price"),
        F.max_by("current_price", "snapshot_date").alias("close_price"),
        F.count("*").alias("day_count"),
        F.sum("total_volume").alias("total_volume"),
        F.avg("market_cap").alias("avg_market_cap"),
    )


def compute_rolling_metrics(history: DataFrame) -> DataFrame:
    """Compute moving averages and annualised volatility over calendar days; gaps are not filled."""
    window_7d = coin_range_window(-6, 0)
    window_30d = coin_range_window(-29, 0)
    volatility = F.stddev_samp("log_return").over(window_30d) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    return history.withColumn("log_return", log_return()).select(
        "coin_id",
        "snapshot_date",
        F.avg("current_price").over(window_7d).alias("avg_price_7d"),
        F.avg("current_price").over(window_30d).alias("avg_price_30d"),
        "log_return",
        F.count("log_return").over(window_30d).alias("return_count_30d"),
        volatility.alias("volatility_30d"),
    )


def compute_max_drawdown(history: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown with its peak, trough and recovery dates."""
    price = F.col("current_price")
    snapshot_date = F.col("snapshot_date")
    drawdown_point = F.struct(
        (price / F.col("peak")).alias("ratio"), snapshot_date, "peak"
    )
    full_window = coin_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    drawdowns = history.withColumn("peak", F.max(price).over(coin_window())).withColumn(
        "trough", F.min(drawdown_point).over(full_window)
    )

    def find_first_date(condition: Column) -> Column:
        return F.min(F.when((F.col("trough.ratio") < 1) & condition, snapshot_date))

    reaches_peak = price >= F.col("trough.peak")
    trough_date = F.col("trough.snapshot_date")
    return drawdowns.groupBy("coin_id").agg(
        ((1 - F.min("trough.ratio")) * 100).alias("max_drawdown_pct"),
        find_first_date(reaches_peak).alias("peak_date"),
        find_first_date(snapshot_date == trough_date).alias("trough_date"),
        find_first_date(reaches_peak & (snapshot_date > trough_date)).alias(
            "recovery_date"
        ),
    )


def fill_price_gaps(history: DataFrame) -> DataFrame:
    """Fill missing days in each coin's price series by forward fill and linear interpolation."""
    price = F.col("current_price")
    days_stale = F.col("days_stale")
    days_to_next = F.datediff(
        F.lead("snapshot_date").over(coin_window()), "snapshot_date"
    )
    intervals = history.select(
        "coin_id",
        "snapshot_date",
        price,
        F.coalesce(days_to_next, F.lit(1)).alias("days"),
        F.coalesce(F.lead(price).over(coin_window()), price).alias("next_price"),
    )
    daily_rows = intervals.withColumn(
        "days_stale", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    )
    gap_fraction = days_stale / F.col("days")
    return daily_rows.select(
        "coin_id",
        F.date_add("snapshot_date", days_stale).alias("snapshot_date"),
        price.alias("carried_price"),
        (price + (F.col("next_price") - price) * gap_fraction).alias(
            "interpolated_price"
        ),
        days_stale,
    )


def detect_volume_spikes(history: DataFrame) -> DataFrame:
    """Find days when a coin's volume reaches ``SPIKE_MULTIPLE`` times its prior 30-day average."""
    baseline_window = coin_range_window(-BASELINE_DAYS, -1)
    volume = F.col("total_volume").cast("double")
    baseline_days = F.col("baseline_days")
    baseline_sum = F.col("traded")
    with_baseline = history.withColumns(
        {
            "baseline_days": F.count(volume).over(baseline_window),
            "traded": F.sum(volume).over(baseline_window),
        }
    )
    # Cross-multiply so that division rounding cannot drop a volume exactly at the threshold.
    spikes = with_baseline.filter(
        (baseline_days >= BASELINE_MIN_DAYS)
        & (baseline_sum > 0)
        & (volume * baseline_days >= SPIKE_MULTIPLE * baseline_sum)
    )
    return spikes.select(
        "coin_id",
        "snapshot_date",
        "total_volume",
        baseline_days,
        (baseline_sum / baseline_days).alias("baseline_volume"),
        (volume * baseline_days / baseline_sum).alias("spike_ratio"),
        "price_change_pct_24h",
    )


def compute_supply_dilution(history: DataFrame) -> DataFrame:
    """Compute monthly supply growth, circulating percentage and fully diluted value per coin."""
    supply_limit = F.coalesce(
        *[
            F.when(F.col(name) > 0, F.col(name))
            for name in ("max_supply", "total_supply")
        ]
    )
    opening_supply = F.min_by("circulating_supply", "snapshot_date")
    closing_supply = F.max_by("circulating_supply", "snapshot_date")
    closing_limit = F.max_by(supply_limit, "snapshot_date")
    return (
        history.filter(F.col("circulating_supply") > 0)
        .groupBy("coin_id", F.trunc("snapshot_date", "month").alias("month_start"))
        .agg(
            opening_supply.alias("opening_supply"),
            closing_supply.alias("closing_supply"),
            (closing_supply / opening_supply).alias("supply_growth_factor"),
            (100 * closing_supply / closing_limit).alias("circulating_pct"),
            (F.max_by("current_price", "snapshot_date") * closing_limit).alias(
                "fully_diluted_value"
            ),
        )
    )
