"""Market regimes: periods in which the overall market is calm, trending or stressed."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from coinstrata.gold.performance import intraday_range_pct
from coinstrata.operators.kmeans import assign_clusters
from coinstrata.operators.series import global_date_window
from coinstrata.session import checkpoint

CALM = "calm"
TRENDING = "trending"
STRESSED = "stressed"
TURBULENCE_DAYS = 3
TREND_DAYS = 7
SMOOTHING_DAYS = 2

# A cluster is stressed if its dispersion or intraday range exceeds this multiple of the lowest.
STRESS_RATIO = 1.4


def compute_daily_market_features(history: DataFrame) -> DataFrame:
    """Aggregate coins into robust daily market features and smooth them over trailing windows.

    Quantiles are used throughout so that a few bad quotes cannot look like a crash. When no coin
    reports a value, the trend defaults to 0 and turbulence to its overall mean.
    """
    change = F.col("price_change_pct_24h")
    quartiles = F.percentile_approx(change, [0.25, 0.5, 0.75])
    daily_df = history.groupBy("snapshot_date").agg(
        F.count("*").alias("num_coins"),
        quartiles[1].alias("median_change_pct"),
        (quartiles[2] - quartiles[0]).alias("dispersion_pct"),
        F.percentile_approx(F.abs(intraday_range_pct()), 0.5).alias("median_range_pct"),
        F.try_divide(F.count_if(change > 0), F.count(change)).alias("advancing_share"),
    )

    def rolling(agg_expr: Column, days: int) -> Column:
        return agg_expr.over(global_date_window().rangeBetween(1 - days, 0))

    spread = F.col("dispersion_pct") + F.col("median_range_pct")
    mean_spread = F.avg(spread).over(Window.partitionBy())
    turbulence = F.coalesce(
        rolling(F.avg(spread), TURBULENCE_DAYS), mean_spread, F.lit(0.0)
    )
    trend = F.zeroifnull(rolling(F.sum("median_change_pct"), TREND_DAYS))
    return daily_df.withColumns({"turbulence_pct": turbulence, "trend_pct": trend})


def _assign_regime_names(daily_df: DataFrame) -> dict[int, str]:
    """Map cluster ids to regimes, defaulting to calm because k-means splits even pure noise.

    A cluster is trending if its absolute weekly trend exceeds its daily cross-sectional dispersion.
    """
    spread_cols = ("dispersion_pct", "median_range_pct")
    medians = [
        F.zeroifnull(F.median(name)).alias(name)
        for name in (*spread_cols, "trend_size")
    ]
    clusters = daily_df.groupBy("cluster").agg(*medians).collect()

    def exceeds_stress_ratio(cluster: Row, spread_col: str) -> bool:
        return cluster[spread_col] > STRESS_RATIO * min(
            row[spread_col] for row in clusters
        )

    def classify(cluster: Row) -> str:
        if any(exceeds_stress_ratio(cluster, spread_col) for spread_col in spread_cols):
            return STRESSED
        return TRENDING if cluster.trend_size > cluster.dispersion_pct else CALM

    return {cluster.cluster: classify(cluster) for cluster in clusters}


def _smooth_regime() -> Column:
    """Smooth calm and trending labels by a centred majority vote. Stressed days never change."""
    regime = F.col("regime")
    window = global_date_window().rangeBetween(-SMOOTHING_DAYS, SMOOTHING_DAYS)
    margin = F.count_if(regime == TRENDING).over(window) - F.count_if(
        regime == CALM
    ).over(window)
    keep_label = (regime == STRESSED) | (margin == 0)
    return F.when(keep_label, regime).when(margin > 0, TRENDING).otherwise(CALM)


def label_regimes(history: DataFrame) -> DataFrame:
    """Return each day's ``regime``, the ``phase_number`` of its consecutive run, and its features.

    The three regimes are learned by clustering days on turbulence and the absolute weekly trend;
    not all three need occur. The labels describe the given history in hindsight and are not a
    forecast.
    """
    features = compute_daily_market_features(history)
    daily_df = checkpoint(features.withColumn("trend_size", F.abs("trend_pct")))
    daily_df = assign_clusters(
        daily_df, "snapshot_date", ["turbulence_pct", "trend_size"], 3
    )
    names = _assign_regime_names(daily_df)
    regime = F.get(
        F.lit([names.get(cluster, CALM) for cluster in range(3)]), F.col("cluster")
    )
    regime_changed = ~F.col("regime").eqNullSafe(
        F.lag("regime").over(global_date_window())
    )
    return (
        daily_df.withColumn("regime", regime)
        .withColumn("regime", _smooth_regime())
        .withColumn("switched", regime_changed)
        .withColumn("phase_number", F.count_if("switched").over(global_date_window()))
        .select("snapshot_date", "regime", "phase_number", *features.columns[1:])
    )
