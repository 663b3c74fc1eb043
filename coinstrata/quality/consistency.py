"""Cross-field and cross-row consistency checks for Silver errors that validation misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.numbers import percent_change
from coinstrata.market import CHANGE_HORIZONS
from coinstrata.operators.series import coin_range_window, value_at_day_offset

CAP_TOLERANCE = 0.05
CHANGE_TOLERANCE_POINTS = 5
SPIKE_FACTOR = 4
SPIKE_REACH_DAYS = 3
SPIKE_MIN_NEIGHBOURS = 3


def consistency_violation_conditions() -> dict[str, Column]:
    """Return the violation condition for each row-level consistency rule, keyed by rule name."""
    price = F.col("current_price")
    high = F.col("high_24h")
    low = F.col("low_24h")
    supply = F.col("circulating_supply")
    cap = F.col("market_cap")
    return {
        "range_swapped": high < low,
        "price_outside_range": (low <= high) & ~price.between(low, high),
        "price_outside_records": (price > F.col("ath")) | (price < F.col("atl")),
        "supply_above_total": supply > F.col("total_supply"),
        "supply_above_max": supply > F.col("max_supply"),
        "cap_mismatch": (cap > 0) & (F.abs(price * supply - cap) > CAP_TOLERANCE * cap),
    }


def find_rule_violations(history: DataFrame) -> DataFrame:
    """Return one row per Silver row and violated rule. Nulls do not count as violations."""
    violations = [
        F.when(condition, name)
        for name, condition in consistency_violation_conditions().items()
    ]
    rule_name = F.explode(F.array(*violations)).alias("rule_name")
    return history.select("coin_id", "snapshot_date", rule_name).filter(
        F.isnotnull("rule_name")
    )


def audit_price_changes(history: DataFrame) -> DataFrame:
    """Check each reported N-day change against the stored price from exactly N days earlier."""
    comparisons = [
        F.struct(
            F.lit(horizon.days).alias("horizon_days"),
            value_at_day_offset("current_price", -horizon.days).alias("earlier_price"),
            F.col(horizon.column).alias("reported_pct"),
        )
        for horizon in CHANGE_HORIZONS
    ]
    computed_pct = percent_change("earlier_price", "current_price")
    return (
        history.withColumn("comparisons", F.array(*comparisons))
        .select("coin_id", "snapshot_date", "current_price", F.inline("comparisons"))
        .filter(F.isnotnull("earlier_price"))
        .select(
            "coin_id",
            "snapshot_date",
            "horizon_days",
            computed_pct.alias("computed_pct"),
            "reported_pct",
            (
                F.abs(computed_pct - F.col("reported_pct")) > CHANGE_TOLERANCE_POINTS
            ).alias("mismatch"),
        )
    )


def find_price_spikes(history: DataFrame) -> DataFrame:
    """Find outlier prices far above or below the coin's median over the surrounding days."""
    prices_before = F.collect_list("current_price").over(
        coin_range_window(-SPIKE_REACH_DAYS, -1)
    )
    prices_after = F.collect_list("current_price").over(
        coin_range_window(1, SPIKE_REACH_DAYS)
    )
    count = F.array_size("neighbours")
    lower, upper = (
        F.get("neighbours", F.shiftright(count - offset, 1)) for offset in (1, 0)
    )
    median = lower / 2 + upper / 2
    price_ratios = history.withColumn(
        "neighbours", F.sort_array(F.concat(prices_before, prices_after))
    ).select(
        "coin_id",
        "snapshot_date",
        "current_price",
        median.alias("median_price"),
        F.try_divide("current_price", median).alias("price_ratio"),
        count.cast("long").alias("neighbour_count"),
    )
    return price_ratios.filter(
        (F.col("neighbour_count") >= SPIKE_MIN_NEIGHBOURS)
        & ~F.col("price_ratio").between(1 / SPIKE_FACTOR, SPIKE_FACTOR)
    )


def find_symbol_collisions(history: DataFrame) -> DataFrame:
    """Find ticker symbols shared by multiple coins per day, with the top coin by market cap."""
    # Bitwise NOT reverses the market cap sort order and, unlike negation, cannot overflow.
    top_coin = F.min(
        F.struct(F.isnull("market_cap"), F.bitwise_not("market_cap"), "coin_id")
    )
    return (
        history.withColumn("symbol", F.trim("symbol"))
        .filter(F.col("symbol") != "")
        .groupBy("snapshot_date", "symbol")
        .agg(
            F.count("*").alias("coin_count"),
            top_coin["coin_id"].alias("leading_coin_id"),
            F.sum("market_cap").alias("total_market_cap"),
        )
        .filter(F.col("coin_count") > 1)
    )
