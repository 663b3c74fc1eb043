"""Daily market structure metrics: rankings, concentration, breadth and momentum."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.numbers import percent_change, widen_to_decimal
from coinstrata.market import filter_positive_market_cap, market_cap_order
from coinstrata.operators.joins import join_by_date
from coinstrata.operators.medians import summarise_with_median
from coinstrata.operators.ordering import rank_within_group
from coinstrata.operators.series import (
    coin_range_window,
    coin_window,
    global_date_window,
    snapshot_calendar,
    value_at_day_offset,
)

HIGH_LOW_WINDOW_DAYS = 30
HIGH_LOW_MIN_ROWS = 10


def _rank_by_market_cap(history: DataFrame) -> DataFrame:
    caps = filter_positive_market_cap(history).select(
        "snapshot_date", "coin_id", "market_cap"
    )
    return rank_within_group(
        caps, "snapshot_date", market_cap_order(), widen_to_decimal("market_cap")
    )


def compute_dominance_ranking(history: DataFrame) -> DataFrame:
    """Compute each coin's daily market cap rank, share, cumulative share and 7-day rank change."""
    total_cap = F.col("total").cast("double")
    return _rank_by_market_cap(history).select(
        "snapshot_date",
        "coin_id",
        "position",
        (F.col("market_cap") / total_cap * 100).alias("dominance_pct"),
        (F.col("running_total").cast("double") / total_cap * 100).alias(
            "cumulative_pct"
        ),
        (value_at_day_offset("position", -7) - F.col("position")).alias(
            "position_gain_7d"
        ),
    )


def compute_market_concentration(history: DataFrame) -> DataFrame:
    """Compute daily market cap concentration metrics, including HHI, top-10 share and Gini."""
    position = F.col("position")
    coin_count = F.col("row_count")
    share = F.col("market_cap") / F.col("total").cast("double")
    reaches_90_pct = F.col("running_total") * 10 >= F.col("total") * 9
    # Positive for the top half by market cap, and -1, 0 or 1 at the median positions.
    centred_rank = coin_count + 1 - 2 * position
    is_median_row = F.abs(centred_rank) <= 1
    return (
        _rank_by_market_cap(history)
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("num_coins"),
            F.sum(share * share).alias("hhi"),
            F.sum(F.when(position <= 10, share)).alias("top10_share"),
            F.min(F.when(reaches_90_pct, position)).alias("coins_for_90_pct"),
            F.sum(centred_rank * share / coin_count).alias("gini"),
            F.avg(F.when(is_median_row, F.col("market_cap"))).alias(
                "median_market_cap"
            ),
        )
    )


def compute_market_breadth(history: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, the advance-decline line, and new highs and lows."""
    price = F.col("current_price")
    change = F.col("price_change_pct_24h")
    lookback_window = coin_range_window(-HIGH_LOW_WINDOW_DAYS, -1)
    has_enough_history = F.count("*").over(lookback_window) >= HIGH_LOW_MIN_ROWS
    high_low_flags = {
        "new_high": has_enough_history & (price > F.max(price).over(lookback_window)),
        "new_low": has_enough_history & (price < F.min(price).over(lookback_window)),
    }
    advancers = F.count_if(change > 0)
    decliners = F.count_if(change < 0)
    return (
        history.withColumns(high_low_flags)
        .groupBy("snapshot_date")
        .agg(
            advancers.alias("advancers"),
            decliners.alias("decliners"),
            F.count_if(change == 0).alias("unchanged"),
            F.count_if(change.isNull()).alias("unreported"),
            F.sum(advancers - decliners)
            .over(global_date_window())
            .alias("advance_decline_line"),
            F.count_if("new_high").alias("new_highs"),
            F.count_if("new_low").alias("new_lows"),
        )
    )


def compute_cap_change_attribution(history: DataFrame) -> DataFrame:
    """Attribute the daily change in total market cap to entries, exits, price and supply effects.

    Exited market cap is the previous total minus the previous market cap of retained coins, which
    avoids generating placeholder rows for delisted coins.
    """
    valid_rows = filter_positive_market_cap(history)
    quote = F.struct("snapshot_date", "market_cap", "current_price")
    with_previous = join_by_date(
        valid_rows.withColumn("before", F.lag(quote).over(coin_window())),
        snapshot_calendar(valid_rows),
        "snapshot_date",
    )
    is_retained = F.col("before.snapshot_date").eqNullSafe(F.col("previous_date"))
    previous_cap = F.when(is_retained, F.col("before.market_cap"))
    price_return = F.col("current_price") / F.col("before.current_price") - 1
    daily_totals = with_previous.groupBy("snapshot_date", "previous_date").agg(
        F.sum("market_cap").alias("total"),
        F.zeroifnull(F.sum(F.when(~is_retained, F.col("market_cap")))).alias(
            "entered_cap"
        ),
        F.zeroifnull(F.sum(previous_cap)).alias("stayed_cap"),
        F.zeroifnull(F.sum(previous_cap * price_return)).alias("price_effect"),
    )
    previous_total = F.lag("total").over(global_date_window())
    retained_cap_change = F.col("total") - F.col("entered_cap") - F.col("stayed_cap")
    return daily_totals.select(
        "snapshot_date",
        "previous_date",
        (F.col("total") - previous_total).alias("total_change"),
        "entered_cap",
        (previous_total - F.col("stayed_cap")).alias("exited_cap"),
        "price_effect",
        (retained_cap_change - F.col("price_effect")).alias("supply_effect"),
    ).filter(F.isnotnull("previous_date"))


def compute_momentum_returns(history: DataFrame, holding_days: int = 7) -> DataFrame:
    """Group each day's coins into quintiles by 30-day change and summarise forward returns."""
    future_price = value_at_day_offset("current_price", holding_days)
    forward_returns = history.select(
        "snapshot_date",
        "coin_id",
        "price_change_pct_30d",
        percent_change("current_price", future_price).alias("forward_pct"),
    ).filter(F.isnotnull("price_change_pct_30d"))
    ranked = rank_within_group(
        forward_returns, "snapshot_date", ["price_change_pct_30d", "coin_id"]
    )
    quintile = F.floor(5 * (F.col("position") - 1) / F.col("row_count")) + 1
    summary = summarise_with_median(
        ranked.withColumn("quintile", quintile.cast("int")),
        ["snapshot_date", "quintile"],
        "forward_pct",
        {
            "coin_count": F.count("*"),
            "priced_count": F.count("forward_pct"),
            "mean_forward_pct": F.avg("forward_pct"),
        },
    )
    return summary.withColumnRenamed("median", "median_forward_pct")
