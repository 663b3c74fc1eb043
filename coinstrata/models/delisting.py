"""Estimate the risk that a listed coin will soon be delisted.

Trading volume usually declines before a delisting. A logistic regression trained on past
delistings captures this, along with the effects of market cap and gaps in the listing history.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.models.linear import linear_score
from coinstrata.operators.series import coin_range_window, coin_window
from coinstrata.session import checkpoint

# Label window in days ahead, inclusive. A coin with no rows in this window counts as delisted.
OUTCOME_DAYS = (8, 14)

# Turnover below this fraction of the market cap is treated as no trading.
_TURNOVER_FLOOR = 1e-5


def _build_features() -> Column:
    """Build point-in-time features. Every window ends on the row's date to avoid leakage."""

    def rolling_turnover(start_offset: int) -> Column:
        return F.avg("turnover").over(coin_range_window(start_offset, 0))

    baseline_turnover = F.avg("turnover").over(coin_window())
    age_days = (
        F.datediff("snapshot_date", F.min("snapshot_date").over(coin_window())) + 1
    )
    features = [
        rolling_turnover(-2) - baseline_turnover,
        rolling_turnover(-6) - baseline_turnover,
        rolling_turnover(-20) - baseline_turnover,
        baseline_turnover,
        baseline_turnover.isNull(),
        F.last("size", ignorenulls=True).over(coin_window()),
        F.count("*").over(coin_range_window(-20, 0)) / F.least(age_days, F.lit(21)),
        F.tanh(F.col("price_change_pct_30d") / 100),
    ]
    return F.array(*[F.zeroifnull(feature.cast("double")) for feature in features])


def build_delisting_examples(history: DataFrame) -> DataFrame:
    """Build the point-in-time features ``inputs`` and the label ``dropped_out`` for each row."""
    cap = F.when(F.col("market_cap") > 0, F.col("market_cap"))
    log_cols = {
        "size": F.log(cap),
        "turnover": F.log(F.col("total_volume") / cap + _TURNOVER_FLOOR),
    }
    return history.withColumns(log_cols).select(
        "coin_id",
        "snapshot_date",
        (F.count("*").over(coin_range_window(*OUTCOME_DAYS)) == 0).alias("dropped_out"),
        _build_features().alias("inputs"),
    )


def score_delisting(history: DataFrame) -> DataFrame:
    """Score the listed coins as of the latest date with a complete label window.

    Training uses only examples whose labels were known by that date. If they do not include both
    classes, every coin is assigned their smoothed delisting rate.
    """
    max_date = history.agg(F.max("snapshot_date")).first()[0]
    days_ago = F.datediff(F.lit(max_date).cast("date"), "snapshot_date")
    is_test = days_ago == OUTCOME_DAYS[1]
    is_train = days_ago >= 2 * OUTCOME_DAYS[1]

    examples = checkpoint(build_delisting_examples(history).filter(is_test | is_train))
    examples = examples.withColumn("features", array_to_vector("inputs"))
    train_df = examples.filter(is_train).withColumn(
        "label", F.col("dropped_out").cast("double")
    )
    train_count, delisted_count = train_df.agg(
        F.count("*"), F.count_if("dropped_out")
    ).first()

    test_df = examples.filter(is_test)
    if 0 < delisted_count < train_count:
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(train_df)
        risk = 1 / (1 + F.exp(-linear_score(model, "inputs")))
    else:
        risk = F.lit((delisted_count + 1) / (train_count + 2))
    return test_df.select("coin_id", "snapshot_date", "dropped_out", risk.alias("risk"))
