"""Forecast each coin's next-day intraday price range.

A linear model combines the coin's average log range over several windows. Fitting in log space
targets the median of a skewed distribution, which keeps the absolute error low.
"""

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.gold.performance import intraday_range_pct
from coinstrata.models.linear import linear_score
from coinstrata.operators.series import (
    coin_range_window,
    coin_window,
    latest_date,
    value_at_day_offset,
)
from coinstrata.session import checkpoint

logger = logging.getLogger(__name__)

TEST_DAYS = 14
MOVING_AVERAGE_DAYS = (3, 7, 21)

# Caps the log forecast so that exponentiating it cannot overflow a double.
_MAX_LOG_RANGE = 700.0


def build_range_examples(history: DataFrame) -> DataFrame:
    """Build one example per coin and day with a range, with previous-day features in ``inputs``."""
    valid_df = history.filter(
        F.col("current_price").between(F.col("low_24h"), F.col("high_24h"))
    )
    ranges = valid_df.withColumn("range_pct", intraday_range_pct()).filter(
        F.isnotnull("range_pct")
    )
    log_ranges = ranges.withColumns(
        {"width": F.log1p("range_pct"), "move": F.log1p(F.abs("price_change_pct_24h"))}
    )
    windows = [
        coin_window(),
        *[coin_range_window(1 - days, 0) for days in MOVING_AVERAGE_DAYS],
    ]
    features = [
        *[F.avg("width").over(window) for window in windows],
        F.col("width"),
        F.coalesce("move", F.col("width") / 2),
    ]
    return log_ranges.select(
        "coin_id",
        F.date_add("snapshot_date", 1).alias("snapshot_date"),
        F.col("range_pct").alias("previous_range_pct"),
        value_at_day_offset("range_pct", 1).alias("actual_range_pct"),
        F.array(*features).alias("inputs"),
    ).filter(F.isnotnull("actual_range_pct"))


def forecast_ranges(history: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Hold out the last ``test_days`` days from training and forecast each one day ahead.

    The model fits the residuals of a baseline, the mean of the coin's moving averages. Smaller
    training sets get stronger regularisation. With no training rows, a warning is logged and the
    baseline is used alone.
    """
    is_test = F.col("snapshot_date") > F.date_sub(latest_date(history), test_days)
    examples = checkpoint(build_range_examples(history).withColumn("is_test", is_test))
    averages = [F.col("inputs")[index] for index in range(len(MOVING_AVERAGE_DAYS) + 1)]
    prediction = sum(averages) / len(averages)
    train_df = examples.filter(~F.col("is_test")).select(
        array_to_vector("inputs").alias("features"),
        (F.log1p("actual_range_pct") - prediction).alias("label"),
    )
    if train_count := train_df.count():
        model = LinearRegression(solver="normal", regParam=1e-4 + 1 / train_count).fit(
            train_df
        )
        prediction += linear_score(model, "inputs")
    else:
        logger.warning("no day before the test period to learn ranges from")
    log_range = F.greatest(F.lit(0.0), F.least(F.lit(_MAX_LOG_RANGE), prediction))
    return examples.filter("is_test").select(
        "coin_id",
        "snapshot_date",
        "previous_range_pct",
        "actual_range_pct",
        F.expm1(log_range).alias("predicted_range_pct"),
    )
