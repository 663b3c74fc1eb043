"""Exact medians of groups that are too large to sort or hold in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.operators.joins import join_by_date

SKETCH_ACCURACY = 10_000


def summarise_with_median(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    measures: Mapping[str, Column],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return one row per group with ``measures`` and the exact ``median`` of its non-null values.

    The first pass bounds each median with a quantile sketch, using a margin of three times its
    guaranteed rank error. The second pass clamps values to those bounds, which cannot change the
    median, and builds a histogram, so only a small fraction of each group is shuffled and sorted.
    Requires non-null group keys and only a few groups per date.
    """
    margin = 3 / accuracy
    bounds = F.percentile_approx(value_column, [0.5 - margin, 0.5 + margin], accuracy)
    summary = df.groupBy(*group_keys).agg(
        *[measure.alias(name) for name, measure in measures.items()],
        bounds.alias("_bracket"),
    )
    output_columns = [*group_keys, *measures]

    low = F.col("_bracket")[0]
    high = F.col("_bracket")[1]
    clamped = F.when(
        F.isnotnull(value_column), F.greatest(low, F.least(high, value_column))
    )
    histogram = (
        join_by_date(df.select(*group_keys, value_column), summary, group_keys)
        .groupBy(*output_columns, clamped.alias("_value"))
        .agg(F.count(value_column).alias("_count"))
    )

    group_window = Window.partitionBy(*group_keys)
    # Twice the cumulative count minus the total count, which crosses zero at the median.
    excess = 2 * F.sum("_count").over(group_window.orderBy("_value")) - F.sum(
        "_count"
    ).over(group_window)
    lower_median = F.min(F.when(F.col("_excess") >= 0, F.col("_value")))
    upper_median = F.min(F.when(F.col("_excess") > 0, F.col("_value")))
    return (
        histogram.withColumn("_excess", excess)
        .groupBy(*output_columns)
        .agg((lower_median / 2 + upper_median / 2).alias("median"))
    )
