"""Quality metrics for raw snapshots: row counts, invalid values, duplicates and freshness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.numbers import is_null_or_non_positive
from coinstrata.functions.times import (
    is_in_dates,
    readable_date,
    readable_time,
    seconds_between,
)
from coinstrata.operators.medians import summarise_with_median
from coinstrata.operators.series import global_date_window
from coinstrata.session import checkpoint
from coinstrata.silver.rules import EXCHANGES, MARKETS, Source
from coinstrata.sources.table import Dates, Table

STALE_AFTER_SECONDS = 3600


def compute_entity_stats(
    bronze: DataFrame, source: Source = MARKETS, **extra_checks: Column
) -> DataFrame:
    """Aggregate all source rows, including invalid ones, by raw ``snapshot_date`` string and ID.

    ``extra_checks`` maps output column names to conditions whose matching rows are counted.
    """
    label = source.measure_label
    return bronze.groupBy("snapshot_date", source.id_column).agg(
        F.count("*").alias("rows_loaded"),
        F.count_if(is_null_or_non_positive(source.measure)).alias(
            f"null_{label}_count"
        ),
        *[
            F.count_if(condition).alias(name)
            for name, condition in extra_checks.items()
        ],
        F.min(source.measure).alias(f"min_{label}"),
        F.max(source.measure).alias(f"max_{label}"),
    )


def _aggregate_by_snapshot(entity_stats: DataFrame) -> DataFrame:
    _, id_column, *count_columns, min_column, max_column = entity_stats.columns
    report = entity_stats.groupBy(F.col("snapshot_date").alias("snapshot_text")).agg(
        *[F.sum(name).alias(name) for name in count_columns],
        (F.sum("rows_loaded") - F.count(id_column)).alias("duplicates_detected"),
        F.min(min_column).alias(min_column),
        F.max(max_column).alias(max_column),
    )
    return report.select(
        "snapshot_text",
        readable_date("snapshot_text").alias("snapshot_date"),
        *report.columns[1:],
    )


def build_snapshot_quality_report(
    bronze: DataFrame, source: Source, **extra_checks: Column
) -> DataFrame:
    """Roll up ``compute_entity_stats`` to one row per raw ``snapshot_date`` string.

    Grouping by the raw string keeps each malformed date visible as its own row. Every row beyond
    one per ID counts as a duplicate, as does every row with a null ID.
    """
    return _aggregate_by_snapshot(compute_entity_stats(bronze, source, **extra_checks))


def build_market_quality_report(
    bronze: DataFrame, entity_stats: DataFrame | None = None
) -> DataFrame:
    """Build the coin snapshot quality report, reusing precomputed ``entity_stats`` if provided."""
    entity_stats = (
        compute_entity_stats(bronze) if entity_stats is None else entity_stats
    )
    return _aggregate_by_snapshot(entity_stats).drop("snapshot_text")


def build_exchange_quality_report(exchanges: DataFrame) -> DataFrame:
    """Build the exchange snapshot quality report, including a count of rows with no coin IDs."""
    has_no_coins = is_null_or_non_positive(F.array_size(F.array_compact("coin_ids")))
    return build_snapshot_quality_report(
        exchanges, EXCHANGES, no_coins_count=has_no_coins
    )


def refresh_quality_report(
    bronze: DataFrame,
    report_table: Table,
    dates: Dates | None = None,
    entity_stats: DataFrame | None = None,
) -> int:
    """Overwrite the stored report. If ``dates`` is set, rows for other dates are preserved."""
    report = build_market_quality_report(bronze, entity_stats)
    if dates is not None:
        is_refreshed = is_in_dates("snapshot_date", dates)
        report = report.filter(is_refreshed).unionByName(
            report_table.open().read().filter(~is_refreshed)
        )
    return report_table.replace(report)


def filter_parseable_dates(bronze: DataFrame) -> DataFrame:
    """Parse ``snapshot_date`` as a date and drop unparseable rows, with no other validation."""
    parsed = bronze.withColumn("snapshot_date", readable_date("snapshot_date"))
    return parsed.filter(F.isnotnull("snapshot_date"))


def detect_daily_anomalies(bronze: DataFrame) -> DataFrame:
    """Flag anomalies by comparing each day with the previous day that has data.

    ``rows_fell`` is set when the row count drops by more than half. ``null_prices_rose`` is set
    when invalid prices more than double and make up at least 5% of the rows. The 5% threshold
    avoids alerts on small increases, such as from one to three.
    """
    daily_counts = (
        filter_parseable_dates(bronze)
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("rows_loaded"),
            F.count_if(is_null_or_non_positive("current_price")).alias(
                "null_price_count"
            ),
        )
    )
    with_previous = daily_counts.select(
        "*",
        F.lag("snapshot_date").over(global_date_window()).alias("previous_date"),
        F.lag("rows_loaded").over(global_date_window()).alias("previous_rows"),
        F.lag("null_price_count")
        .over(global_date_window())
        .alias("previous_null_prices"),
    )
    row_count = F.col("rows_loaded")
    invalid_count = F.col("null_price_count")
    has_previous = F.isnotnull("previous_date")
    has_doubled = invalid_count > 2 * F.col("previous_null_prices")
    return with_previous.select(
        "*",
        (has_previous & (2 * row_count < F.col("previous_rows"))).alias("rows_fell"),
        (has_previous & has_doubled & (20 * invalid_count >= row_count)).alias(
            "null_prices_rose"
        ),
    )


def compute_quote_freshness(bronze: DataFrame) -> DataFrame:
    """Summarise quote age at extraction time for each day."""
    extraction_age = seconds_between(
        readable_time("last_updated"), readable_time("extracted_at")
    )
    # The median needs two passes, and checkpointing the ages is cheaper than reparsing timestamps.
    ages = checkpoint(
        filter_parseable_dates(bronze).select(
            "snapshot_date", extraction_age.alias("age")
        )
    )
    age = F.col("age")
    count_exprs = {
        "row_count": F.count("*"),
        "undated_rows": F.count_if(age.isNull()),
        "future_rows": F.count_if(age < 0),
        "stale_rows": F.count_if(age > STALE_AFTER_SECONDS),
    }
    summary = summarise_with_median(
        ages, ["snapshot_date"], "age", {**count_exprs, "max_age_seconds": F.max(age)}
    )
    return summary.select(
        "snapshot_date",
        *count_exprs,
        F.col("median").alias("median_age_seconds"),
        "max_age_seconds",
    )
