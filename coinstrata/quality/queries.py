"""Quality reports over a directory of input tables. Persisted reports use a new scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from coinstrata.quality import (
    consistency,
    feed,
    profile,
    reconciliation,
    responses,
    sketches,
    snapshots,
)
from coinstrata.sources.inputs import read_input
from coinstrata.sources.lake import Lake


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the coin snapshot quality report and return the stored table.

    One row per raw date string. Covers all raw rows, including those that validation would drop.
    """
    report_table = Lake.scratch(spark).quality_report
    snapshots.refresh_quality_report(
        read_input(spark, data_dir, "bronze_markets"), report_table
    )
    return report_table.read()


def exchange_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the exchange snapshot quality report and return the stored table.

    Has the same metrics as the coin report, plus a count of rows with no coin IDs.
    """
    report_table = Lake.scratch(spark).exchange_quality_report
    report_table.replace(
        snapshots.build_exchange_quality_report(
            read_input(spark, data_dir, "bronze_exchanges")
        )
    )
    return report_table.read()


def push_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the push feed's total, redelivered, unusable and late messages per day.

    The maximum delay indicates how long late data can still change a day's live tables.
    """
    return feed.build_feed_quality_report(read_input(spark, data_dir, "push_quotes"))


def quality_anomaly_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with a sharp drop in row count or a rise in invalid prices.

    A broken extractor often still succeeds but returns incomplete or bad data. Alert on these flags.
    """
    return snapshots.detect_daily_anomalies(
        read_input(spark, data_dir, "bronze_markets")
    )


def quote_freshness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily quote age at extraction, with counts of stale, future and undated quotes.

    Even an on-time run can contain prices that the source stopped updating long before.
    """
    return snapshots.compute_quote_freshness(
        read_input(spark, data_dir, "bronze_markets")
    )


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that the source sent each day.

    An added field, a missing field or a type change is the first sign of an upstream change.
    """
    return responses.detect_schema_drift(read_input(spark, data_dir, "api_responses"))


def numeric_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that ingestion casts, rounds to integers or sets to null per numeric field.

    Ingestion parses numbers leniently; this measures the resulting data loss.
    """
    return responses.audit_type_coercion(read_input(spark, data_dir, "api_responses"))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count, range and length of every Bronze column.

    Returns one row per column. Start here when investigating unfamiliar or suspect data.
    """
    return profile.profile_columns(read_input(spark, data_dir, "bronze_markets"))


def bronze_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (coin, date) keys with multiple quotes and report how much the quotes differ.

    Silver keeps one quote per key, so this shows the impact of deduplication.
    """
    return profile.find_duplicate_keys(read_input(spark, data_dir, "bronze_markets"))


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze keys with the Silver history per day.

    Pending keys need loading and outdated keys need correcting. Keys without Bronze rows cannot
    be rebuilt.
    """
    return reconciliation.reconcile_bronze_with_silver(
        read_input(spark, data_dir, "bronze_markets"),
        read_input(spark, data_dir, "market_history"),
    )


def upload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that were never uploaded, files without rows and late uploads.

    One row per file name. A file uploaded over 30 minutes after its run can miss the daily job.
    """
    return reconciliation.reconcile_uploads_with_runs(
        read_input(spark, data_dir, "bronze_markets"),
        read_input(spark, data_dir, "bronze_uploads"),
    )


def ingestion_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the health of the extractor and the daily job per day.

    Includes days with no activity, since an outage leaves no rows in any other report.
    """
    return reconciliation.build_run_calendar(
        read_input(spark, data_dir, "bronze_markets"),
        read_input(spark, data_dir, "transform_runs"),
    )


def quote_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Silver rows with inconsistent field values.

    One row per violation. Validation checks only ID, price and date, so these rows pass it.
    """
    return consistency.find_rule_violations(
        read_input(spark, data_dir, "market_history")
    )


def reported_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source's 1-, 7- and 30-day changes with those computed from stored prices.

    Gold passes the reported changes through unmodified; this measures their reliability.
    """
    return consistency.audit_price_changes(
        read_input(spark, data_dir, "market_history")
    )


def price_spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored prices that are outliers relative to the coin's prices on nearby days.

    A price with a misplaced decimal point passes validation but distorts the surrounding returns.
    """
    return consistency.find_price_spikes(read_input(spark, data_dir, "market_history"))


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker symbols shared by multiple coins on the same day.

    The overview identifies its top gainer and loser by symbol, which is ambiguous for these coins.
    """
    return consistency.find_symbol_collisions(
        read_input(spark, data_dir, "market_history")
    )


def approx_distinct_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each day's coins and estimate distinct counts from the stored sketches.

    One row per day. Sketches are mergeable, so weekly and all-time counts need no Bronze rescan.
    """
    daily_sketches = sketches.build_coin_sketches(
        read_input(spark, data_dir, "bronze_markets")
    )
    stored_sketches = Lake.scratch(spark).publish(
        "silver/coin_sketches", daily_sketches
    )
    return sketches.estimate_distinct_coins(stored_sketches)


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the 24-hour price change.

    Shows the distribution behind the overview's average without sorting each day's rows.
    """
    return sketches.estimate_change_quantiles(
        read_input(spark, data_dir, "market_history")
    )


def approx_most_polled_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent coins in Bronze and the push feed, with estimated row counts.

    Detects runaway pollers and hot keys without an exact count per coin.
    """
    table_names = ("bronze_markets", "push_quotes")
    return sketches.find_heavy_hitter_coins(
        {name: read_input(spark, data_dir, name) for name in table_names}
    )
