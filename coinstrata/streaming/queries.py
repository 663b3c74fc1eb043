"""Queries that run each streaming job to completion on input tables, using a temporary lake."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinstrata.bronze.ingest import ingestion_totals
from coinstrata.silver.rules import MARKETS
from coinstrata.sources.inputs import create_lake_with_history, read_input, stream_input
from coinstrata.sources.lake import Lake
from coinstrata.streaming import alerts, layers, messages, sessions, windows

StartStream = Callable[[DataFrame, Lake], StreamingQuery]


def _run_to_completion(
    start: StartStream, spark: SparkSession, data_dir: str, table: str
) -> Lake:
    lake = Lake.scratch(spark)
    start(stream_input(spark, data_dir, table), lake).awaitTermination()
    return lake


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed API responses into Bronze and return daily ingestion totals.

    The batch ingestion rules apply. Rejected responses are logged and do not fail the stream.
    """
    return ingestion_totals(
        _run_to_completion(layers.start_ingestion, spark, data_dir, "api_responses")
    )


def stream_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze into the Silver history and label each key's origin as history or stream.

    Silver is updated as files arrive instead of waiting for the daily job.
    """
    lake = create_lake_with_history(spark, data_dir)
    bronze = stream_input(spark, data_dir, "bronze_markets")
    layers.start_silver_load(bronze, lake).awaitTermination()
    history = read_input(spark, data_dir, "market_history")
    history_keys = history.select(*MARKETS.key, F.lit("history").alias("origin"))
    return (
        lake.silver.read()
        .join(history_keys, MARKETS.key, "left")
        .select(*MARKETS.key, "origin", "current_price", "market_cap", "extracted_at")
        .fillna({"origin": "stream"})
    )


def stream_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality report built incrementally from a stream of Bronze files.

    A bad snapshot can be detected before it has fully arrived.
    """
    lake = _run_to_completion(
        layers.start_quality_report, spark, data_dir, "bronze_markets"
    )
    return lake.live_quality_report.read()


def stream_gold_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live daily overview, using each coin's latest quote in the Bronze stream.

    Silver keeps the first load of each day, whereas this view updates throughout the day.
    """
    lake = _run_to_completion(
        layers.start_live_overview, spark, data_dir, "bronze_markets"
    )
    return lake.live_overview.read()


def stream_push_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated push messages, both stored and quarantined.

    The queue may redeliver a message at any time, and it must not be counted twice.
    """
    lake = _run_to_completion(
        messages.start_message_store, spark, data_dir, "push_quotes"
    )
    return lake.push_quotes.read().unionByName(lake.push_quarantine.read())


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest push quote for each coin.

    A late message never overwrites a newer quote.
    """
    lake = _run_to_completion(
        messages.start_latest_quotes, spark, data_dir, "push_quotes"
    )
    return lake.latest_quotes.read().drop("dt")


def stream_change_since_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each push quote with its coin's last daily snapshot and the change since then.

    The daily history serves as the baseline for live prices.
    """
    history = read_input(spark, data_dir, "market_history")
    start = partial(messages.start_quote_enrichment, history=history)
    return (
        _run_to_completion(start, spark, data_dir, "push_quotes")
        .enriched_quotes.read()
        .drop("dt")
    )


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly OHLC candles for each coin's push quotes.

    Windows use event time, so a late quote updates the candle it belongs to.
    """
    lake = _run_to_completion(
        windows.start_hourly_candles, spark, data_dir, "push_quotes"
    )
    return lake.hourly_candles.read().drop("dt", "hour")


def stream_rolling_24h_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's push price range over 24-hour windows that slide by six hours.

    This is the streaming equivalent of the intraday range in the performance table.
    """
    lake = _run_to_completion(
        windows.start_rolling_ranges, spark, data_dir, "push_quotes"
    )
    return lake.rolling_ranges.read().drop("last_quote", "dt")


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return push quotes that moved more than 5% from the previous quote within an hour.

    Late quotes are placed in event-time order, so alerts can also be retracted.
    """
    lake = _run_to_completion(alerts.start_price_alerts, spark, data_dir, "push_quotes")
    return lake.price_alerts.read().drop("hour_start", "dt")


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's activity sessions on the push feed.

    Gaps between sessions indicate a feed outage or a pause in trading.
    """
    lake = _run_to_completion(
        sessions.start_feed_sessions, spark, data_dir, "push_quotes"
    )
    return lake.feed_sessions.read().drop("batch_id", "dt")
