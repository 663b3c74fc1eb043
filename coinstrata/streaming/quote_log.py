"""Deduplication state for jobs that must count every push quote exactly once."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.analytics.feed import MESSAGE_KEY, QUOTE_COLUMNS, filter_valid_quotes
from coinstrata.functions.times import SECONDS_PER_HOUR, partition_date
from coinstrata.schemas import DATE, DOUBLE, LONG, TEXT, TIMESTAMP, build_schema
from coinstrata.sources.merge import insert_absent
from coinstrata.streaming.runner import StreamJob

# Hourly partitions as (date, hours since the Unix epoch) pairs.
Hours = Collection[tuple[date, int]]

_QUOTE_LOG_SCHEMA = build_schema(
    message_id=LONG,
    coin_id=TEXT,
    last_updated=TIMESTAMP,
    current_price=DOUBLE,
    batch_id=LONG,
    dt=DATE,
    hour=LONG,
)


def hour_partition_columns(timestamp_col: str) -> list[Column]:
    """Derive the ``dt`` and ``hour`` partition columns from a timestamp column."""
    hour = F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_HOUR)
    return [partition_date(timestamp_col).alias("dt"), hour.alias("hour")]


def collect_distinct_hours(df: DataFrame, timestamp_col: str) -> Hours:
    """Collect a timestamp column's distinct hours; the time range bounds the result size."""
    return df.select(*hour_partition_columns(timestamp_col)).distinct().collect()


def extract_valid_quotes(messages: DataFrame) -> DataFrame:
    """Return valid quotes, including redeliveries, with ``dt`` and ``hour`` partition columns."""
    return filter_valid_quotes(messages).select(
        *QUOTE_COLUMNS, *hour_partition_columns("last_updated")
    )


def _build_partition_filter(hours: Hours) -> tuple[set[date], Column]:
    return {day for day, _ in hours}, F.col("hour").isin([hour for _, hour in hours])


class QuoteLog:
    """Deduplicated log of a job's quotes, partitioned by hour and tagged with their first batch ID.

    A redelivery has the same hour as the original, so a batch reads only its own partitions.
    """

    def __init__(self, job: StreamJob) -> None:
        self._table = job.state_table(
            "quotes", _QUOTE_LOG_SCHEMA, "dt", subpartition_by="hour"
        )

    def record(self, batch_df: DataFrame, batch_id: int) -> Hours:
        """Insert new quotes from an ``extract_valid_quotes`` batch and return the batch's hours."""
        hours = collect_distinct_hours(batch_df, "last_updated")
        deduplicated = batch_df.dropDuplicates(MESSAGE_KEY)
        quotes = deduplicated.withColumn("batch_id", F.lit(batch_id).cast(LONG))
        insert_absent(self._table, quotes, MESSAGE_KEY, *_build_partition_filter(hours))
        return hours

    def read(self, hours: Hours) -> DataFrame:
        """Read the quotes in the given hourly partitions."""
        dates, hour_filter = _build_partition_filter(hours)
        return self._table.read(dates).filter(hour_filter)
