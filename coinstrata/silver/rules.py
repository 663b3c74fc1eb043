"""Rules for validating raw rows and deduplicating them by entity and date.

The rules are the same for every source. To add a source, define a ``Source`` for it.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.times import (
    date_string_variants,
    readable_date,
    readable_time,
)
from coinstrata.operators.groups import deduplicate_by_key


@dataclass(frozen=True)
class Source:
    """A feed of raw snapshots with the string columns ``extracted_at`` and ``snapshot_date``.

    Attributes:
        id_column: Entity ID column; must be non-null in a valid row.
        measure: Primary metric column; must be greater than 0 in a valid row.
        measure_label: Name used for the measure in reports.
        time_columns: String columns containing timestamps, compared in this order to select the
            latest row.
    """

    id_column: str
    measure: str
    measure_label: str
    time_columns: tuple[str, ...] = ("extracted_at",)

    @property
    def key(self) -> list[str]:
        """The primary key columns of the Silver table."""
        return [self.id_column, "snapshot_date"]

    @property
    def has_content(self) -> Column:
        """Whether a row has a non-null ID and a positive measure."""
        return F.isnotnull(self.id_column) & (F.col(self.measure) > 0)


MARKETS = Source("coin_id", "current_price", "price", ("extracted_at", "last_updated"))
EXCHANGES = Source("exchange_id", "trade_volume_24h_btc", "volume")


def is_on_dates(dates: Iterable[date]) -> Column:
    """Match raw rows on ``dates``, comparing strings to allow Parquet predicate pushdown."""
    return F.col("snapshot_date").isin(
        [text for day in dates for text in date_string_variants(day)]
    )


def get_staged_rows(bronze_df: DataFrame, source: Source = MARKETS) -> DataFrame:
    """Filter on ``has_content`` and parse timestamps and dates; unparseable values become null."""
    parsed_columns = {name: readable_time(name) for name in source.time_columns}
    parsed_columns["snapshot_date"] = readable_date("snapshot_date")
    return bronze_df.filter(source.has_content).withColumns(parsed_columns)


def get_valid_rows(bronze_df: DataFrame, source: Source = MARKETS) -> DataFrame:
    """Return the staged rows that have a non-null date, and therefore a complete key."""
    return get_staged_rows(bronze_df, source).filter(F.isnotnull("snapshot_date"))


def get_latest_rows(typed_df: DataFrame, source: Source = MARKETS) -> DataFrame:
    """Return the latest typed row per entity and date, breaking ties by the greater values."""
    return deduplicate_by_key(typed_df, source.key, source.time_columns)


def get_latest_valid_rows(bronze_df: DataFrame, source: Source = MARKETS) -> DataFrame:
    """Return the latest row per key, validating first so invalid rows never displace valid ones."""
    return get_latest_rows(get_valid_rows(bronze_df, source), source)


def get_rejected_rows(bronze_df: DataFrame, source: Source = MARKETS) -> DataFrame:
    """Return the invalid rows unchanged, with the first failed check as ``reason``."""
    reason = (
        F.when(F.isnull(source.id_column), f"null_{source.id_column}")
        .when(F.isnull(source.measure), f"null_{source.measure_label}")
        .when(F.col(source.measure) <= 0, f"non_positive_{source.measure_label}")
        .when(readable_date("snapshot_date").isNull(), "unreadable_date")
    )
    return bronze_df.withColumn("reason", reason).filter(F.isnotnull("reason"))
