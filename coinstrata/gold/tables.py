"""Build and write the two Gold tables from the stored Silver table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from coinstrata.gold.overview import build_market_overview
from coinstrata.gold.performance import coin_performance
from coinstrata.session import run_concurrently
from coinstrata.sources.lake import Lake
from coinstrata.sources.table import Dates, Table


@dataclass(frozen=True)
class WriteResult:
    """Output location and row count of a write."""

    location: str
    rows: int


@dataclass(frozen=True)
class GoldReport:
    """Write results for each Gold table in one refresh."""

    overview: WriteResult
    performance: WriteResult


def refresh_gold(lake: Lake, dates: Dates | None = None) -> GoldReport:
    """Rebuild both Gold tables; if ``dates`` is given, read and overwrite only those dates."""
    return write_gold(lake.silver.read(dates), lake, dates)


def write_gold(silver: DataFrame, lake: Lake, dates: Dates | None = None) -> GoldReport:
    """Overwrite the lake's Gold tables from stored ``silver``, in full or only for ``dates``.

    No Silver rows are shuffled: the overview shuffles only partial aggregates, and performance is
    a narrow transformation.
    """

    def write(table: Table, df: DataFrame) -> WriteResult:
        return WriteResult(
            table.path,
            table.replace(df) if dates is None else table.replace_dates(df, dates),
        )

    overview, performance = run_concurrently(
        lake.spark,
        lambda: write(lake.overview, build_market_overview(silver)),
        lambda: write(lake.performance.keeping_layout(), coin_performance(silver)),
    )
    return GoldReport(overview, performance)
