"""Daily job for exchange data, using the same layers as the coin job but separate tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from coinstrata.gold.exchanges import exchange_overview
from coinstrata.gold.tables import WriteResult
from coinstrata.quality.snapshots import build_exchange_quality_report
from coinstrata.session import run_concurrently
from coinstrata.silver.load import LoadReport, load_new_keys
from coinstrata.silver.rules import EXCHANGES
from coinstrata.sources.lake import Lake


@dataclass(frozen=True)
class ExchangeReport:
    """Write results of one run for each exchange table."""

    silver: LoadReport
    quality: WriteResult
    overview: WriteResult


def run_exchange_job(lake: Lake, exchanges: DataFrame) -> ExchangeReport:
    """Load all raw exchange snapshots, then rebuild the quality report and overview.

    Run this after the coin job, because the overview converts volumes using Silver coin prices.
    """
    load_report = load_new_keys(exchanges, lake.exchange_silver, EXCHANGES)
    quality = lake.exchange_quality_report
    overview = lake.exchange_overview
    quality_rows, overview_rows = run_concurrently(
        lake.spark,
        lambda: quality.replace(build_exchange_quality_report(exchanges)),
        lambda: overview.replace(exchange_overview(exchanges, lake.silver.read())),
    )
    return ExchangeReport(
        load_report,
        WriteResult(quality.path, quality_rows),
        WriteResult(overview.path, overview_rows),
    )
