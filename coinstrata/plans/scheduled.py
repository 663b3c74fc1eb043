"""The daily job: load Silver, then rebuild the quality report and Gold."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.bronze.archive import read_bronze_with_archives
from coinstrata.gold.tables import GoldReport, WriteResult, refresh_gold
from coinstrata.quality.snapshots import compute_entity_stats, refresh_quality_report
from coinstrata.session import checkpoint, run_concurrently
from coinstrata.silver.load import LoadReport, load_new_keys
from coinstrata.sources.lake import Lake
from coinstrata.sources.table import Dates

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Per-table write results for one run of the daily job."""

    silver: LoadReport
    quality: WriteResult
    gold: GoldReport


@contextmanager
def _record_attempt(lake: Lake) -> Iterator[None]:
    """Record the start and outcome of the wrapped block. A killed attempt has only a start row."""
    attempt_id = uuid4().hex

    def record_event(outcome: str, detail: str = "") -> None:
        lake.attempts.append(
            lake.spark.range(1, numPartitions=1).select(
                F.lit(attempt_id).alias("attempt_id"),
                F.current_timestamp().alias("recorded_at"),
                F.lit(outcome).alias("outcome"),
                F.lit(detail).alias("detail"),
            )
        )

    record_event("started")
    try:
        yield
    except Exception as error:
        record_event("failed", f"{type(error).__name__}: {error}")
        raise
    record_event("succeeded")


def run_daily_job(
    lake: Lake, bronze: DataFrame | None = None, dates: Dates | None = None
) -> RunReport:
    """Update Silver, the quality report and Gold from Bronze.

    Failures are recorded and re-raised. If the Silver load fails, no downstream table is modified.
    Every step is idempotent, so rerun the job to recover from any interruption.

    Args:
        bronze: Raw snapshots to use instead of the lake's Bronze table and its archives. If
            ``dates`` is set, must contain all rows for those dates and no others.
        dates: Dates to process; defaults to the full history. Dates are independent, so processing
            only those with new files produces the same tables without the cost of a full refresh.
    """
    with _record_attempt(lake):
        if bronze is None:
            bronze = read_bronze_with_archives(lake, dates).drop("dt")
        entity_stats = checkpoint(compute_entity_stats(bronze))
        silver_report = load_new_keys(bronze, lake.silver, tallies=entity_stats)
        quality_row_count, gold_report = run_concurrently(
            lake.spark,
            lambda: refresh_quality_report(
                bronze, lake.quality_report, dates, entity_stats
            ),
            lambda: refresh_gold(lake, dates),
        )
    report = RunReport(
        silver_report,
        WriteResult(lake.quality_report.path, quality_row_count),
        gold_report,
    )
    logger.info("daily job finished: %s", report)
    return report
