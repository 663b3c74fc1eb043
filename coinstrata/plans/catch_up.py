"""Incremental daily job for large lakes, where a daily full history scan is too expensive."""

from dataclasses import dataclass
from datetime import date

from coinstrata.plans.scheduled import RunReport, run_daily_job
from coinstrata.sources.lake import Lake


@dataclass(frozen=True)
class CatchUpReport:
    """The dates with new Bronze rows, and the report of the run that processed them."""

    dates: list[date | None]
    transform: RunReport


def process_new_days(lake: Lake) -> CatchUpReport:
    """Run the daily job only on dates with new Bronze rows since the last successful run.

    Every append logs its dates, however old, so finding them does not list or open any Bronze file.
    Files from external writers are detected by the modification time of their partition directory.
    Both are read before the job and marked as processed after it, so a date stays pending if the
    job fails or if rows arrive during the run.
    """
    bronze = lake.bronze.open()
    processed_days = lake.processed_days.open()
    append_records, dates = bronze.appended_dates()
    partition_mtimes = bronze.folder_times().items()
    dates |= {day for day, _ in partition_mtimes - set(processed_days.read().collect())}
    run_report = run_daily_job(lake, dates=dates)
    processed_days.replace(
        lake.spark.createDataFrame(list(partition_mtimes), processed_days.schema)
    )
    bronze.appends.mark_processed(append_records)
    return CatchUpReport(sorted(dates, key=str), run_report)
