"""Recovery drills: inject failures at critical points in a job, then restart it.

Whether an interrupted write stays invisible depends on the file system and its output committer, so
run the drill once in each deployment environment. The job has no drill-specific logic; it simply
receives a lake whose tables fail on write.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.gold.releases import publish_release
from coinstrata.plans.scheduled import RunReport, run_daily_job
from coinstrata.sources.lake import Lake
from coinstrata.sources.table import Table

_INJECTED_FAILURE_MESSAGE = "stopped on purpose by the recovery drill"


class _FailDuringWriteTable(Table):
    """Fails each write task on its second row, when it already has a file open."""

    def save(self, df: DataFrame, mode: str) -> None:
        first_row_id = F.shiftleft(F.spark_partition_id().cast("long"), 33)
        assertion = F.assert_true(
            F.monotonically_increasing_id() == first_row_id, _INJECTED_FAILURE_MESSAGE
        )
        super().save(df.filter(assertion.isNull()), mode)
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)


class _FailBeforeWriteTable(Table):
    def save(self, df: DataFrame, mode: str) -> None:
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)


class _FailAfterPartialWriteTable(Table):
    """Writes every second row, then fails."""

    def save(self, df: DataFrame, mode: str) -> None:
        super().save(df.filter(F.monotonically_increasing_id() % 2 == 1), mode)
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)


class _FailInPerformanceLake(Lake):
    @property
    def performance(self) -> Table:
        return _FailAfterPartialWriteTable(**vars(super().performance))


class _FailInSilverLake(Lake):
    @property
    def silver(self) -> Table:
        return _FailDuringWriteTable(**vars(super().silver))


class _FailBeforeGoldLake(Lake):
    @property
    def overview(self) -> Table:
        return _FailBeforeWriteTable(**vars(super().overview))

    @property
    def performance(self) -> Table:
        return _FailBeforeWriteTable(**vars(super().performance))


def _run_until_injected_failure(job: Callable[..., object], *args: object) -> None:
    try:
        job(*args)
    except Exception as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
    else:
        raise RuntimeError("the drill could not stop the job")


def run_recovery_drill(lake: Lake, bronze: DataFrame) -> RunReport:
    """Fail the job during the Silver write, then before Gold, then run it to completion."""
    rows_before = lake.silver.read().count()
    _run_until_injected_failure(run_daily_job, _FailInSilverLake(**vars(lake)), bronze)
    if lake.silver.read().count() != rows_before:
        raise RuntimeError(
            f"readers of {lake.silver.path} see rows of an unfinished write"
        )
    _run_until_injected_failure(
        run_daily_job, _FailBeforeGoldLake(**vars(lake)), bronze
    )
    return run_daily_job(lake, bronze)


def interrupt_release(lake: Lake) -> None:
    """Fail a Gold release after its overview and half of its performance rows are written."""
    _run_until_injected_failure(publish_release, _FailInPerformanceLake(**vars(lake)))
