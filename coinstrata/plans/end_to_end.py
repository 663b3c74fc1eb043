"""End-to-end pipeline from landed responses to Gold."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from coinstrata.bronze.ingest import IngestReport, ingest_responses
from coinstrata.plans.catch_up import process_new_days
from coinstrata.plans.scheduled import RunReport
from coinstrata.sources.lake import Lake


@dataclass(frozen=True)
class PipelineReport:
    """Written row counts and output paths for each layer."""

    bronze: IngestReport
    transform: RunReport


def run_from_responses(responses: DataFrame, lake: Lake) -> PipelineReport:
    """Ingest responses, then run the daily job on the stored Bronze data for the changed dates."""
    ingest_report = ingest_responses(responses, lake)
    return PipelineReport(ingest_report, process_new_days(lake).transform)
