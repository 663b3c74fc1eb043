"""CLI command handlers. Each handler's docstring is used as its help text.

A handler takes the SparkSession and the parsed arguments, and returns a report for standard output.
"""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from coinstrata.bronze import file_loads, runs, storage
from coinstrata.bronze.archive import (
    read_bronze_with_archives,
    archive_old_partitions,
    list_bronze_tables,
)
from coinstrata.bronze.ingest import IngestReport, ingest_responses
from coinstrata.catalog import QUERIES, QUERY_OPTIONS, STREAMS
from coinstrata.functions.times import days_between
from coinstrata.gold.releases import publish_release
from coinstrata.gold.tables import WriteResult, refresh_gold
from coinstrata.plans.acceptance import run_acceptance
from coinstrata.plans.catch_up import process_new_days
from coinstrata.plans.drill import run_recovery_drill
from coinstrata.plans.end_to_end import run_from_responses
from coinstrata.plans.exchanges import run_exchange_job
from coinstrata.plans.scheduled import run_daily_job
from coinstrata.silver import clustering, corrections, load
from coinstrata.silver.rules import is_on_dates
from coinstrata.sources.inputs import read_table, stream_table
from coinstrata.sources.lake import Lake
from coinstrata.sources.landing import read_landed_files, read_landed_responses
from coinstrata.sources.table import Dates, collect_distinct_dates


class Unsuccessful(Exception):
    """Raised when a command runs to completion but its ``report`` indicates failure."""

    def __init__(self, reason: str, report: object) -> None:
        super().__init__(reason)
        self.report = report


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.database)


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.json_folder:
        return read_landed_responses(spark, args.json_folder)
    return read_table(spark, args.responses, "api_responses")


def _read_bronze(
    spark: SparkSession, args: Namespace, dates: Dates | None = None
) -> DataFrame:
    """Read raw snapshots from ``--bronze`` or else the lake, optionally filtered to ``dates``."""
    if args.bronze:
        bronze_df = read_table(spark, args.bronze, "bronze_markets")
        return bronze_df if dates is None else bronze_df.filter(is_on_dates(dates))
    lake = _open_lake(spark, args)
    if not any(table.dates() for table in list_bronze_tables(lake)):
        raise ValueError(f"{lake.bronze.path} holds no snapshots")
    return read_bronze_with_archives(lake, dates).drop("dt")


def _count_by(df: DataFrame, column: str) -> dict[str, int]:
    return dict(sorted(df.groupBy(column).count().collect()))


def _check_rejections(
    args: Namespace, report: object, accepted_count: int, rejected_count: int
) -> object:
    if rejected_count and (args.strict or not accepted_count):
        raise Unsuccessful(f"{rejected_count} of the inputs were refused", report)
    return report


def _check_response_rejections(
    args: Namespace, report: object, ingest_report: IngestReport
) -> object:
    return _check_rejections(
        args, report, ingest_report.accepted_responses, ingest_report.refused_responses
    )


def ingest(spark: SparkSession, args: Namespace) -> object:
    """Append landed listing responses to Bronze."""
    report = ingest_responses(_read_responses(spark, args), _open_lake(spark, args))
    return _check_response_rejections(args, report, report)


def publish(spark: SparkSession, args: Namespace) -> object:
    """Process run file upload requests and record each published object once."""
    lake = _open_lake(spark, args)
    statuses_df = runs.publish_uploads(
        read_table(spark, args.uploads, "bronze_uploads"), lake
    )
    status_counts = _count_by(statuses_df, "status")
    accepted_count = status_counts.get(runs.PUBLISHED, 0) + status_counts.get(
        runs.REPEAT, 0
    )
    report = {"location": lake.published_objects.path, **status_counts}
    return _check_rejections(
        args, report, accepted_count, sum(status_counts.values()) - accepted_count
    )


def load_files(spark: SparkSession, args: Namespace) -> object:
    """Append the extractor's Parquet run files to Bronze exactly once."""
    report = file_loads.load_run_files(
        read_landed_files(spark, args.folder), _open_lake(spark, args)
    )
    accepted_count = report.loaded_files + report.copied_files
    return _check_rejections(
        args, report, accepted_count, report.refused_files + report.conflicting_files
    )


def daily(spark: SparkSession, args: Namespace) -> object:
    """Load Silver, then rebuild the quality report and both Gold tables."""
    return run_daily_job(
        _open_lake(spark, args), _read_bronze(spark, args, args.date), args.date
    )


def catch_up(spark: SparkSession, args: Namespace) -> object:
    """Run the daily job incrementally on dates with new Bronze rows, regardless of their age."""
    return process_new_days(_open_lake(spark, args))


def run(spark: SparkSession, args: Namespace) -> object:
    """Run the pipeline end to end, from landed listing responses to Gold."""
    report = run_from_responses(_read_responses(spark, args), _open_lake(spark, args))
    return _check_response_rejections(args, report, report.bronze)


def gold(spark: SparkSession, args: Namespace) -> object:
    """Rebuild both Gold tables from Silver, for the given dates or for all dates."""
    return refresh_gold(_open_lake(spark, args), args.date)


def release(spark: SparkSession, args: Namespace) -> object:
    """Atomically publish both Gold tables as a new release."""
    return publish_release(_open_lake(spark, args))


def exchanges(spark: SparkSession, args: Namespace) -> object:
    """Load the exchange snapshots, then rebuild their quality report and overview."""
    snapshots_df = read_table(spark, args.snapshots, "bronze_exchanges")
    return run_exchange_job(_open_lake(spark, args), snapshots_df)


def import_history(spark: SparkSession, args: Namespace) -> object:
    """Import typed historical data into Silver, skipping keys that already exist."""
    history_df = read_table(spark, args.history, "market_history")
    silver_table = _open_lake(spark, args).silver
    return WriteResult(silver_table.path, load.import_history(history_df, silver_table))


def backfill(spark: SparkSession, args: Namespace) -> object:
    """Overwrite a date range in Silver from Bronze, and refresh Gold for those dates."""
    lake = _open_lake(spark, args)
    dates = days_between(args.first, args.last)
    bronze_df = _read_bronze(spark, args, dates)
    row_count = corrections.backfill_dates(
        bronze_df, lake.silver, args.first, args.last
    )
    return {
        "silver": WriteResult(lake.silver.path, row_count),
        "gold": refresh_gold(lake, dates),
    }


def correct(spark: SparkSession, args: Namespace) -> object:
    """Upsert Bronze into Silver, with later runs replacing existing rows, and refresh Gold."""
    lake = _open_lake(spark, args)
    changes_df = corrections.merge_corrections(
        _read_bronze(spark, args, args.date), lake.silver
    )
    silver_report = {"location": lake.silver.path, **_count_by(changes_df, "action")}
    dates = args.date or collect_distinct_dates(changes_df, "snapshot_date")
    return {"silver": silver_report, "gold": refresh_gold(lake, dates)}


def reprocess(spark: SparkSession, args: Namespace) -> object:
    """Rebuild Silver in another lake from all of Bronze, including archived partitions."""
    return load.reprocess_history(
        _read_bronze(spark, args), Lake(spark, args.into).silver
    )


def archive(spark: SparkSession, args: Namespace) -> object:
    """Move Bronze partitions before a cutoff to another lake, once Silver has all their keys."""
    target_lake = Lake(spark, args.into)
    archive_report = archive_old_partitions(
        _open_lake(spark, args), target_lake, args.before
    )
    return {"location": target_lake.bronze.path, **archive_report}


def cluster(spark: SparkSession, args: Namespace) -> object:
    """Copy Silver into another lake, clustering each partition's files by coin ID range."""
    target = Lake(spark, args.into).silver
    partition_stats_df = clustering.cluster_by_coin(
        _open_lake(spark, args).silver, target, args.rows_per_file
    )
    row_count, file_count = partition_stats_df.groupBy().sum("rows", "files").first()
    return {"location": target.path, "rows": row_count, "files": file_count}


def compact(spark: SparkSession, args: Namespace) -> object:
    """Write a compacted copy of Bronze to another lake, and verify the copy."""
    target = Lake(spark, args.into).bronze
    partition_stats_df = storage.compact(
        _open_lake(spark, args).bronze, target, args.file_megabytes * 2**20
    )
    metrics = ("row_count", "files_before", "files_after")
    return {
        "location": target.path,
        **dict(zip(metrics, partition_stats_df.groupBy().sum(*metrics).first())),
    }


def declare(spark: SparkSession, args: Namespace) -> object:
    """Register the daily job's tables in a database, or add their missing partitions."""
    if not args.database:
        raise ValueError("name the database with --database")
    lake = _open_lake(spark, args)
    tables = (
        lake.bronze,
        lake.silver,
        lake.quality_report,
        lake.overview,
        lake.performance,
    )
    return {table.open().catalog_name: table.path for table in tables}


def check(spark: SparkSession, args: Namespace) -> object:
    """Run the daily job twice, then count the violations of each acceptance criterion."""
    lake = _open_lake(spark, args)
    stored_schema = (
        spark.read.parquet(args.bronze or lake.bronze.path).drop("dt").schema
    )
    checks_df = run_acceptance(lake, _read_bronze(spark, args), stored_schema)
    violations = dict(checks_df.select("check_name", "violations").collect())
    if failed_checks := [name for name, count in violations.items() if count]:
        raise Unsuccessful(f"criteria not met: {', '.join(failed_checks)}", violations)
    return violations


def drill(spark: SparkSession, args: Namespace) -> object:
    """Inject two failures into the daily job to test its recovery."""
    return run_recovery_drill(_open_lake(spark, args), _read_bronze(spark, args))


def stream(spark: SparkSession, args: Namespace) -> object:
    """Run a streaming job until all available files are processed, or indefinitely at an interval."""
    table_name, start_stream = STREAMS[args.job]
    source_df = stream_table(spark, args.source, table_name, args.files_per_batch)
    start_stream(source_df, _open_lake(spark, args), args.interval).awaitTermination()
    return {"location": args.lake, "job": args.job}


def query(spark: SparkSession, args: Namespace) -> object:
    """Run a built-in query on a directory of input tables, and write its result as Parquet."""
    options = {
        name: vars(args)[name] for name in QUERY_OPTIONS if vars(args)[name] is not None
    }
    if unsupported_options := [
        name for name in options if args.name not in QUERY_OPTIONS[name]
    ]:
        raise ValueError(f"{args.name} has no option {', '.join(unsupported_options)}")
    QUERIES[args.name](spark, args.data, **options).write.mode("errorifexists").parquet(
        args.output
    )
    return WriteResult(args.output, spark.read.parquet(args.output).count())
