"""Bronze jobs that run on a directory of input tables. Each writes to a new scratch lake."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.bronze import file_loads, ingest, listing, runs, storage
from coinstrata.functions.times import days_between
from coinstrata.market import LISTING_SIZE
from coinstrata.sources.inputs import read_input
from coinstrata.sources.lake import Lake


def ingest_market_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed listing responses into Bronze and return the stored rows.

    Returns one row per coin record in each accepted response. Bronze enforces a fixed schema so
    that downstream layers need not handle the source's loosely typed JSON.
    """
    lake = Lake.scratch(spark)
    ingest.ingest_responses(read_input(spark, data_dir, "api_responses"), lake)
    return lake.bronze.read()


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed response and report the reason for any rejection.

    Returns one row per response and quarantines rejected bodies. Use it to diagnose a date with
    low row counts.
    """
    responses_df = read_input(spark, data_dir, "api_responses")
    return ingest.validate_responses(responses_df, Lake.scratch(spark))


def publish_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a status, partition and object path to each run file upload request.

    Returns one row per request. Only the first valid request for a file name is published, so an
    extractor can safely retry an upload.
    """
    return runs.publish_uploads(
        read_input(spark, data_dir, "bronze_uploads"), Lake.scratch(spark)
    )


def load_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed Parquet run files into Bronze exactly once and return the stored rows.

    Duplicates are skipped. Invalid files and files that reuse a name with different content are
    quarantined.
    """
    lake = Lake.scratch(spark)
    file_loads.load_run_files(read_input(spark, data_dir, "landing_files"), lake)
    return lake.bronze.read()


def bronze_run_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the extractor runs with their file paths and flag path collisions.

    File names have one-second precision, so two runs in the same second would overwrite each other.
    """
    return runs.build_run_paths(read_input(spark, data_dir, "bronze_markets"))


def top_coins_per_run(
    spark: SparkSession, data_dir: str, listing_size: int = LISTING_SIZE
) -> DataFrame:
    """Return the top coins by market cap for each run.

    Ranks are computed from market cap because the source's ranks can have gaps or be inconsistent.
    """
    return listing.get_top_coins(
        read_input(spark, data_dir, "bronze_markets"), listing_size
    )


def bronze_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw snapshots partitioned by date and read them through an external table.

    Returns every row unchanged, plus the ``dt`` partition column. This is how SQL users query
    Bronze.
    """
    table_name = f"bronze_markets_{uuid4().hex}"
    bronze_table = storage.register_external_table(
        Lake.scratch(spark).bronze, table_name
    )
    storage.store_snapshots(read_input(spark, data_dir, "bronze_markets"), bronze_table)
    return spark.table(table_name)


def bronze_date_range_scan(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 3, 7),
    last: date = date(2025, 3, 14),
) -> DataFrame:
    """Write the raw snapshots partitioned by date and read a date range with partition pruning.

    The read cost depends on the size of the range, not the length of the history.
    """
    bronze_table = Lake.scratch(spark).bronze
    storage.store_snapshots(read_input(spark, data_dir, "bronze_markets"), bronze_table)
    return bronze_table.read(days_between(first, last))


def bronze_compact_files(
    spark: SparkSession,
    data_dir: str,
    appends: int = 3,
    target_file_bytes: int = storage.TARGET_FILE_BYTES,
) -> DataFrame:
    """Append all raw snapshots in batches of complete runs, then compact and verify them.

    Returns one row per partition. Frequent runs create many small files, which slow later scans.
    """
    snapshots_df = read_input(spark, data_dir, "bronze_markets")
    bronze_table = Lake.scratch(spark).bronze
    bucket = F.width_bucket(
        F.hash("extracted_at"), F.lit(-(2**31)), F.lit(2**31), appends
    )
    for bucket_id in range(1, appends + 1):
        storage.store_snapshots(snapshots_df.filter(bucket == bucket_id), bronze_table)
    return storage.compact(bronze_table, Lake.scratch(spark).bronze, target_file_bytes)
