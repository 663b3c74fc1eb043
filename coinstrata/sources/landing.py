"""Readers for files that an extractor writes to a landing directory."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions.run_files import base_name, extract_file_timestamp
from coinstrata.sources import files

# Flags a ``fetched_at`` inferred from the file modification time, which copying does not preserve.
TIME_IS_GUESSED_COLUMN = "time_is_guessed"


def _normalise_uri(uri_column: str) -> Column:
    return F.regexp_replace(uri_column, r"\A(\w+):/+", "$1:/").alias("uri")


def _find_empty_files(scan_df: DataFrame) -> DataFrame:
    """Return the zero-byte files that Spark lists for ``scan_df`` but skips when reading."""
    spark = scan_df.sparkSession
    listed_df = spark.createDataFrame(
        [(uri,) for uri in scan_df.inputFiles()], "listed string"
    )
    skipped_df = listed_df.select("listed", _normalise_uri("listed")).join(
        scan_df.select(_normalise_uri("_metadata.file_path")), "uri", "left_anti"
    )
    paths = [unquote(row.listed) for row in skipped_df.collect()]
    empty_files = [(path, files.get_modification_time(spark, path)) for path in paths]
    return spark.createDataFrame(empty_files, "path string, millis long").select(
        "path", F.timestamp_millis("millis"), F.lit(b"")
    )


def read_landed_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Return one row per file, including empty files, with the ``landing_files`` schema."""
    scan_df = spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    non_empty_df = scan_df.select(
        "path", F.col("modificationTime").alias("landed_at"), "content"
    )
    return non_empty_df.union(_find_empty_files(scan_df)).select(
        F.xxhash64("path").alias("file_id"), "*"
    )


def read_landed_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.json`` files as responses, with the columns of the ``api_responses`` table.

    ``fetched_at`` is parsed from file names like ``coins_markets_YYYYMMDDThhmmssZ.json`` and falls
    back to the modification time. The response ID hashes the file name and content, so copies in
    any directory are deduplicated, while a file read when partially written can be reprocessed.
    """
    landed_df = read_landed_files(spark, path, "*.json")
    file_name = base_name("path")
    body = F.col("content").cast("string")
    parsed_timestamp = F.min(extract_file_timestamp(file_name, "json"))
    return landed_df.groupBy(F.xxhash64(file_name, "content").alias("response_id")).agg(
        F.coalesce(parsed_timestamp, F.min("landed_at")).alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.first(body).alias("body"),
        parsed_timestamp.isNull().alias(TIME_IS_GUESSED_COLUMN),
    )
