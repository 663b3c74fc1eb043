"""Build object paths for extractor run files and process their upload requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions import run_files
from coinstrata.functions.times import readable_time
from coinstrata.session import checkpoint, run_concurrently
from coinstrata.sources.lake import Lake
from coinstrata.sources.merge import insert_absent, quarantine

PUBLISHED = "published"
REPEAT = "repeat"


def summarise_extractor_runs(bronze_df: DataFrame) -> DataFrame:
    """Return the parsed ``run_at`` timestamp and ``row_count`` for each ``extracted_at`` string."""
    runs_df = bronze_df.groupBy("extracted_at").agg(F.count("*").alias("row_count"))
    return runs_df.select(
        "extracted_at", readable_time("extracted_at").alias("run_at"), "row_count"
    )


def build_run_paths(bronze_df: DataFrame) -> DataFrame:
    """Build each run's file path and flag collisions caused by one-second file name precision."""
    path = run_files.object_path(run_files.run_file_name("run_at"))
    # Give each run with a null path its own window partition to avoid one large null partition.
    path_window = Window.partitionBy(
        "object_path", F.when(F.isnull("object_path"), F.col("extracted_at"))
    )
    runs_df = summarise_extractor_runs(bronze_df).withColumn("object_path", path)
    return runs_df.withColumn("path_shared", F.count("*").over(path_window) > 1)


def _with_file_name(uploads_df: DataFrame) -> DataFrame:
    return uploads_df.withColumn("file_name", run_files.base_name("local_path"))


def summarise_uploaded_files(uploads_df: DataFrame) -> DataFrame:
    """Return the first request and request count for each existing file with a valid name."""
    valid_df = _with_file_name(uploads_df).filter(
        F.isnotnull("size_bytes") & run_files.is_run_file("file_name")
    )
    first_request = F.min(F.struct("requested_at", "upload_id"))
    return valid_df.groupBy("file_name").agg(
        F.count("*").alias("upload_count"),
        F.min("requested_at").alias("first_upload_at"),
        first_request["upload_id"].alias("first_upload_id"),
    )


def publish_uploads(uploads_df: DataFrame, lake: Lake) -> DataFrame:
    """Process run file upload requests and return the status of each.

    The first valid request for a file name is published; later ones, in this call or another, are
    marked as repeats. New objects are inserted into the published objects table. Requests with a
    missing file or an invalid file name are quarantined.
    """
    published_table = lake.published_objects.open()
    published_df = published_table.read(unfinished=True)
    first_uploads_df = (
        summarise_uploaded_files(uploads_df)
        .join(published_df.select("file_name", "upload_id"), "file_name", "left")
        .select(
            "file_name",
            F.coalesce("upload_id", "first_upload_id").alias("upload_id"),
            F.isnull("upload_id").alias("is_new"),
        )
    )
    file_exists = F.isnotnull("size_bytes")
    status = (
        F.when(~file_exists, "missing_file")
        .when(~run_files.is_run_file("file_name"), "bad_name")
        .when(F.isnull("is_new"), REPEAT)
        .otherwise(PUBLISHED)
    )
    # Include upload_id in the join key to avoid skew from frequently uploaded file names.
    classified_df = checkpoint(
        _with_file_name(uploads_df)
        .join(first_uploads_df, ["upload_id", "file_name"], "left")
        .withColumn("status", status)
        .withColumn("dt", F.when(file_exists, run_files.extract_file_date("file_name")))
        .withColumn(
            "object_path", F.when(file_exists, run_files.object_path("file_name"))
        )
    )
    rejected_df = classified_df.filter(F.isnull("object_path")).select(
        *uploads_df.columns, "status"
    )
    new_objects_df = classified_df.filter("is_new").select(
        *published_table.schema.names
    )
    run_concurrently(
        lake.spark,
        lambda: insert_absent(published_table, new_objects_df, ["file_name"]),
        lambda: quarantine(lake.upload_quarantine, rejected_df, uploads_df.columns),
    )
    return classified_df.select("upload_id", "file_name", "status", "dt", "object_path")
