"""Read input tables from ``<data_dir>/<name>.parquet`` using their declared schemas.

A lake root can also be used as ``data_dir`` for the inputs that the lake stores.
"""

from pyspark.sql import DataFrame, SparkSession

from coinstrata import schemas
from coinstrata.sources import files
from coinstrata.sources.lake import Lake
from coinstrata.sources.table import Table

INPUT_SCHEMAS = {
    "api_responses": schemas.API_RESPONSES,
    "bronze_exchanges": schemas.BRONZE_EXCHANGES,
    "bronze_markets": schemas.BRONZE_MARKETS,
    "bronze_uploads": schemas.BRONZE_UPLOADS,
    "landing_files": schemas.LANDING_FILES,
    "market_history": schemas.SILVER_MARKETS,
    "push_quotes": schemas.PUSH_QUOTES,
    "transform_runs": schemas.TRANSFORM_RUNS,
}

# Limit micro-batch size on a large backlog so that retries after a failure are cheap.
FILES_PER_BATCH = 10_000


def _find_lake_table(spark: SparkSession, data_dir: str, name: str) -> Table | None:
    """Return the lake table for an input, if ``data_dir`` is a lake root that contains it."""
    lake = Lake(spark, str(data_dir))
    table = {
        "bronze_markets": lake.bronze,
        "market_history": lake.silver,
        "push_quotes": lake.push_quotes,
    }.get(name)
    return table if table and files.exists(spark, table.path) else None


def resolve_input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    table = _find_lake_table(spark, data_dir, name)
    return table.path if table else Lake(spark, str(data_dir)).path(f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` with the schema of input table ``name``."""
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream existing and new files at ``path`` with the schema of input table ``name``."""
    schema = INPUT_SCHEMAS[name]
    parent, separator, basename = path.rstrip("/").rpartition("/")
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    glob_pattern = f"{parent}{separator}{{{basename}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips files more than a week older than the latest file.
    return reader.option("maxFileAge", "36500d").parquet(
        glob_pattern, recursiveFileLookup=True
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full input table from ``data_dir``."""
    if table := _find_lake_table(spark, data_dir, name):
        return table.read().select(*INPUT_SCHEMAS[name].names)
    return read_table(spark, resolve_input_path(spark, data_dir, name), name)


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` as a stream."""
    return stream_table(spark, resolve_input_path(spark, data_dir, name), name)


def create_lake_with_history(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and seed Silver from the input history, leaving the input unchanged."""
    lake = Lake.scratch(spark)
    lake.silver.append(read_input(spark, data_dir, "market_history"))
    return lake
