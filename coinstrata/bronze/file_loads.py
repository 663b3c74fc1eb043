"""Idempotent loading of extractor Parquet files into Bronze, with a status logged for each file."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from coinstrata.functions import run_files
from coinstrata.functions.times import readable_date
from coinstrata.schemas import BRONZE_MARKETS, REFUSED_RUN_FILES, diff_schemas
from coinstrata.session import checkpoint
from coinstrata.sources.lake import Lake
from coinstrata.sources.merge import load_exactly_once
from coinstrata.sources.table import Table

LOADED = "loaded"
COPY = "copy"
CONFLICT = "conflict"
REFUSED = "refused"


@dataclass(frozen=True)
class RunFileReport:
    """Metrics for one load. Files already processed at the same path are not counted."""

    location: str
    loaded_files: int
    copied_files: int
    conflicting_files: int
    refused_files: int
    rows_added: int


def _read_parquet_bytes(content: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(content.as_buffer() or b"")).read(
        use_threads=False
    )


def _validate_file_content(content: pa.BinaryScalar) -> dict:
    try:
        table = _read_parquet_bytes(content)
        schema_diff = diff_schemas(from_arrow_schema(table.schema), BRONZE_MARKETS)
    except (pa.ArrowException, OSError, TypeError):
        return {"reason": "unreadable"}
    if schema_diff or table.num_columns != len(BRONZE_MARKETS):
        return {"reason": "wrong_columns"}
    return {"row_count": len(table)} if len(table) else {"reason": "no_rows"}


def _validate_files(files_df: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` for invalid files and a ``row_count`` for valid ones."""

    @F.arrow_udf("reason string, row_count long")
    def validate_udf(contents: pa.Array) -> pa.Array:
        result_type = pa.struct({"reason": pa.string(), "row_count": pa.int64()})
        return pa.array(map(_validate_file_content, contents), result_type)

    has_valid_name = F.coalesce(run_files.is_run_file("file_name"), F.lit(False))
    return files_df.withColumn(
        "found", validate_udf(F.when(has_valid_name, F.col("content")))
    ).select(
        *files_df.columns,
        F.when(has_valid_name, F.col("found.reason"))
        .otherwise("bad_name")
        .alias("reason"),
        "found.row_count",
    )


def _classify_new_files(files_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return the files not yet in ``log_df``, each with its load ``status``."""
    hashed_df = files_df.withColumns(
        {"file_name": run_files.base_name("path"), "sha256": F.sha2("content", 256)}
    )
    join_condition = [
        hashed_df[name].eqNullSafe(log_df[name]) for name in ("path", "sha256")
    ]
    arrival_order = F.struct(
        "landed_at", "file_id", "path", F.monotonically_increasing_id()
    )
    new_df = checkpoint(
        _validate_files(hashed_df.join(log_df, join_condition, "anti")).withColumn(
            "arrival", arrival_order
        )
    )

    def deduplicate_by(key: str, candidates_df: DataFrame) -> DataFrame:
        """Keep the earliest arrival per ``key``, excluding keys already logged for a valid file."""
        earliest = F.min(F.struct("arrival", "file_name")).alias("first")
        logged_keys_df = log_df.where(F.col("status") != REFUSED).select(key).distinct()
        return (
            candidates_df.groupBy(key)
            .agg(earliest)
            .join(logged_keys_df, key, "anti")
            .select("first.*")
        )

    deduplicated_df = deduplicate_by("sha256", new_df.where(F.isnull("reason")))
    loaded_df = deduplicate_by("file_name", deduplicated_df).select(
        "arrival", F.lit(LOADED).alias("status")
    )
    statuses_df = (
        deduplicated_df.select("arrival")
        .join(loaded_df, "arrival", "left")
        .fillna(CONFLICT)
    )
    status = F.coalesce("status", F.when(F.isnull("reason"), COPY).otherwise(REFUSED))
    classified_df = new_df.join(statuses_df, "arrival", "left").withColumns(
        {
            "status": status,
            "reason": F.when(status == CONFLICT, "name_taken").otherwise(
                F.col("reason")
            ),
            "content": F.when(status != COPY, F.col("content")),
            "dt": readable_date(run_files.extract_file_date("file_name")),
        }
    )
    return classified_df.select(*REFUSED_RUN_FILES.names)


def _parse_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(BRONZE_MARKETS)
    for batch in batches:
        for content, partition_date in zip(batch["content"], batch["dt"]):
            table = _read_parquet_bytes(content).select(schema.names).cast(schema)
            yield from table.append_column(
                "dt", pa.repeat(partition_date, len(table))
            ).to_batches()


def load_run_files(files_df: DataFrame, lake: Lake) -> RunFileReport:
    """Append valid run files to Bronze, partitioned by file name date, and log each file's status.

    A valid file matches the run file naming pattern and is non-empty Parquet with exactly the
    Bronze columns. Files are deduplicated in arrival order across all loads: the same content as an
    earlier file is a copy, and the same name with different content is a conflict. Conflicting and
    invalid files are quarantined with their content. The load is idempotent and can be restarted
    after a failure at any point.
    """
    log_table = lake.run_file_log
    status_counts = Counter()

    def build_appends(classified_df: DataFrame) -> list[tuple[Table, DataFrame]]:
        status_counts.update(dict(classified_df.groupBy("status").count().collect()))
        loaded_df = classified_df.where(F.col("status") == LOADED).select(
            "content", "dt"
        )
        return [
            (
                lake.bronze,
                loaded_df.mapInArrow(_parse_file_batches, lake.bronze.schema),
            ),
            (
                lake.run_file_quarantine,
                classified_df.where(F.col("status").isin(CONFLICT, REFUSED)),
            ),
            (log_table, classified_df.drop("content")),
        ]

    rows_added = load_exactly_once(
        log_table,
        REFUSED_RUN_FILES,
        lambda: _classify_new_files(files_df, log_table.read()),
        build_appends,
    )
    file_counts = (
        status_counts[status] for status in (LOADED, COPY, CONFLICT, REFUSED)
    )
    return RunFileReport(lake.bronze.path, *file_counts, rows_added[lake.bronze.path])
