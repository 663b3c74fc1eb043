"""Shared Spark helpers for the corpus operators: table reads, row keys and materialisation."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.llm.text_arrays import iter_slices
from coinstrata.session import new_work_dir, set_defaults, get_shared_dir
from coinstrata.sources.files import staging_folder

Materialiser = Callable[[DataFrame], DataFrame]

# Spark's defaults suit short rows. A batch of documents would otherwise take tens of megabytes.
_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MATERIALISE_OPTIONS = {"compression": "zstd", "parquet.block.size": 32 << 20}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, in small batches unless the session sets a batch size."""
    set_defaults(spark, _BATCH_SETTINGS)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> Column:
    """Build a key from id and text hash to distinguish documents with null or duplicate ids."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def stored(rows: DataFrame, parent: str | None = None) -> DataFrame:
    """Materialise ``rows`` in shared storage, where they survive executor loss, and read them back.

    Unlike a checkpoint, the table is columnar and can be counted without a scan. Upstream shuffle
    files are deleted immediately, so a multi-step job only needs disk space for its largest step.
    """
    spark = rows.sparkSession
    path = f"{parent}/{uuid4().hex}" if parent else new_work_dir(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.options(**_MATERIALISE_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a variant of ``stored`` whose tables are deleted when the context exits."""
    with staging_folder(spark, get_shared_dir(spark)) as staging_dir:
        yield partial(stored, parent=staging_dir)


def apply_text_udf(
    make_fn: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Column:
    """Apply an Arrow UDF to the ``text`` column, treating nulls as empty strings.

    ``make_fn`` runs once per task and returns the function that maps a slice of texts to results.
    """

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_fn()
        for texts in batches:
            yield from map(batch_fn, iter_slices(texts))

    return apply(text_or_empty())
