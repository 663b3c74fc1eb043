"""Parquet tables with an explicit schema, optionally partitioned by a date column.

Tables are plain Hive-style directories that any engine can read. Spark commits a write's files only
after all its tasks succeed, so lost executors and failed jobs leave no rows behind. The application
can still crash during that commit, so appended files are tagged with a write ID and ``read``
excludes them until the append is logged as committed. Each table supports one writer at a time.
"""

import dataclasses
import secrets
from collections.abc import Collection, Iterable
from datetime import date
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinstrata.schemas import TEXT, diff_schemas
from coinstrata.sources import files
from coinstrata.sources.journal import AppendLog, WriteAheadLog

Dates = Collection[date | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Dates are hashed into at least this many buckets, which Spark coalesces into evenly sized tasks.
_MIN_DATE_BUCKETS = 256


def collect_distinct_dates(df: DataFrame, column: Column | str) -> set[date | None]:
    """Collect a date column's distinct values. Low cardinality makes this safe for the driver."""
    return {row[0] for row in df.select(column).distinct().collect()}


def _parse_partition_dates(partitions: Iterable[str]) -> set[date | None]:
    return {
        None if value == _NULL_PARTITION else date.fromisoformat(value)
        for value in partitions
    }


def _is_written_by(write_ids: Iterable[str]) -> Column:
    return F.col("_metadata.file_name").rlike(f"^part-({'|'.join(write_ids)})-")


@dataclasses.dataclass(frozen=True)
class Table:
    """A Parquet table's location, schema and physical layout.

    Attributes:
        partition_by: The date partition column, if any.
        subpartition_by: A second-level partition column within each date.
        cluster_by: The sort order within files, which lets Parquet statistics skip most pages.
        unique_per_date: Whether ``cluster_by`` is unique within a date. If so, the files of one
            write hold non-overlapping key ranges, so lookups can skip entire files.
        not_null: Columns in which a null fails the entire write.
        repeats_text: Whether strings repeat enough within a file to justify dictionary encoding.
        row_per_date: Whether each date has a single row, so file open overhead dominates the cost.
        regroups: Whether rows are shuffled by date before writing; see ``keeping_layout``.
        announces_dates: Whether ``appends`` records the dates written by each append.
        rows_per_file: The maximum number of rows per file; 0 for no limit.
        write_id: The ID included in the names of new files.
        catalog_name: The name under which the table is registered and kept in sync in the catalog.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    subpartition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    unique_per_date: bool = False
    not_null: tuple[str, ...] = ()
    repeats_text: bool = True
    row_per_date: bool = False
    regroups: bool = True
    announces_dates: bool = False
    rows_per_file: int = 0
    write_id: str | None = None
    catalog_name: str | None = None

    @property
    def appends(self) -> AppendLog:
        """The table's append log."""
        return AppendLog(self.spark, f"{self.path}.appends")

    def open(self) -> Self:
        """Prepare for writing: create the table if missing and recover any interrupted rewrite."""
        files.make_dir(self.spark, self.path)
        self._rewrites.recover(self._apply_rewrite)
        self._declare(self.dates() if self.catalog_name else ())
        return self

    def keeping_layout(self) -> Self:
        """Return this table configured to write without a shuffle.

        Use for rows read from date-partitioned files, which yield at most one file per input split.
        """
        return dataclasses.replace(self, regroups=False)

    def dates(self) -> set[date | None]:
        """Return the partition dates without listing the files inside any partition."""
        prefix = f"{self.partition_by}="
        names = files.list_dir(self.spark, self.path)
        return _parse_partition_dates(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def folder_times(self) -> dict[date | None, int]:
        """Return each partition directory's modification time, on file systems that record it."""
        mtimes = files.modification_times(self.spark, self.path)
        return {day: mtimes.get(self._partition_name(day), 0) for day in self.dates()}

    def scan(self) -> DataFrame:
        """Return the full table as a file scan that exposes Spark's ``_metadata`` column."""
        return self._finished_rows([self.path])

    def read(self, dates: Dates | None = None, unfinished: bool = False) -> DataFrame:
        """Read the table. If ``dates`` is given, only those partitions are listed and opened.

        ``unfinished`` includes uncommitted rows; only a writer recovering an append should set it.
        """
        if not (paths := self._paths(dates)):
            return self._no_rows()
        df = self._all_rows(paths) if unfinished else self._finished_rows(paths)
        return df.select(*self.schema.names)

    def append(
        self, df: DataFrame, write_id: str | None = None, extra_dates: Dates = ()
    ) -> int:
        """Atomically append ``df`` as new files and return the row count.

        Reusing the ``write_id`` of an interrupted append commits its rows at the same time.
        ``extra_dates`` lists any other partitions that append wrote to.
        """
        write_id = write_id or uuid4().hex
        self.appends.begin(write_id)
        row_count, dates = dataclasses.replace(self, write_id=write_id)._write(
            df, "append"
        )
        dates_to_log = {*dates, *extra_dates} if self.announces_dates else ()
        self.appends.finish(
            write_id, [str(day or _NULL_PARTITION) for day in dates_to_log]
        )
        return row_count

    def resume_append(self, df: DataFrame, write_id: str) -> int:
        """Resume appending ``df`` under ``write_id``, skipping rows that were already written."""
        dates = (
            collect_distinct_dates(df, self.partition_by) if self.partition_by else None
        )
        if paths := self.open()._paths(dates):
            written_df = self._all_rows(paths).filter(_is_written_by([write_id]))
            df = df.exceptAll(written_df.select(*df.columns))
        return self.append(df, write_id, dates or ())

    def appended_dates(self) -> tuple[list[str], set[date | None]]:
        """Return the unprocessed append log entries and their partition dates."""
        entries = self.appends.new()
        return list(entries), _parse_partition_dates(
            name for names in entries.values() for name in names
        )

    def move_dates(self, dates: Dates, target: "Table") -> None:
        """Move the committed files for ``dates`` to another table on the same file system.

        A partition moves in one rename, unless it exists in the target or has uncommitted files,
        which must stay in place.
        """
        uncommitted_prefixes = tuple(
            f"part-{write_id}" for write_id in self.appends.unfinished()
        )
        for day in dates:
            source = self._partition_path(day)
            destination = target._partition_path(day)
            file_names = files.list_dir(self.spark, source)
            has_uncommitted = any(
                name.startswith(uncommitted_prefixes) for name in file_names
            )
            if has_uncommitted or files.exists(self.spark, destination):
                for name in file_names:
                    if not name.startswith(("_", ".", *uncommitted_prefixes)):
                        files.move(
                            self.spark, f"{source}/{name}", f"{destination}/{name}"
                        )
            else:
                files.move(self.spark, source, destination)
        self.open()
        target.open()

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df``. Existing rows stay readable while it is computed."""
        self._rewrites.recover(self._apply_rewrite)
        if self.partition_by:
            return self.replace_dates(df, self.dates())
        if files.list_dir(self.spark, self.path):
            return self._rewrite(df, ())
        return self._write(df, "overwrite")[0]

    def replace_dates(self, df: DataFrame, dates: Dates = ()) -> int:
        """Overwrite the partitions present in ``df`` and truncate any others in ``dates``."""
        row_count, written_dates = self._write(df, "overwrite")
        if dates_to_truncate := set(dates) - written_dates:
            empty_df = self._no_rows().drop(self.partition_by)
            for day in dates_to_truncate & self.dates():
                empty_df.write.mode("overwrite").parquet(self._partition_path(day))
        return row_count

    def rewrite_dates(self, df: DataFrame, dates: Dates) -> int:
        """Overwrite the partitions for ``dates`` with rows derived from those same partitions.

        Spark swaps partitions one at a time, so a crash mid-swap would lose rows that exist
        nowhere else. A full copy is therefore staged first, from which ``open`` can recover.
        """
        existing_dates = self.dates() & set(dates)
        return (
            self._rewrite(df, existing_dates)
            if existing_dates
            else self.replace_dates(df)
        )

    def _rewrite(self, df: DataFrame, dates: Dates) -> int:
        def stage_rows(staging_dir: str) -> None:
            staging_table = self._saved_copy(staging_dir)
            staging_table._write(df, "append")
            for day in dates:
                files.make_dir(self.spark, staging_table._partition_path(day))

        return self._rewrites.run(stage_rows, self._apply_rewrite)

    @property
    def _rewrites(self) -> WriteAheadLog:
        return WriteAheadLog(self.spark, f"{self.path}.rewrites")

    def _saved_copy(self, staging_dir: str) -> "Table":
        return Table(self.spark, f"{staging_dir}/rows", self.schema, self.partition_by)

    def _apply_rewrite(self, staging_dir: str) -> int:
        staging_table = self._saved_copy(staging_dir)
        target = self if self.unique_per_date else self.keeping_layout()
        return target.replace_dates(staging_table.read(), staging_table.dates())

    def _partition_name(self, day: date | None) -> str:
        return f"{self.partition_by}={day or _NULL_PARTITION}"

    def _partition_path(self, day: date | None) -> str:
        return f"{self.path}/{self._partition_name(day)}"

    @property
    def _partition_columns(self) -> list[str]:
        return [name for name in (self.partition_by, self.subpartition_by) if name]

    def _paths(self, dates: Dates | None) -> list[str]:
        if dates is None:
            return [self.path] if files.exists(self.spark, self.path) else []
        return sorted(self._partition_path(day) for day in self.dates() & set(dates))

    def _all_rows(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _finished_rows(self, paths: list[str]) -> DataFrame:
        """Read committed rows only.

        An append may start or commit while files are being listed, so the log is read twice.
        """
        uncommitted_ids = self.appends.unfinished()
        df = self._all_rows(paths)
        uncommitted_ids += self.appends.unfinished()
        return df.filter(~_is_written_by(uncommitted_ids)) if uncommitted_ids else df

    def _no_rows(self) -> DataFrame:
        null_row_df = self.spark.range(1).select(
            F.lit(None).cast(self.schema).alias("row")
        )
        return null_row_df.select("row.*").limit(0)

    def _checked(self, df: DataFrame) -> DataFrame:
        """Validate the schema, add not-null checks and select the columns in table order."""
        if differences := diff_schemas(df.schema, self.schema):
            raise ValueError(f"rows do not fit {self.path}: {'; '.join(differences)}")

        def enforce_not_null(name: str) -> Column:
            null_error = F.raise_error(f"{name} must not be null in {self.path}")
            return F.coalesce(name, null_error).alias(name)

        return df.select(
            *[
                enforce_not_null(name) if name in self.not_null else name
                for name in self.schema.names
            ]
        )

    def _divided(self, df: DataFrame) -> DataFrame:
        """Repartition so a small date partition gets one task and file, and a large one many."""
        if not self.regroups:
            return df
        if not self.partition_by:
            return df.hint("rebalance")
        if self.row_per_date:
            return df.repartition(self.spark.sparkContext.defaultParallelism)
        if self.unique_per_date:
            return df.repartitionByRange(self.partition_by, *self.cluster_by)
        num_buckets = max(
            _MIN_DATE_BUCKETS, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return df.hint("rebalance", num_buckets, *self._partition_columns)

    def _sorted(self, df: DataFrame) -> DataFrame:
        """Sort each task's rows by the partition and clustering columns."""
        sort_columns = [*self._partition_columns, *self.cluster_by]
        return df.sortWithinPartitions(*sort_columns) if sort_columns else df

    def _write(self, df: DataFrame, mode: str) -> tuple[int, set[date | None]]:
        """Write ``df`` and return the row count and the partition dates written."""
        date_col = F.col(self.partition_by) if self.partition_by else F.lit(None)
        metrics = Observation()
        observed_df = self._divided(self._checked(df)).observe(
            metrics,
            F.count("*").alias("rows"),
            # Observe dates as strings, since calendar conversion would shift some very old ones.
            F.collect_set(
                F.coalesce(date_col.cast(TEXT), F.lit(_NULL_PARTITION))
            ).alias("partitions"),
        )
        self.save(self._sorted(observed_df), mode)
        dates = _parse_partition_dates(metrics.get["partitions"])
        self._declare(dates)
        return metrics.get["rows"], dates

    def save(self, df: DataFrame, mode: str) -> None:
        """Write a DataFrame the caller has already repartitioned, one file per task and date."""
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        # A job commit publishes all task output under its attempt ID. A random ID prevents it
        # from also publishing orphaned output from a killed application.
        writer.option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**31 - 1)
        )
        writer.option("mapreduce.fileoutputcommitter.algorithm.version", 1)
        # Prices and amounts are high-cardinality, so trying dictionary encoding slows the write.
        for field in self.schema:
            use_dictionary = self.repeats_text and field.dataType == TEXT
            writer.option(f"parquet.enable.dictionary#{field.name}", use_dictionary)
        if self.write_id:
            writer.option("mapreduce.output.basename", f"part-{self.write_id}")
        if self.rows_per_file:
            writer.option("maxRecordsPerFile", self.rows_per_file)
        writer.parquet(self.path, partitionBy=self._partition_columns)

    def _declare(self, dates: Dates) -> None:
        """Register the table and the given partitions in the catalog, without listing others."""
        if self.catalog_name is None:
            return
        columns = ", ".join(self._partition_columns)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) USING parquet "
            f"{f'PARTITIONED BY ({columns})' if columns else ''} LOCATION :path",
            args={"name": self.catalog_name, "path": self.path},
        )
        if self.subpartition_by:
            self.spark.catalog.recoverPartitions(self.catalog_name)
        elif self.partition_by and dates:
            values = [f"'{day}'" if day else "NULL" for day in dates]
            partitions = " ".join(
                f"PARTITION ({self.partition_by} = {value})" for value in values
            )
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partitions}",
                args={"name": self.catalog_name},
            )
        self.spark.catalog.refreshTable(self.catalog_name)
