"""Idempotent, key-based merge operations for date-partitioned tables.

Each operation reads only the partitions for the affected ``dates``, so its cost scales with the
size of the change rather than the size of the table.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinstrata.operators.joins import lookup_join
from coinstrata.sources.journal import WriteAheadLog
from coinstrata.sources.table import Dates, Table, collect_distinct_dates


def commit_interrupted_appends(table: Table) -> None:
    """Commit interrupted appends. In a keyed table their rows are valid, though incomplete."""
    for write_id in table.appends.unfinished():
        table.appends.finish(write_id, ())


def _append_remaining_rows(table: Table, new_df: DataFrame) -> int:
    """Append ``new_df``, reusing any interrupted append's write ID to commit its rows too."""
    row_count = table.append(new_df, *table.appends.unfinished()[:1])
    commit_interrupted_appends(table)
    return row_count


def insert_absent(
    table: Table,
    df: DataFrame,
    key_columns: Sequence[str],
    dates: Dates | None = None,
    predicate: Column | None = None,
) -> int:
    """Append the rows whose keys are not in the table and return the inserted row count.

    ``df`` must be unique by ``key_columns``. ``predicate`` narrows the key lookup within ``dates``.
    """
    existing_df = table.read(dates, unfinished=True)
    keys_df = (
        existing_df if predicate is None else existing_df.filter(predicate)
    ).select(*key_columns)
    return _append_remaining_rows(
        table, df.join(keys_df, list(key_columns), "left_anti")
    )


def quarantine(table: Table, df: DataFrame, key_columns: Sequence[str]) -> int:
    """Insert rejected rows like ``insert_absent``, but handle duplicate and null keys."""
    dates = (
        collect_distinct_dates(df, table.partition_by) if table.partition_by else None
    )
    existing_df = table.read(dates, unfinished=True).select(
        F.struct(*key_columns).alias("stored")
    )
    new_df = df.join(
        existing_df, F.struct(*key_columns) == F.col("stored"), "left_anti"
    )
    return _append_remaining_rows(table, new_df.dropDuplicates(list(key_columns)))


def load_exactly_once(
    log_table: Table,
    schema: StructType,
    build_batch: Callable[[], DataFrame],
    route_batch: Callable[[DataFrame], list[tuple[Table, DataFrame]]],
) -> Counter[str]:
    """Append to several tables so that a failure at any point neither loses nor duplicates rows.

    The output of ``build_batch``, which must match ``schema``, is first staged next to
    ``log_table``. ``route_batch`` maps the staged rows to their target tables. An interrupted load
    is recovered from its staged rows before the next batch is built, even if its input no longer
    exists. Returns the appended row counts, keyed by table path.
    """

    def apply_load(
        append_fn: Callable[[Table, DataFrame, str], int], staging_dir: str
    ) -> Counter[str]:
        staged_df = log_table.spark.read.schema(schema).parquet(f"{staging_dir}/rows")
        load_id = staging_dir.rpartition("/")[2]
        return Counter(
            {
                table.path: append_fn(table, df, load_id)
                for table, df in route_batch(staged_df)
            }
        )

    wal = WriteAheadLog(log_table.spark, f"{log_table.path}.loads")
    recovered_counts = wal.recover(partial(apply_load, Table.resume_append))
    appended_counts = wal.run(
        lambda path: build_batch().write.parquet(f"{path}/rows"),
        partial(apply_load, Table.append),
    )
    return sum(recovered_counts, appended_counts)


def replace_groups(
    table: Table, group_keys_df: DataFrame, df: DataFrame, dates: Dates
) -> None:
    """Replace the existing rows that match ``group_keys_df`` with the rows of ``df``.

    A group with no replacement rows is deleted. Passing the keys of ``df`` makes this an upsert.
    """
    unmatched_df = lookup_join(
        table.read(dates), group_keys_df, group_keys_df.columns, "left_anti"
    )
    table.rewrite_dates(df.unionByName(unmatched_df), dates)
