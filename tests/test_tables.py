"""Tests for lake table write modes, the partitions they affect, and failure recovery."""

import dataclasses
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from coinstrata.schemas import DATE, LONG, TEXT, build_schema
from coinstrata.sources.inputs import read_input
from coinstrata.sources.lake import Lake
from coinstrata.sources.merge import insert_absent, replace_groups
from coinstrata.sources.table import Table
from tests.comparing import assert_same_rows, get_parquet_mtimes, rows_of, settings
from tests.failures import Stopped, stopped_at_write
from tests.rows import day, make_history_df, make_silver_row

SCHEMA = build_schema(id=TEXT, value=LONG, dt=DATE)
ROWS = [("a", 1, day(1)), ("b", 2, day(1)), ("c", 3, day(2)), ("d", 4, None)]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


@pytest.fixture
def table(lake, frame) -> Table:
    table = lake.table("things", SCHEMA, "dt", cluster_by=("id",), not_null=("id",))
    table.append(frame(*ROWS))
    return table


def test_lake_rejects_blank_root(spark):
    with pytest.raises(ValueError, match="destination"):
        Lake(spark, " ")


def test_missing_table_reads_as_empty_with_declared_schema(lake):
    assert lake.silver.read().schema == lake.silver.schema
    assert lake.silver.read().isEmpty()


def test_read_by_date_prunes_partitions(table):
    pruned_df = table.read([day(2), None, day(9)])
    assert rows_of(pruned_df) == ROWS[2:]
    assert not any("dt=2025-03-01" in path for path in pruned_df.inputFiles())


def test_append_preserves_existing_files(table, frame):
    mtimes_before = get_parquet_mtimes(table.path)
    assert table.append(frame(("e", 5, day(1)))) == 1
    assert mtimes_before.items() < get_parquet_mtimes(table.path).items()


def test_append_matches_columns_by_name_and_enforces_schema(table, frame):
    df = frame(("e", 5, day(1)))
    table.append(df.select("dt", "value", "id"))
    assert rows_of(table.read())[-1] == ("e", 5, day(1))
    with pytest.raises(ValueError, match="value: expected bigint, found string"):
        table.append(df.withColumn("value", F.lit("5")))
    with pytest.raises(ValueError, match="extra: expected no such column"):
        table.append(df.withColumn("extra", F.lit(1)))


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_null_key_fails_entire_write(table, frame, write):
    with pytest.raises(PySparkException, match="id must not be null"):
        write(table, frame(("e", 5, day(1)), (None, 6, day(3))))
    assert rows_of(table.read()) == ROWS


def test_replace_clears_partitions_without_new_rows(table, frame):
    assert table.replace(frame(("e", 5, day(2)))) == 1
    assert rows_of(table.read()) == [("e", 5, day(2))]


def test_replace_dates_preserves_files_in_other_partitions(table, frame):
    mtimes_before = get_parquet_mtimes(f"{table.path}/dt=2025-03-01")
    table.replace_dates(frame(("e", 5, day(2))), [day(2), None])
    assert rows_of(table.read()) == [*ROWS[:2], ("e", 5, day(2))]
    assert get_parquet_mtimes(f"{table.path}/dt=2025-03-01") == mtimes_before


def test_unpartitioned_table_can_be_overwritten_from_its_own_rows(lake, frame):
    report = lake.table("report", SCHEMA)
    report.replace(frame(*ROWS))
    report.replace(report.read().filter("value > 2"))
    assert rows_of(report.read()) == ROWS[2:]
    assert not get_parquet_mtimes(f"{report.path}.rewrites")
    assert report.replace(frame()) == 0
    assert report.read().isEmpty()


def test_insert_absent_skips_existing_keys(table, frame):
    df = frame(("a", 9, day(1)), ("e", 5, day(1)))
    assert [insert_absent(table, df, ["id", "dt"], [day(1)]) for _ in range(2)] == [
        1,
        0,
    ]
    assert rows_of(table.read()) == [*ROWS, ("e", 5, day(1))]


def test_replace_groups_updates_and_deletes_rows(spark, table, frame):
    group_keys_df = spark.createDataFrame([("a",), ("c",)], "id string")
    replace_groups(table, group_keys_df, frame(("a", 9, day(1))), [day(1), day(2)])
    assert rows_of(table.read()) == [("a", 9, day(1)), ROWS[1], ROWS[3]]


def test_open_completes_interrupted_rewrite(table, frame):
    doubled_df = table.read([day(1)]).withColumn("value", F.col("value") * 2)
    with stopped_at_write(2), pytest.raises(Stopped):
        table.rewrite_dates(doubled_df, [day(1)])
    # Simulate the worst case: the old partition is deleted but its replacement is not in place yet.
    frame().drop("dt").write.mode("overwrite").parquet(f"{table.path}/dt=2025-03-01")

    assert rows_of(table.open().read()) == [
        ("a", 2, day(1)),
        ("b", 4, day(1)),
        *ROWS[2:],
    ]
    table.append(frame(("e", 5, day(1))))
    assert table.open().read().count() == 5


@pytest.mark.parametrize("write", [Table.append, Table.replace_dates])
def test_task_retries_do_not_duplicate_rows_or_counts(spark, table, write):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    values_df = spark.range(40_000, numPartitions=2).toDF("value")
    df = values_df.select(F.lit("e").alias("id"), "value", F.lit(day(3)).alias("dt"))
    assert (
        write(table.keeping_layout(), df.mapInArrow(fail_on_first_attempt, SCHEMA))
        == 40_000
    )
    assert_same_rows(table.read([day(3)]), df)


def test_output_of_killed_application_is_never_committed(table, frame):
    orphaned_path = (
        f"{table.path}/_temporary/0/task_202503010000_0001_m_000000/dt=2025-03-01"
    )
    frame(("lost", 0, day(1))).drop("dt").write.parquet(orphaned_path)
    table.append(frame(("e", 5, day(1))))
    assert rows_of(table.read()) == [*ROWS, ("e", 5, day(1))]


def test_only_large_partitions_are_split_into_multiple_sorted_files(
    spark, table, tmp_path
):
    new_table = dataclasses.replace(table, path=str(tmp_path / "fresh"))
    skewed_df = spark.range(60_000, numPartitions=8).select(
        F.md5(F.col("id").cast("string")).alias("id"),
        F.col("id").alias("value"),
        F.when(F.rand(0) < 0.001, day(1)).otherwise(day(2)).alias("dt"),
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k"}):
        new_table.append(skewed_df)
    small_partition_files, large_partition_files = (
        list(Path(new_table.path).glob(f"dt={day(day_num)}/*.parquet"))
        for day_num in (1, 2)
    )
    assert len(small_partition_files) == 1 and len(large_partition_files) > 2
    ids = pq.ParquetFile(large_partition_files[0]).read()["id"].to_pylist()
    assert ids == sorted(ids)


def test_files_in_large_partition_have_disjoint_id_ranges(spark, lake):
    history_df = make_history_df(
        spark, *[make_silver_row(str(hash((i,)))) for i in range(20_000)]
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k"}
    ):
        lake.silver.append(history_df)
    by_file = lake.silver.scan().groupBy("_metadata.file_path")
    id_ranges = rows_of(
        by_file.agg(F.min("coin_id"), F.max("coin_id")).drop("file_path")
    )
    bounds = [bound for id_range in id_ranges for bound in id_range]
    assert len(id_ranges) > 2 and bounds == sorted(bounds)


def test_lake_root_can_be_used_as_input_directory(spark, lake):
    history_df = make_history_df(
        spark, make_silver_row("a", 1), make_silver_row("a", 2)
    )
    lake.silver.append(history_df)
    assert rows_of(read_input(spark, lake.root, "market_history")) == rows_of(
        history_df
    )
