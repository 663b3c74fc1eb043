"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.definitions import load_sql
from coinstrata.sources.inputs import INPUT_SCHEMAS


def run_sql(name: str, data_dir: Path | str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(load_sql(name)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and float summation error."""
    left, right = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in left.schema] == [
        (field.name, field.type) for field in right.schema
    ]
    assert len(left) == len(right)

    float_columns = [
        field.name for field in left.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in left.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    left, right = left.sort_by(sort_keys), right.sort_by(sort_keys)
    for name in exact_columns:
        if not left[name].equals(right[name]):
            assert left[name].to_pylist() == right[name].to_pylist(), name
    for name in float_columns:
        assert left[name].is_null().equals(right[name].is_null()), name
        np.testing.assert_allclose(
            left[name], right[name], rtol=1e-9, atol=1e-12, err_msg=name
        )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as tuples, sorted nulls first, with timestamps in UTC."""
    selected = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in selected.orderBy(*selected.columns).toArrow().to_pylist()
    ]


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that the sorted rows equal ``expected``, comparing floats approximately."""
    assert rows_of(df) == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]


def get_parquet_mtimes(table_dir: str) -> dict[str, int]:
    """Map each Parquet file under a table directory to its modification time."""
    files = Path(table_dir).rglob("*.parquet")
    return {str(path.relative_to(table_dir)): path.stat().st_mtime_ns for path in files}


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df._jdf.collectAsList()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_numpy()
    )
    return np.bincount(partition_ids).max() / len(partition_ids)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
