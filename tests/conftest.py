"""Shared fixtures: the Spark session, a temporary lake and input data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from coinstrata.catalog import QUERIES
from coinstrata.session import build_session
from coinstrata.sources.inputs import INPUT_SCHEMAS
from coinstrata.sources.lake import Lake
from tests.dirty_tables import generate_dirty_tables
from tests.rows import write_parquet_file

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        # The tests run the same plans many times, so cache their generated code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Far from UTC, with a DST change in the sample data: results must not depend on the zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Use four cores and allow one task retry, to mimic a cluster.
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def answer(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Return a function that runs a catalog query on input tables given as lists of rows."""

    def run_query(query_name: str, **tables: list[dict]) -> DataFrame:
        for name, rows in tables.items():
            write_parquet_file(tmp_path / f"{name}.parquet", name, rows)
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of medium-sized sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with many ties, nulls and duplicates."""
    data_dir = tmp_path_factory.mktemp("dirty")
    for name, rows in generate_dirty_tables().items():
        write_parquet_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty input tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        write_parquet_file(data_dir / f"{name}.parquet", name, [])
    return str(data_dir)
