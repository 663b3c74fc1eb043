"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from coinstrata.bronze.listing import get_top_coins
from coinstrata.gold.overview import build_market_overview
from coinstrata.gold.tables import refresh_gold
from coinstrata.plans.scheduled import run_daily_job
from coinstrata.silver.load import load_new_keys
from coinstrata.silver.rules import get_latest_valid_rows
from coinstrata.sources.inputs import read_input
from coinstrata.sources.table import Table
from tests.comparing import executed_plan, settings
from tests.rows import make_bronze_df, make_history_df, raw, make_silver_row


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def scanned_columns(plan: str) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


@pytest.fixture
def writes(spark, lake, monkeypatch):
    """Seed Silver with three days, then capture each write's plan and input files by table path."""
    lake.silver.append(
        make_history_df(spark, *[make_silver_row(on=day_num) for day_num in (1, 2, 3)])
    )
    captured_writes = {}

    def capture_write(table, df, _mode):
        captured_writes[table.path] = executed_plan(df), df.inputFiles()

    monkeypatch.setattr(Table, "save", capture_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield captured_writes


def test_overview_uses_one_column_pruned_scan_and_one_shuffle(spark, dirty_dir):
    plan = executed_plan(
        build_market_overview(read_input(spark, dirty_dir, "market_history"))
    )
    required_columns = {
        "snapshot_date",
        "coin_id",
        "symbol",
        "market_cap",
        "total_volume",
    }
    assert scanned_columns(plan) == [required_columns | {"price_change_pct_24h"}]
    assert count_shuffles(plan) == 1
    assert "partial_sum" in plan and "Window" not in plan and "Join" not in plan


def test_pushes_down_validation_filters_and_deduplicates_before_shuffle(
    spark, dirty_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = executed_plan(
            get_latest_valid_rows(read_input(spark, dirty_dir, "bronze_markets"))
        )
    before_shuffle = plan.partition("Exchange ")[2]
    assert "IsNotNull(coin_id)" in plan and "GreaterThan(current_price,0.0)" in plan
    assert count_shuffles(plan) == 1 and "partial_max" in before_shuffle


def test_top_coins_applies_partial_group_limit_before_shuffle(spark, dirty_dir):
    plan = executed_plan(get_top_coins(read_input(spark, dirty_dir, "bronze_markets")))
    assert re.search(
        r"WindowGroupLimit .* 250, Partial", plan.partition("Exchange ")[2]
    )


def test_silver_load_scans_only_key_columns_of_affected_partitions(spark, lake, writes):
    load_new_keys(make_bronze_df(spark, raw("b", 2)), lake.silver)
    plan, files = writes[lake.silver.path]
    assert scanned_columns(plan) == [{"coin_id", "snapshot_date"}]
    assert ["snapshot_date=2025-03-02" in path for path in files] == [True]


def test_performance_table_is_written_without_shuffle(lake, writes):
    refresh_gold(lake)
    assert count_shuffles(writes[lake.performance.path][0]) == 0


def test_daily_job_scans_bronze_only_twice_even_with_existing_keys(spark, lake):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lake.silver.append(make_history_df(spark, make_silver_row("a")))
    bronze_df = make_bronze_df(spark, raw("a"), raw("b"))
    assert (
        run_daily_job(
            lake, bronze_df.mapInArrow(count_rows, bronze_df.schema)
        ).silver.rows_added
        == 1
    )
    assert rows_read.value == 2 * 2
