"""Tests for the multi-layer jobs: step ordering, idempotency and failure recovery."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coinstrata.bronze.storage import store_snapshots
from coinstrata.plans.acceptance import check_stored_tables
from coinstrata.plans.catch_up import process_new_days
from coinstrata.plans.drill import run_recovery_drill
from coinstrata.plans.end_to_end import run_from_responses
from coinstrata.plans.exchanges import run_exchange_job
from coinstrata.plans.scheduled import run_daily_job
from coinstrata.schemas import BRONZE_MARKETS, TEXT, build_schema
from coinstrata.silver.corrections import merge_corrections
from coinstrata.silver.load import load_new_keys
from coinstrata.sources.inputs import read_input
from coinstrata.sources.lake import Lake
from tests.comparing import get_parquet_mtimes, rows_of
from tests.failures import Stopped, stopped_amid_commit, stopped_at_write
from tests.rows import (
    make_timestamp,
    make_bronze_df,
    make_coin_payload,
    day,
    make_exchange_row,
    make_history_df,
    raw,
    make_response,
    make_silver_row,
    make_input_df,
    write_parquet_file,
)

SNAPSHOTS = [
    raw(coin, day_num) for coin in ("bitcoin", "a", "a", None) for day_num in (1, 2)
]


def contents(lake: Lake) -> list[list[tuple]]:
    tables = (lake.silver, lake.quality_report, lake.overview, lake.performance)
    return [rows_of(table.read()) for table in tables]


def read_attempt_outcomes(lake: Lake) -> list[str]:
    return [
        outcome
        for _, outcome in rows_of(lake.attempts.read(), "recorded_at", "outcome")
    ]


def run_once_and_collect(spark, *rows: dict) -> list[list[tuple]]:
    lake = Lake.scratch(spark)
    run_daily_job(lake, make_bronze_df(spark, *rows))
    return contents(lake)


def test_daily_job_creates_tables_and_is_idempotent(spark, lake):
    store_snapshots(make_bronze_df(spark, *SNAPSHOTS), lake.bronze)
    report = run_daily_job(lake)
    initial_contents = contents(lake)
    assert [len(rows) for rows in initial_contents] == [4, 2, 2, 4]
    assert (
        report.silver.rows_added,
        report.quality.rows,
        report.gold.overview.rows,
    ) == (4, 2, 2)

    assert run_daily_job(lake).silver.rows_added == 0
    assert contents(lake) == initial_contents


def test_failed_silver_step_leaves_gold_unchanged(spark, lake):
    run_daily_job(lake, make_bronze_df(spark, raw()))
    gold_mtimes = get_parquet_mtimes(lake.path("gold"))
    with stopped_at_write(1, "silver/coins_markets"), pytest.raises(Stopped):
        run_daily_job(lake, make_bronze_df(spark, *SNAPSHOTS))
    assert get_parquet_mtimes(lake.path("gold")) == gold_mtimes
    assert read_attempt_outcomes(lake) == ["started", "succeeded", "started", "failed"]


def test_recovery_drill_matches_uninterrupted_run(spark, lake):
    run_recovery_drill(lake, make_bronze_df(spark, *SNAPSHOTS))
    assert contents(lake) == run_once_and_collect(spark, *SNAPSHOTS)
    assert read_attempt_outcomes(lake)[1::2] == ["failed", "failed", "succeeded"]


def test_catch_up_reprocesses_only_changed_partitions_until_successful(spark, lake):
    store_snapshots(make_bronze_df(spark, *SNAPSHOTS), lake.bronze)
    assert process_new_days(lake).dates == [day(1), day(2)]
    unchanged_partition = f"{lake.performance.path}/snapshot_date={day(1)}"
    initial_mtimes = get_parquet_mtimes(unchanged_partition)

    late_rows = [raw("b", 2), raw("b", -50), raw(snapshot_date="bad")]
    store_snapshots(make_bronze_df(spark, *late_rows), lake.bronze)
    with stopped_at_write(1, "coin_performance"), pytest.raises(Stopped):
        process_new_days(lake)
    assert process_new_days(lake).dates == [day(-50), day(2), None]
    assert process_new_days(lake).dates == []

    assert contents(lake) == run_once_and_collect(spark, *SNAPSHOTS, *late_rows)
    assert get_parquet_mtimes(unchanged_partition) == initial_mtimes


def test_catch_up_skips_processed_files_and_detects_replaced_file(
    spark, lake, tmp_path
):
    store_snapshots(make_bronze_df(spark, raw("a", 1), raw("a", 2)), lake.bronze)
    process_new_days(lake)
    first_file, second_file = sorted(Path(lake.bronze.path).rglob("*.parquet"))
    # Corrupt the file so that the job fails if it tries to read it.
    first_file.write_bytes(b"not Parquet")
    assert process_new_days(lake).dates == []

    second_file.rename(tmp_path / "archived.parquet")
    write_parquet_file(
        second_file.with_name("late.parquet"), "bronze_markets", [raw("b", 2)]
    )
    assert process_new_days(lake).dates == [day(2)]
    assert rows_of(lake.silver.read([day(2)]), "coin_id") == [("a",), ("b",)]


def test_catch_up_works_without_directory_mtimes(spark, lake, monkeypatch):
    monkeypatch.setattr("coinstrata.sources.files.modification_times", lambda *_: {})
    for coin in "ab":
        store_snapshots(make_bronze_df(spark, raw(coin)), lake.bronze)
        assert process_new_days(lake).dates == [day(1)]


def test_interrupted_silver_commit_is_invisible_until_restart(spark, lake):
    with stopped_amid_commit("silver/coins_markets", "coin_id = 'a'"), pytest.raises(
        Stopped
    ):
        run_daily_job(lake, make_bronze_df(spark, *SNAPSHOTS))
    assert get_parquet_mtimes(lake.silver.path)
    assert lake.silver.read().isEmpty() and lake.silver.read([day(1)]).isEmpty()
    assert read_input(spark, lake.root, "market_history").isEmpty()

    run_daily_job(lake, make_bronze_df(spark, *SNAPSHOTS))
    assert contents(lake) == run_once_and_collect(spark, *SNAPSHOTS)
    assert spark.read.parquet(lake.silver.path).count() == 4


def test_correction_between_interrupted_load_and_restart_adds_no_duplicate_keys(
    spark, lake
):
    bronze_df = make_bronze_df(spark, *SNAPSHOTS)
    with stopped_amid_commit("silver/coins_markets", "coin_id = 'a'"), pytest.raises(
        Stopped
    ):
        load_new_keys(bronze_df, lake.silver)
    merge_corrections(bronze_df, lake.silver)
    assert load_new_keys(bronze_df, lake.silver).rows_added == 0
    assert lake.silver.read().count() == 4


def test_api_responses_load_incrementally_into_gold(spark, lake):
    def run_pipeline(*responses):
        return run_from_responses(
            make_input_df(spark, "api_responses", responses), lake
        )

    run_pipeline(
        make_response(
            1, [make_coin_payload("a"), make_coin_payload("b", current_price="n/a")]
        ),
        make_response(2, []),
    )
    next_day_response = make_response(
        3, [make_coin_payload("a")], fetched_at=make_timestamp(2)
    )
    report = run_pipeline(next_day_response)
    assert (report.bronze.rows_added, report.transform.gold.performance.rows) == (1, 1)

    tables = contents(lake)
    assert [row[:2] for row in tables[-1]] == [(day(1), "a"), (day(2), "a")]
    run_pipeline(next_day_response)
    assert contents(lake) == tables


def test_every_acceptance_check_can_fail(spark, lake):
    run_daily_job(lake, make_bronze_df(spark, *SNAPSHOTS))
    lake.silver.append(
        make_history_df(spark, make_silver_row("a", 1), make_silver_row("a", 3))
    )
    duplicate_df = lake.overview.read([day(2)])
    lake.overview.append(
        duplicate_df.withColumn("btc_dominance_pct", F.lit(None).cast("double"))
    )

    checks_df = check_stored_tables(
        lake, build_schema(BRONZE_MARKETS, ath=TEXT, extra=TEXT), 4
    )
    assert rows_of(checks_df) == [
        ("bronze_schema", 2, False),
        ("dominance_plausible", 1, False),
        ("full_listing", 3, False),
        ("one_overview_row_per_day", 2, False),
        ("performance_matches_silver", 2, False),
        ("rerun_adds_nothing", 2, False),
        ("silver_key_unique", 1, False),
    ]


def test_exchange_job_writes_separate_tables(spark, lake):
    lake.silver.append(make_history_df(spark, make_silver_row("bitcoin")))
    rows = [
        make_exchange_row("x", coin_ids=["a", None]),
        make_exchange_row("y", volume=0.0, coin_ids=[None]),
    ]
    snapshots_df = make_input_df(spark, "bronze_exchanges", rows)
    assert [
        run_exchange_job(lake, snapshots_df).silver.rows_added for _ in range(2)
    ] == [1, 0]
    assert rows_of(lake.exchange_silver.read(), "exchange_id", "coin_ids") == [
        ("x", ["a", None])
    ]
    quality_df = lake.exchange_quality_report.read()
    assert rows_of(
        quality_df, "rows_loaded", "null_volume_count", "no_coins_count"
    ) == [(2, 1, 1)]
    assert rows_of(lake.exchange_overview.read(), "total_volume_usd") == [(32.0,)]
