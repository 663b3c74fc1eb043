"""Tests for Silver deduplication by coin and date, incremental loads, merges and backfills."""

import pytest

from coinstrata.schemas import DATE, DOUBLE, TEXT, TIMESTAMP, build_schema
from coinstrata.silver import corrections, load
from coinstrata.silver.replay import replay_schedule
from coinstrata.silver.rules import (
    Source,
    get_rejected_rows,
    get_valid_rows,
    get_latest_valid_rows,
)
from tests.comparing import assert_same_rows, get_parquet_mtimes, rows_of
from tests.rows import (
    make_timestamp,
    make_bronze_df,
    day,
    make_history_df,
    raw,
    make_silver_row,
    make_input_df,
    make_upload,
)

LATER_TIMESTAMP = "2025-03-01T18:00:00Z"


def read_prices(table) -> list[tuple]:
    return rows_of(table.read(), "coin_id", "snapshot_date", "current_price")


def test_deduplication_keeps_latest_valid_row_per_key(spark):
    # The first row of each pair must be kept; it is identified by its price.
    cases = {
        "time, not text": ({"extracted_at": "2025-03-01T10:00:00.5Z"}, {}),
        "offset": ({}, {"extracted_at": "2025-03-01T11:00:00+02:00"}),
        "unreadable time": ({}, {"extracted_at": "zzz"}),
        "later invalid row": (
            {},
            {"extracted_at": LATER_TIMESTAMP, "current_price": None},
        ),
        "quote time": ({}, {"last_updated": None}),
        "earlier column": ({"symbol": "z"}, {}),
        "other spelling": (
            {"snapshot_date": "2025-3-1", "extracted_at": LATER_TIMESTAMP},
            {},
        ),
    }
    rows = [
        raw(name, price=price, **overrides)
        for name, pair in cases.items()
        for price, overrides in zip((1.0, 2.0), pair)
    ]
    latest_df = get_latest_valid_rows(make_bronze_df(spark, *rows, *rows))
    assert dict(rows_of(latest_df, "coin_id", "current_price")) == dict.fromkeys(
        cases, 1.0
    )


def test_every_row_is_either_valid_or_rejected_with_a_reason(spark):
    valid_rows = [raw(""), raw(" a "), raw("a", last_updated="?"), raw("a")]
    invalid_rows = [
        raw(None, price=None),
        raw("b", price=None),
        raw("c", price=0.0, snapshot_date=""),
    ]
    bronze_df = make_bronze_df(
        spark, *valid_rows, *invalid_rows, raw("d", snapshot_date="2025")
    )
    assert get_valid_rows(bronze_df).count() == len(valid_rows)
    assert rows_of(get_rejected_rows(bronze_df), "coin_id", "reason") == [
        (None, "null_coin_id"),
        ("b", "null_price"),
        ("c", "non_positive_price"),
        ("d", "unreadable_date"),
    ]


def test_load_casts_columns_and_reports_unparseable_dates(spark, lake):
    report = load.load_new_keys(
        make_bronze_df(spark, raw(), raw(snapshot_date="bad")), lake.silver
    )
    assert report == load.LoadReport(lake.silver.path, rows_added=1, undated_rows=1)
    assert_same_rows(lake.silver.read(), make_history_df(spark, make_silver_row()))


def test_incremental_load_keeps_existing_rows_and_accepts_late_data(spark, lake):
    initial_rows = [raw(coin, day_num) for coin in "abc" for day_num in (1, 2)]
    load.load_new_keys(make_bronze_df(spark, *initial_rows), lake.silver)
    prices_before = read_prices(lake.silver)
    mtimes_before = get_parquet_mtimes(lake.silver.path)

    rerun_row = raw("a", 1, 9.0, extracted_at=LATER_TIMESTAMP)
    bronze_df = make_bronze_df(
        spark, *initial_rows, rerun_row, raw("d", 2), raw("e", -900)
    )
    pending_rows = rows_of(
        load.get_pending_rows(bronze_df, lake.silver.read()), "coin_id"
    )
    assert pending_rows == [("d",), ("e",)]
    assert [
        load.load_new_keys(bronze_df, lake.silver).rows_added for _ in range(2)
    ] == [2, 0]
    assert read_prices(lake.silver) == [
        *prices_before,
        ("d", day(2), 8.0),
        ("e", day(-900), 8.0),
    ]
    assert mtimes_before.items() < get_parquet_mtimes(lake.silver.path).items()


def test_reprocess_history_rejects_non_empty_table(spark, lake):
    load.reprocess_history(make_bronze_df(spark, raw()), lake.silver)
    with pytest.raises(ValueError, match="already holds data"):
        load.reprocess_history(make_bronze_df(spark, raw()), lake.silver)


def test_import_history_preserves_key_uniqueness(spark, lake):
    lake.silver.append(make_history_df(spark, make_silver_row("a")))
    exported_df = make_history_df(
        spark,
        make_silver_row("a", price=9.0),
        make_silver_row("b"),
        make_silver_row("b"),
        make_silver_row(None),
    )
    assert load.import_history(exported_df, lake.silver) == 1
    assert read_prices(lake.silver) == [("a", day(1), 8.0), ("b", day(1), 8.0)]


def test_merge_upserts_strictly_newer_rows_and_rewrites_only_updated_partitions(
    spark, lake
):
    history = [
        make_silver_row("a"),
        make_silver_row("b"),
        make_silver_row("c", extracted_at=None),
        make_silver_row("a", 2),
    ]
    lake.silver.append(make_history_df(spark, *history))
    other_partition_mtimes = get_parquet_mtimes(
        f"{lake.silver.path}/snapshot_date=2025-03-02"
    )
    newer_row = raw("a", 1, 9.0, extracted_at=LATER_TIMESTAMP, market_cap=None)
    bronze_df = make_bronze_df(
        spark, newer_row, raw("b", 1, 9.0), raw("c", 1, 9.0), raw("d", 2)
    )

    changes_df = corrections.merge_corrections(bronze_df, lake.silver)
    expected_actions = [("a", "updated"), ("c", "updated"), ("d", "inserted")]
    assert rows_of(changes_df, "coin_id", "action") == expected_actions
    corrected_rows = [
        make_silver_row(
            "a", 1, 9.0, extracted_at=make_timestamp(1, 18), market_cap=None
        ),
        make_silver_row("c", 1, 9.0),
    ]
    expected_df = make_history_df(
        spark,
        *corrected_rows,
        make_silver_row("b"),
        make_silver_row("a", 2),
        make_silver_row("d", 2),
    )
    assert_same_rows(lake.silver.read(), expected_df)
    assert (
        other_partition_mtimes.items()
        < get_parquet_mtimes(f"{lake.silver.path}/snapshot_date=2025-03-02").items()
    )

    mtimes_after_merge = get_parquet_mtimes(lake.silver.path)
    assert corrections.merge_corrections(bronze_df, lake.silver).isEmpty()
    assert get_parquet_mtimes(lake.silver.path) == mtimes_after_merge


def test_backfill_overwrites_only_partitions_with_valid_bronze_rows(spark, lake):
    lake.silver.append(
        make_history_df(
            spark, *[make_silver_row("old", day_num) for day_num in (1, 2, 3)]
        )
    )
    rows = [
        raw("new", snapshot_date="2025-3-1"),
        raw("new", 2, price=None),
        raw("new", 3),
    ]
    for _ in range(2):
        corrections.backfill_dates(
            make_bronze_df(spark, *rows), lake.silver, day(1), day(2)
        )
        expected = [("new", day(1)), ("old", day(2)), ("old", day(3))]
        assert rows_of(lake.silver.read(), "coin_id", "snapshot_date") == expected


def test_unparseable_date_quarantines_entire_run(spark, lake):
    accepted_run_rows = [raw("a", last_updated="?"), raw(None, snapshot_date="bad")]
    rejected_run_rows = [
        raw("b", extracted_at=LATER_TIMESTAMP),
        raw("c", extracted_at=LATER_TIMESTAMP, snapshot_date="2025"),
    ]
    validation_df = load.stage_valid_runs(
        make_bronze_df(spark, *accepted_run_rows, *rejected_run_rows), lake
    )

    expected = [
        (make_timestamp(1, 10), 1, 0, 1, True),
        (make_timestamp(1, 18), 2, 1, 0, False),
    ]
    assert rows_of(validation_df.drop("extracted_at")) == expected
    assert_same_rows(
        lake.staged_runs.read(),
        make_history_df(spark, make_silver_row("a", last_updated=None)),
    )
    assert rows_of(
        spark.read.parquet(lake.path("quarantine/runs")), "extracted_at"
    ) == [(LATER_TIMESTAMP,)]


def test_replay_accounts_for_late_uploads_and_failed_runs(spark):
    schedule = [
        {
            "run_id": day_num,
            "started_at": make_timestamp(day_num, 10, 30),
            "outcome": outcome,
        }
        for day_num, outcome in ((1, "succeeded"), (2, "failed"), (3, "succeeded"))
    ]
    early_extraction = {"extracted_at": "2025-03-01T09:00:00Z"}
    evening_row = raw("a", 1, 3.0, extracted_at=LATER_TIMESTAMP)
    rows = [
        raw("a", 1, 1.0, **early_extraction),
        raw("a", 1, 2.0),
        evening_row,
        evening_row,
        raw("b"),
        raw("c", 4),
    ]
    late_upload = make_upload(
        1, "coins_markets_20250301T100000Z.parquet", requested_at=make_timestamp(1, 11)
    )
    replayed_df = replay_schedule(
        make_bronze_df(spark, *rows),
        make_input_df(spark, "bronze_uploads", [late_upload]),
        make_input_df(spark, "transform_runs", schedule),
    )
    assert rows_of(replayed_df) == [
        ("a", day(1), 1, make_timestamp(1, 9), 1.0, 3),
        ("b", day(1), 3, make_timestamp(1, 10), 8.0, 0),
    ]


def test_replay_applies_run_cutoff_with_subsecond_precision(spark):
    schedule = [
        {
            "run_id": 1,
            "started_at": make_timestamp(1, 10, seconds=0.5),
            "outcome": "succeeded",
        }
    ]
    rows = [raw(extracted_at=f"2025-03-01T10:00:00.{tenth}Z") for tenth in (1, 5, 6, 9)]
    replayed_df = replay_schedule(
        make_bronze_df(spark, *rows),
        make_input_df(spark, "bronze_uploads", []),
        make_input_df(spark, "transform_runs", schedule),
    )
    assert rows_of(replayed_df, "extracted_at", "newer_rows") == [
        (make_timestamp(1, 10, seconds=0.5), 2)
    ]


def test_new_source_requires_only_config_and_target_table(spark, lake):
    funds_source = Source(id_column="fund", measure="assets", measure_label="assets")
    schema = build_schema(
        fund=TEXT, assets=DOUBLE, extracted_at=TIMESTAMP, snapshot_date=DATE
    )
    silver_table = lake.table("silver/funds", schema, "snapshot_date")
    rows = [
        ("f", 2.0, LATER_TIMESTAMP, "2025-3-1"),
        ("f", 3.0, "?", "2025-03-01"),
        ("g", 0.0, LATER_TIMESTAMP, ""),
    ]
    bronze_df = spark.createDataFrame(
        rows, build_schema(schema, extracted_at=TEXT, snapshot_date=TEXT)
    )
    load.load_new_keys(bronze_df, silver_table, funds_source)
    assert rows_of(silver_table.read()) == [("f", 2.0, make_timestamp(1, 18), day(1))]
