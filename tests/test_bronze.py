"""Tests for response ingestion, run file publishing and Bronze storage maintenance."""

import json
import os
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from coinstrata.bronze import runs, storage
from coinstrata.bronze.ingest import IngestReport, ingest_responses, validate_responses
from coinstrata.bronze.listing import get_top_coins
from coinstrata.schemas import BRONZE_MARKETS
from coinstrata.sources.lake import Lake
from coinstrata.sources.landing import read_landed_responses
from coinstrata.sources.table import Table
from tests.comparing import assert_same_rows, get_parquet_mtimes, rows_of
from tests.failures import Stopped, stopped_amid_commit, stopped_at_write
from tests.rows import (
    make_timestamp,
    make_bronze_df,
    make_coin_payload,
    day,
    raw,
    make_response,
    make_input_df,
    make_upload,
)

RUN_FILE = "coins_markets_20250301T100000Z.parquet"


def make_responses_df(spark, *rows):
    return make_input_df(spark, "api_responses", rows)


def test_ingest_writes_timestamped_rows_to_date_partition(spark, lake):
    payload = make_coin_payload(
        symbol="maß", market_cap="8000.5", current_price=" 8 ", roi={"times": 2}
    )
    report = ingest_responses(
        make_responses_df(spark, make_response(0, [payload, payload])), lake
    )

    assert report == IngestReport(f"{lake.root}/bronze/coins_markets", 1, 0, 2)
    expected_df = make_bronze_df(spark, *[raw(symbol="MASS")] * 2).withColumn(
        "dt", F.lit(day(1))
    )
    assert_same_rows(lake.bronze.read(), expected_df)
    assert all(
        path.startswith("dt=2025-03-01/")
        for path in get_parquet_mtimes(lake.bronze.path)
    )


def test_validation_assigns_first_matching_verdict(spark, lake):
    # The malformed response bodies are synthetic.
    cases = [
        (
            make_response(0, [make_coin_payload()], http_status=None),
            "http_error",
            None,
            None,
        ),
        (make_response(1, '[{"id": "a"'), "not_json", None, None),
        (make_response(2, {"error": "slow down"}), "not_a_list", None, None),
        (make_response(3, [make_coin_payload(), 7]), "not_a_list", None, None),
        (make_response(4, []), "empty", 0, None),
        (
            make_response(5, [make_coin_payload(without=["id", "ath"], ID="a")]),
            "missing_field",
            1,
            "ath,id",
        ),
        (
            make_response(
                6, [make_coin_payload(), make_coin_payload(total_volume=1e19)]
            ),
            "integer_overflow",
            2,
            None,
        ),
        (make_response(7, [{}, make_coin_payload(ath=None)]), "ok", 2, None),
    ]
    verdicts_df = validate_responses(
        make_responses_df(spark, *[case[0] for case in cases]), lake
    )

    assert rows_of(verdicts_df) == [
        (response["response_id"], *verdict) for response, *verdict in cases
    ]
    quarantine_df = spark.read.parquet(lake.path("quarantine/responses"))
    expected_rejected = [
        (response["response_id"], response["body"]) for response, *_ in cases[:-1]
    ]
    assert rows_of(quarantine_df, "response_id", "body") == expected_rejected


def test_rejected_response_is_logged_and_adds_no_rows(spark, lake):
    overflow_payload = [
        make_coin_payload("b"),
        make_coin_payload("c", market_cap=2**63),
    ]
    responses_df = make_responses_df(
        spark,
        make_response(1, [make_coin_payload()]),
        make_response(2, overflow_payload),
    )
    assert ingest_responses(responses_df, lake).refused_responses == 1
    assert rows_of(lake.bronze.read(), "coin_id") == [("a",)]
    expected_log = [("integer_overflow", json.dumps(overflow_payload)), ("ok", None)]
    assert rows_of(lake.response_log.read(), "verdict", "body") == expected_log


def test_rerun_ingests_only_new_responses(spark, lake):
    first, second = (
        make_response(response_id, [make_coin_payload()], fetched_at=make_timestamp(1))
        for response_id in (1, 2)
    )
    ingest_responses(make_responses_df(spark, first), lake)
    mtimes_before = get_parquet_mtimes(lake.bronze.path)

    responses_df = make_responses_df(spark, first, second)
    assert [ingest_responses(responses_df, lake).rows_added for _ in range(2)] == [1, 0]
    assert mtimes_before.items() < get_parquet_mtimes(lake.bronze.path).items()


def test_retry_after_log_write_failure_adds_no_duplicates(spark, lake):
    responses = [
        make_response(
            response_id, [make_coin_payload()] * 2, fetched_at=make_timestamp(1)
        )
        for response_id in range(3)
    ]
    ingest_responses(make_responses_df(spark, responses[0]), lake)
    with stopped_at_write(1, "response_log"), pytest.raises(Stopped):
        ingest_responses(make_responses_df(spark, *responses[:2]), lake)

    ingest_responses(make_responses_df(spark, *responses), lake)
    assert lake.bronze.read().count() == 6
    assert lake.response_log.read().count() == 3


@pytest.mark.parametrize("stored", ["true", "coin_id = 'b'", "false"])
def test_interrupted_load_recovers_on_restart_with_different_input(spark, lake, stored):
    first, second, third = (
        make_response(
            response_id,
            [make_coin_payload(coin) for coin in coins],
            fetched_at=make_timestamp(1),
        )
        for response_id, coins in enumerate(["a", "bca", "a"])
    )
    ingest_responses(make_responses_df(spark, first), lake)
    with stopped_amid_commit("coins_markets", stored), pytest.raises(Stopped):
        ingest_responses(make_responses_df(spark, second), lake)
    assert lake.bronze.read().count() == 1

    ingest_responses(make_responses_df(spark, second, third), lake)
    for bronze_df in (lake.bronze.read(), spark.read.parquet(lake.bronze.path)):
        assert rows_of(bronze_df, "coin_id") == [(coin,) for coin in "aaabc"]
    assert lake.response_log.read().count() == 3


def test_ingest_skips_duplicate_responses_and_rejects_empty_files(
    spark, lake, tmp_path
):
    def write_and_ingest(directory, mtime):
        for name in (
            "coins_markets_20250301T100000Z.json",
            "latest.json",
            "again/latest.json",
        ):
            (directory / name).parent.mkdir(exist_ok=True)
            (directory / name).write_text(json.dumps([make_coin_payload()]))
            os.utime(directory / name, (mtime, mtime))
        (directory / "100% empty.json").touch()
        return ingest_responses(read_landed_responses(spark, str(directory)), lake)

    assert write_and_ingest(tmp_path / "one", 1e9) == IngestReport(
        lake.bronze.path, 2, 1, 2
    )
    assert write_and_ingest(tmp_path / "two", 1.5e9) == IngestReport(
        lake.bronze.path, 0, 0, 0
    )
    assert rows_of(lake.response_log.read(), "verdict", "body")[0] == ("not_json", "")


def test_integer_rounding_uses_full_input_precision(spark, lake):
    cases = {"2.5000000000000000001": 3, "9.007199254740993e15": 2**53 + 1, "-2.5": -2}
    cases |= {"9.223372036854775807e18": 2**63 - 1, f"-5.4{'9' * 50}": -5, "0.45E1": 4}
    body = json.dumps([make_coin_payload(market_cap="?")] * len(cases)).replace(
        '"?"', "%s"
    ) % tuple(cases)
    ingest_responses(make_responses_df(spark, make_response(1, body)), lake)
    assert rows_of(lake.bronze.read(), "market_cap") == [
        (cap,) for cap in sorted(cases.values())
    ]


def test_landed_json_timestamp_is_parsed_from_file_name(spark, lake, tmp_path):
    month_dir = tmp_path / "landing" / "march"
    month_dir.mkdir(parents=True)
    body = json.dumps([make_coin_payload()], indent=2)
    (month_dir / "coins_markets_20250301T100000Z.json").write_text(body)
    (month_dir / "cut_off.json").write_text(body[:50])
    (month_dir / "notes.txt").write_text("not a response")

    responses_df = read_landed_responses(spark, str(month_dir.parent))
    assert ingest_responses(responses_df, lake) == IngestReport(
        lake.bronze.path, 1, 1, 1
    )
    assert ingest_responses(responses_df, lake) == IngestReport(
        lake.bronze.path, 0, 0, 0
    )
    assert_same_rows(lake.bronze.read().drop("dt"), make_bronze_df(spark, raw()))

    (month_dir / "cut_off.json").write_text(body)
    repaired_df = read_landed_responses(spark, str(month_dir.parent))
    assert ingest_responses(repaired_df, lake) == IngestReport(
        lake.bronze.path, 1, 0, 1
    )


def test_publish_deduplicates_file_names_across_batches(spark, lake):
    def publish(*uploads):
        statuses_df = runs.publish_uploads(
            make_input_df(spark, "bronze_uploads", uploads), lake
        )
        return [status for _, status in rows_of(statuses_df, "upload_id", "status")]

    uploads = [
        make_upload(1, RUN_FILE, size_bytes=None),
        make_upload(2, f"out/dt=1999-01-01/{RUN_FILE}"),
        make_upload(3, RUN_FILE),
        make_upload(4, f"{RUN_FILE}.bak"),
    ]
    statuses = ["missing_file", "published", "repeat", "bad_name"]
    assert publish(*uploads) == statuses
    assert publish(make_upload(0, RUN_FILE), *uploads) == ["repeat", *statuses]

    published = rows_of(lake.published_objects.read(), "upload_id", "object_path")
    assert published == [(2, f"coins_markets/dt=2025-03-01/{RUN_FILE}")]
    quarantine_df = spark.read.parquet(lake.path("quarantine/uploads"))
    assert rows_of(quarantine_df, "upload_id", "status") == [
        (1, "missing_file"),
        (4, "bad_name"),
    ]


def test_quarantine_tables_accumulate_rejects_without_duplicates(spark, lake):
    for rejected_ids in ([1, None], [2, 2, None], []):
        responses = [
            make_response(0, []) | {"response_id": response_id}
            for response_id in rejected_ids
        ]
        validate_responses(
            make_responses_df(
                spark, *responses, make_response(9, [make_coin_payload()])
            ),
            lake,
        )
        uploads = [
            make_upload(0, "notes.txt") | {"upload_id": upload_id}
            for upload_id in rejected_ids
        ]
        runs.publish_uploads(make_input_df(spark, "bronze_uploads", uploads), lake)
    assert rows_of(lake.response_quarantine.read(), "response_id") == [
        (None,),
        (1,),
        (2,),
    ]
    assert rows_of(lake.upload_quarantine.read(), "upload_id") == [(None,), (1,), (2,)]


def test_runs_in_same_second_share_path(spark):
    timestamps = [
        "2025-03-01T10:00:00.9Z",
        "2025-03-01T10:00:01Z",
        "2025-03-01T11:00:00+01:00",
    ]
    timestamps += ["unreadable", "unreadable too"]
    paths_df = runs.build_run_paths(
        make_bronze_df(
            spark, *[raw(extracted_at=timestamp) for timestamp in timestamps]
        )
    )
    expected_shared = [True, False, True, False, False]
    assert rows_of(paths_df, "extracted_at", "path_shared") == list(
        zip(timestamps, expected_shared)
    )


def test_top_coins_deduplicates_and_sorts_null_caps_last(spark):
    caps = [("a", None), ("c", 5), ("b", 1), ("b", 5), (None, 9), ("d", None)]
    bronze_df = make_bronze_df(
        spark, *[raw(coin, market_cap=cap) for coin, cap in caps]
    )
    top_coins = rows_of(get_top_coins(bronze_df, 3).drop("extracted_at"))
    assert top_coins == [(1, "b", 5), (2, "c", 5), (3, "a", None)]


def test_external_table_reflects_later_appends(spark, lake):
    table_name = f"bronze_{uuid4().hex}"
    storage.store_snapshots(make_bronze_df(spark, raw("a", 7)), lake.bronze)
    bronze_table = storage.register_external_table(lake.bronze, table_name)
    assert spark.table(table_name).count() == 1

    new_rows = [raw("", snapshot_date="2025-3-7"), raw(None, snapshot_date="2025")]
    storage.store_snapshots(make_bronze_df(spark, *new_rows), bronze_table)
    expected = [(None, None), ("", day(7)), ("a", day(7))]
    assert rows_of(spark.table(table_name), "coin_id", "dt") == expected
    columns = spark.catalog.listColumns(table_name)
    assert [
        column.name for column in columns if not column.isPartition
    ] == BRONZE_MARKETS.names


@pytest.fixture
def fragmented(spark, lake) -> Table:
    for price in range(4):
        rows = [raw(f"coin{i}", price=price) for i in range(40)] * 2
        storage.store_snapshots(
            make_bronze_df(spark, *rows, raw(snapshot_date="")), lake.bronze
        )
    return lake.bronze


def test_compaction_preserves_rows_and_respects_target_file_size(spark, fragmented):
    mtimes_before = get_parquet_mtimes(fragmented.path)
    compacted_table = Lake.scratch(spark).bronze
    small_files_table = Lake.scratch(spark).bronze

    report = rows_of(storage.compact(fragmented, compacted_table))
    assert report == [(None, 4, 1, 1, 4, 1), (day(1), 320, 1, 40, 4, 1)]
    assert rows_of(storage.compact(fragmented, small_files_table, 1))[-1][-2:] == (4, 4)
    assert_same_rows(compacted_table.read(), fragmented.read())
    assert get_parquet_mtimes(fragmented.path) == mtimes_before
    with pytest.raises(ValueError, match="already holds data"):
        storage.compact(fragmented, compacted_table)


def test_compaction_detects_data_corruption(spark, fragmented, monkeypatch):
    original_save = Table.save

    def save_corrupted(table, df, mode):
        original_save(table, df.replace("COIN7", "COIN8", "symbol"), mode)

    monkeypatch.setattr(Table, "save", save_corrupted)
    with pytest.raises(RuntimeError, match="does not hold the same rows"):
        storage.compact(fragmented, Lake.scratch(spark).bronze)
