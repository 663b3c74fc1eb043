"""Tests for CLI command output and exit codes."""

import json
from pathlib import Path
from uuid import uuid4

import pytest

from coinstrata.catalog import QUERIES
from coinstrata.cli import main
from coinstrata.sources.lake import Lake
from tests.comparing import rows_of
from tests.rows import (
    make_coin_payload,
    day,
    make_exchange_row,
    make_message,
    raw,
    make_response,
    make_silver_row,
    make_upload,
    write_parquet_file,
)

RUN_FILE = "coins_markets_20250301T100000Z.parquet"


@pytest.fixture
def run(lake, capsys):
    """Provide a helper that runs a lake command, checks its exit code and returns its report."""

    def run_command(command: str, *options: str, status: int = 0):
        assert main([command, "--lake", lake.root, *options]) == status
        return json.loads(capsys.readouterr().out or "null")

    return run_command


@pytest.fixture
def file_of(tmp_path):
    return lambda table, *rows: write_parquet_file(
        tmp_path / f"{uuid4().hex}.parquet", table, rows
    )


@pytest.mark.parametrize(
    "argv", [[], ["publish", "uploads"], ["gold", "--lake=x", "--date=x"]]
)
def test_invalid_usage_exits_with_code_2(argv):
    with pytest.raises(SystemExit, match="2"):
        main(argv)


def test_help_and_docs_list_all_queries(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["query", "--help"])
    docs_path = Path(__file__).parents[1] / "docs" / "queries.md"
    for text in (capsys.readouterr().out, docs_path.read_text(encoding="utf-8")):
        assert [name for name in QUERIES if name not in text] == []


def test_ingest_fails_if_all_rejected_or_any_rejected_in_strict_mode(
    run, lake, file_of
):
    def write_responses(first_id: int, *bodies):
        return file_of(
            "api_responses",
            *[make_response(*args) for args in enumerate(bodies, first_id)],
        )

    assert (
        run("ingest", "--responses", write_responses(0, []), status=1)[
            "refused_responses"
        ]
        == 1
    )
    report = run(
        "ingest",
        "--strict",
        "--responses",
        write_responses(1, [], [make_coin_payload()]),
        status=1,
    )
    assert (report["location"], report["rows_added"]) == (lake.bronze.path, 1)
    report = run("run", "--responses", write_responses(3, [], [make_coin_payload("b")]))
    assert report["transform"]["gold"]["performance"] == {
        "location": lake.performance.path,
        "rows": 2,
    }


def test_daily_job_fails_on_missing_input(run, tmp_path):
    assert run("daily", status=1) is None
    assert run("daily", "--bronze", str(tmp_path / "nowhere"), status=1) is None


def test_end_to_end_from_run_files_to_query_output(spark, run, lake, tmp_path):
    write_parquet_file(
        tmp_path / "landing" / RUN_FILE, "bronze_markets", [raw("a"), raw("bitcoin")]
    )
    assert run("load-files", str(tmp_path / "landing"))["rows_added"] == 2
    assert run("catch-up")["dates"] == ["2025-03-01"]
    assert run("daily", "--date", "today")["gold"]["overview"]["rows"] == 0
    assert [name for name, count in run("check", status=1).items() if count] == [
        "full_listing"
    ]

    target_lake = Lake(spark, str(tmp_path / "copy"))
    assert run("compact", "--into", target_lake.root)["row_count"] == 2
    assert (
        run("reprocess", "--into", target_lake.root)["location"]
        == target_lake.silver.path
    )

    output_path = str(tmp_path / "ranking")
    assert (
        main(
            [
                "query",
                "coin_dominance_ranking",
                "--data",
                lake.root,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert rows_of(spark.read.parquet(output_path), "dominance_pct") == [
        (50.0,),
        (50.0,),
    ]


def test_query_accepts_only_supported_options(spark, dirty_dir, tmp_path):
    def run_query(name: str, *options: str):
        output_path = str(tmp_path / uuid4().hex)
        exit_code = main(
            ["query", name, "--data", dirty_dir, "--output", output_path, *options]
        )
        return None if exit_code else spark.read.parquet(output_path)

    top_coins_df = run_query("top_coins_per_run", "--listing-size", "2")
    assert rows_of(top_coins_df.select("position").distinct()) == [(1,), (2,)]
    single_day_df = run_query(
        "bronze_date_range_scan", "--first", "2025-03-01", "--last", "2025-03-01"
    )
    assert rows_of(single_day_df.select("dt").distinct()) == [(day(1),)]
    overview_df = run_query("gold_market_overview_daily", "--btc-id", "unknown")
    assert overview_df.filter("btc_dominance_pct != 0").isEmpty()
    assert run_query("coin_beta", "--listing-size", "2") is None


def test_release_cluster_and_archive_commands(run, tmp_path):
    write_parquet_file(
        tmp_path / "landing" / RUN_FILE,
        "bronze_markets",
        [raw("a"), raw("b"), raw("c")],
    )
    run("load-files", str(tmp_path / "landing"))
    run("daily")
    assert run("release")["performance"]["rows"] == 3
    assert (
        run("cluster", "--into", str(tmp_path / "sorted"), "--rows-per-file", "2")[
            "files"
        ]
        == 2
    )
    archive_path = str(tmp_path / "archive")
    assert run("archive", "--into", archive_path, "--before", "today")["archived"] == [
        "2025-03-01"
    ]
    reprocess_report = run("reprocess", "--into", str(tmp_path / "new"))
    assert reprocess_report["rows_added"] == 3


def test_late_arriving_file_adds_rows_to_archived_date(run, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    write_parquet_file(landing_dir / RUN_FILE, "bronze_markets", [raw("a"), raw("b")])
    run("load-files", str(landing_dir))
    run("catch-up")
    for path_variant in ("archive", "./archive/"):
        run("archive", "--into", f"{tmp_path}/{path_variant}", "--before", "today")

    write_parquet_file(
        landing_dir / RUN_FILE.replace("T10", "T11"), "bronze_markets", [raw("late")]
    )
    run("load-files", str(landing_dir))
    run("backfill", "--first", "2025-03-01", "--last", "2025-03-01")
    assert rows_of(lake.silver.read().select("coin_id")) == [("a",), ("b",), ("late",)]
    for job in ("catch-up", "daily"):
        run(job)
        assert rows_of(lake.quality_report.read().select("rows_loaded")) == [(3,)]


def test_registered_tables_reflect_daily_job_updates(spark, run, file_of):
    def get_daily_coin_counts():
        return rows_of(
            spark.sql("SELECT num_coins FROM market.gold_market_overview_daily")
        )

    run("daily", "--bronze", file_of("bronze_markets", raw("a")))
    run("declare", status=1)
    run("declare", "--database", "market", status=1)
    spark.sql("CREATE DATABASE market")
    assert "market.silver_coins_markets" in run("declare", "--database", "market")
    assert get_daily_coin_counts() == [(1,)]

    next_batch_path = file_of("bronze_markets", raw("b"), raw("b", 2))
    run("daily", "--bronze", next_batch_path, "--database", "market")
    assert get_daily_coin_counts() == [(1,), (2,)]
    assert spark.table("market.silver_quality_report").count() == 2


def test_correct_and_backfill_imported_history(run, lake, file_of):
    assert (
        run(
            "import-history",
            file_of("market_history", make_silver_row(), make_silver_row(on=2)),
        )["rows"]
        == 2
    )
    assert run("gold")["overview"]["rows"] == 2
    rerun_row = raw(price=9.0, extracted_at="2025-03-01T18:00:00Z")
    bronze_args = ["--bronze", file_of("bronze_markets", rerun_row, raw("b", 2))]
    assert (
        run("correct", *bronze_args, "--date", "2025-03-01")["silver"]["updated"] == 1
    )
    assert run("correct", *bronze_args)["gold"]["overview"]["rows"] == 1
    report = run(
        "backfill", *bronze_args, "--first", "2025-03-02", "--last", "2025-03-09"
    )
    assert report["silver"] == {"location": lake.silver.path, "rows": 1}
    performance = rows_of(
        lake.performance.read(), "snapshot_date", "coin_id", "current_price"
    )
    assert performance == [(day(1), "a", 9.0), (day(2), "b", 8.0)]


def test_publish_exchanges_and_stream_commands(run, lake, file_of):
    uploads_path = file_of(
        "bronze_uploads", make_upload(1, RUN_FILE), make_upload(2, "notes.txt")
    )
    expected_report = {
        "location": lake.published_objects.path,
        "bad_name": 1,
        "published": 1,
    }
    assert run("publish", uploads_path) == expected_report
    assert (
        run("exchanges", file_of("bronze_exchanges", make_exchange_row()))["overview"][
            "rows"
        ]
        == 1
    )
    run(
        "stream",
        "messages",
        "--source",
        file_of("push_quotes", make_message(1), make_message(1)),
    )
    assert lake.push_quotes.read().count() == 1
