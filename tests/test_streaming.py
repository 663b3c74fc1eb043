"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from coinstrata.bronze.ingest import ingestion_totals
from coinstrata.catalog import STREAMS
from coinstrata.sources.inputs import read_input, stream_table
from coinstrata.sources.lake import Lake
from tests.comparing import assert_same_rows, get_parquet_mtimes, rows_of, run_sql
from tests.dirty_tables import generate_dirty_tables
from tests.failures import stopped_at_write
from tests.rows import (
    make_timestamp,
    day,
    make_history_df,
    make_message,
    raw,
    make_silver_row,
    write_parquet_file,
)


class StreamHarness:
    """Writes test files to a source directory and runs a streaming job over them."""

    def __init__(self, lake: Lake, job: str) -> None:
        self.lake = lake
        self.table, self.start = STREAMS[job]
        self.folder = Path(lake.root).with_name("arrivals")
        self.files = 0

    def deliver(self, *rows: dict) -> str:
        self.files += 1
        return write_parquet_file(
            self.folder / f"{self.files}.parquet", self.table, rows
        )

    def stream(self):
        return stream_table(
            self.lake.spark, str(self.folder), self.table, files_per_batch=1
        )

    def run(self, *rows: dict) -> None:
        """Write the rows to a source file and run the job until all pending files are processed."""
        self.deliver(*rows)
        self.start(self.stream(), self.lake).awaitTermination()


# Per job: SQL definition, output, and the path suffix whose write triggers the injected failure.
JOBS = {
    "ingestion": ("stream_ingest_responses", ingestion_totals, "coins_markets"),
    "quality-report": ("stream_quality_report", "live_quality_report", "seen_coins"),
    "overview": ("stream_gold_overview", "live_overview", "newest_quotes"),
    "latest-quotes": ("stream_latest_quote", "latest_quotes", "latest_quotes"),
    "enriched-quotes": (
        "stream_change_since_snapshot",
        "enriched_quotes",
        "enriched_quotes",
    ),
    "hourly-candles": ("stream_hourly_candles", "hourly_candles", "quotes"),
    "rolling-ranges": ("stream_rolling_24h_range", "rolling_ranges", "rolling_ranges"),
    "price-alerts": ("stream_price_jump_alerts", "price_alerts", "rows"),
    "feed-sessions": ("stream_feed_sessions", "feed_sessions", "feed_sessions"),
    "messages": (
        "stream_push_ingest",
        lambda lake: lake.push_quotes.read().union(lake.push_quarantine.read()),
        "bronze/push_quotes",
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_output_matches_sql_after_out_of_order_batches_and_restart(
    spark, lake, dirty_dir, job
):
    definition, output, failure_path_suffix = JOBS[job]
    if job == "enriched-quotes":
        lake.silver.append(read_input(spark, dirty_dir, "market_history"))
    harness = StreamHarness(lake, job)
    rows = generate_dirty_tables()[harness.table]

    harness.run(*rows[0::3])
    with stopped_at_write(1, failure_path_suffix, done=True):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            harness.run(*rows[1::3])
    harness.run(*rows[2::3])

    expected = run_sql(definition, dirty_dir)
    actual_df = output(lake) if callable(output) else getattr(lake, output).read()
    assert_same_rows(actual_df.select(*expected.column_names), expected)


def test_silver_keeps_first_write_per_key_and_replay_is_idempotent(spark, lake):
    lake.silver.append(make_history_df(spark, make_silver_row("a", price=1.0)))
    harness = StreamHarness(lake, "silver")
    later_extraction = {"extracted_at": "2025-03-01T18:00:00Z"}
    with stopped_at_write(1, done=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        harness.run(raw("a", price=2.0, **later_extraction), raw("b", price=2.0))
    harness.run(raw("b", price=3.0, **later_extraction), raw("c", -900, 3.0))

    expected = [("a", day(1), 1.0), ("b", day(1), 2.0), ("c", day(-900), 3.0)]
    assert (
        rows_of(lake.silver.read(), "coin_id", "snapshot_date", "current_price")
        == expected
    )


def test_file_with_old_mtime_is_processed(lake):
    harness = StreamHarness(lake, "silver")
    harness.run(raw("a"))
    one_year_ago = time.time() - 365 * 86_400
    os.utime(harness.deliver(raw("b")), (one_year_ago, one_year_ago))
    harness.run()
    assert rows_of(lake.silver.read(), "coin_id") == [("a",), ("b",)]


def test_query_stays_active_with_trigger_interval(lake):
    harness = StreamHarness(lake, "latest-quotes")
    harness.deliver(make_message(1, 10), make_message(2, 10, market_cap=None))
    query = harness.start(harness.stream(), lake, "100 milliseconds")
    try:
        query.processAllAvailable()
        harness.deliver(make_message(3, 5), make_message(4, 5, coin_id="b"))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    latest_rows = rows_of(
        lake.latest_quotes.read(), "coin_id", "message_id", "market_cap"
    )
    assert latest_rows == [("a", 2, None), ("b", 4, 8_000)]


def test_quote_joins_latest_prior_snapshot_regardless_of_age(spark, lake):
    history = [make_silver_row("a", day_num) for day_num in (-400, -300, 0, 1)] + [
        make_silver_row("gone", -300)
    ]
    lake.silver.append(make_history_df(spark, *history))
    harness = StreamHarness(lake, "enriched-quotes")
    harness.deliver(make_message(1), make_message(2, coin_id="gone"))
    harness.run(
        make_message(3, last_updated=make_timestamp(-300)),
        make_message(4, last_updated=make_timestamp(-400)),
    )
    enriched_rows = rows_of(lake.enriched_quotes.read(), "message_id", "snapshot_date")
    assert enriched_rows == [(1, day(0)), (2, day(-300)), (3, day(-400)), (4, None)]


def test_late_quote_merges_sessions_across_midnight(lake):
    def read_sessions():
        return rows_of(
            lake.feed_sessions.read(), "session_start", "last_quote_at", "quote_count"
        )

    harness = StreamHarness(lake, "feed-sessions")
    before_midnight = make_timestamp(1, 0, -30)
    after_midnight = make_timestamp(1, 0, 30)
    harness.run(make_message(1, -30), make_message(2, 30))
    assert read_sessions() == [
        (before_midnight, before_midnight, 1),
        (after_midnight, after_midnight, 1),
    ]
    harness.run(make_message(3, 0), make_message(2, 30))
    assert read_sessions() == [(before_midnight, after_midnight, 3)]


def test_late_quote_retracts_next_day_alert(lake):
    harness = StreamHarness(lake, "price-alerts")
    harness.run(
        make_message(1, -50, 100.0),
        make_message(2, 10, 108.0),
        make_message(3, 71, 200.0),
    )
    assert rows_of(lake.price_alerts.read(), "message_id", "previous_message_id") == [
        (2, 1)
    ]
    harness.run(make_message(4, -1, 104.0))
    assert lake.price_alerts.read().isEmpty()


@pytest.mark.parametrize(
    "job", ["feed-sessions", "hourly-candles", "price-alerts", "latest-quotes"]
)
def test_late_quote_reads_and_rewrites_only_affected_partitions(lake, job):
    harness = StreamHarness(lake, job)
    table = getattr(lake, JOBS[job][1])
    event_times = [
        make_timestamp(day_num, hours)
        for day_num in range(1, 31)
        for hours in (12, 12.5)
    ] + [make_timestamp(2, 5), make_timestamp(2, 20)]
    harness.run(
        *[
            make_message(i, 0, i + 1.0, coin_id=f"c{ts.day}", last_updated=ts)
            for i, ts in enumerate(event_times)
        ]
    )
    mtimes_before = get_parquet_mtimes(table.path)
    affected_partition = f"hour={int(make_timestamp(2, 12).timestamp()) // 3_600}"
    for path in Path(lake.root).glob("streams/*/quotes/*/*/*.parquet"):
        if path.parent.name != affected_partition:
            # Corrupt the quote log's other hourly partitions so the batch fails if it reads them.
            path.write_bytes(b"not Parquet")

    harness.run(
        make_message(99, coin_id="newcomer", last_updated=make_timestamp(2, 12, 10))
    )
    changed_files = mtimes_before.items() ^ get_parquet_mtimes(table.path).items()
    changed_partitions = {path.partition("/")[0] for path, _ in changed_files}
    assert changed_partitions == {f"dt={day(2)}"}


def test_late_silver_row_is_visible_to_next_batch(spark, lake):
    lake.silver.append(make_history_df(spark, make_silver_row("a", -100, 1.0)))
    harness = StreamHarness(lake, "enriched-quotes")
    harness.deliver(make_message(1))
    query = harness.start(harness.stream(), lake, "100 milliseconds")
    try:
        query.processAllAvailable()
        lake.silver.append(make_history_df(spark, make_silver_row("a", -50, 2.0)))
        harness.deliver(make_message(2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(lake.enriched_quotes.read(), "message_id", "snapshot_price") == [
        (1, 1),
        (2, 2),
    ]
