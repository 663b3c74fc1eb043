"""Tests for streaming jobs on small inputs with hand-computed expected results."""

from tests.comparing import assert_rows
from tests.rows import (
    make_timestamp,
    make_coin_payload,
    day,
    make_message,
    raw,
    make_response,
)


def test_ingestion_totals_include_days_with_only_rejected_responses(answer):
    prices = [("a", True), ("a", "2"), ("A", False), ("b", "n/a"), (None, 1)]
    payloads = [make_coin_payload(coin, current_price=price) for coin, price in prices]
    responses = [
        make_response(1, payloads, fetched_at=make_timestamp(2, seconds=-0.5)),
        make_response(2, []),
    ]
    responses += [
        make_response(3, payloads, fetched_at=make_timestamp(2), http_status=None)
    ]
    totals_df = answer("stream_ingest_responses", api_responses=responses)
    assert_rows(totals_df, (day(1), 1, 1, 5, 2, 3), (day(2), 0, 1, 0, 0, 0))


def test_live_quality_report_groups_by_raw_date_string(answer):
    bronze_rows = [raw("a"), raw("a"), raw(None, price=-1.0), raw("A", price=0.0)]
    bronze_rows += [raw(snapshot_date="2025-3-1"), raw(price=None, snapshot_date="?")]
    assert_rows(
        answer("stream_quality_report", bronze_markets=bronze_rows),
        ("2025-03-01", day(1), 4, 2, 2, -1.0, 8.0),
        ("2025-3-1", day(1), 1, 0, 0, 8.0, 8.0),
        ("?", None, 1, 1, 0, None, None),
    )


def test_live_overview_uses_latest_valid_row_per_coin(answer):
    later_extraction = {"extracted_at": "2025-03-01T10:00:00.5Z"}
    bronze_rows = [
        raw("bitcoin", 1, 9.0),
        raw("bitcoin", 1, 6.0, price_change_pct_24h=None, **later_extraction),
    ]
    bronze_rows += [
        raw("a", 1, 1.0),
        raw("a", 1, 2.0),
        raw("a", 1, 0.0, **later_extraction),
    ]
    bronze_rows += [
        raw("a", 1, 7.0, last_updated="?"),
        raw("ethereum", 2, market_cap=0),
    ]
    assert_rows(
        answer("stream_gold_overview", bronze_markets=bronze_rows),
        (day(1), 8_000, 800, 2, 75.0, 0.0, 1.0),
        (day(2), 0, 800, 1, None, None, 1.0),
    )


def test_messages_are_deduplicated_and_tagged_with_first_validation_error(answer):
    messages = [
        make_message(1),
        make_message(2),
        make_message(3, price=0.0, coin_id=None),
    ]
    messages += [
        make_message(4, price=None, last_updated=None),
        make_message(5, -2, last_updated=None),
    ]
    assert_rows(
        answer("stream_push_ingest", push_quotes=messages * 2).select(
            "message_id", "dt", "status"
        ),
        (1, day(1), "stored"),
        (2, day(1), "stored"),
        (3, day(1), "null_coin_id"),
        (4, day(1), "bad_price"),
        (5, day(0), "no_time"),
    )


def test_hourly_candle_breaks_ties_by_message_id_and_excludes_window_end(answer):
    messages = [
        make_message(2, 0, 9.0),
        make_message(1, 0, 5.0),
        make_message(4, 59, 6.0),
        make_message(3, 59, 2.0),
    ]
    messages += [
        make_message(1, 0, 5.0),
        make_message(5, 60, 7.0),
        make_message(6, 30, 0.0),
    ]
    assert_rows(
        answer("stream_hourly_candles", push_quotes=messages),
        ("a", make_timestamp(1), 5.0, 9.0, 2.0, 6.0, 4),
        ("a", make_timestamp(1, 1), 7.0, 7.0, 7.0, 7.0, 1),
    )


def test_quote_falls_in_four_end_exclusive_sliding_windows(answer):
    messages = [make_message(1, 0, 10.0), make_message(4, 9, -1.0)]
    messages += [make_message(3, 360, 4.0), make_message(2, 360, 5.0)]
    assert_rows(
        answer("stream_rolling_24h_range", push_quotes=messages),
        ("a", make_timestamp(1, -18), 10.0, 10.0, 10.0, 0.0),
        *[
            ("a", make_timestamp(1, hours), 10.0, 4.0, 4.0, 150.0)
            for hours in (-12, -6, 0)
        ],
        ("a", make_timestamp(1, 6), 5.0, 4.0, 4.0, 25.0),
    )
