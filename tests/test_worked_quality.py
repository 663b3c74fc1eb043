"""Tests for data quality reports on small inputs with hand-computed expected results."""

from tests.comparing import assert_rows
from tests.rows import (
    make_timestamp,
    make_coin_payload,
    day,
    raw,
    make_response,
    make_silver_row,
    make_upload,
)


def test_field_drift_counts_top_level_keys_by_json_type(answer):
    payloads = [
        make_coin_payload(ath="1", roi={"ath": 1}),
        make_coin_payload(ath=None, Ath=[1]),
    ]
    payloads += [make_coin_payload(without=["ath"])] * 2
    responses = [
        make_response(1, payloads),
        make_response(2, [make_coin_payload(ath=True)], fetched_at=make_timestamp(2)),
    ]
    responses += [
        make_response(3, payloads, http_status=500),
        make_response(4, [*payloads, 7]),
    ]
    assert_rows(
        answer("response_field_drift", api_responses=responses).filter(
            "field IN ('ath', 'Ath', 'roi')"
        ),
        (day(1), "Ath", "array", 1, False),
        (day(1), "ath", "absent", 2, True),
        (day(1), "ath", "null", 1, True),
        (day(1), "ath", "string", 1, True),
        (day(1), "roi", "object", 1, False),
        (day(2), "ath", "boolean", 1, True),
    )


def test_coercion_audit_assigns_one_outcome_per_value(answer):
    values = [
        None,
        2,
        2.5,
        True,
        " -1e3 ",
        "0.5",
        "3.0000000000000000000001",
        "",
        "7d",
        [1],
    ]
    payloads = [make_coin_payload(market_cap=value, ath=value) for value in values] + [
        {}
    ]
    audit_df = answer(
        "numeric_coercion_audit", api_responses=[make_response(1, payloads)]
    )
    assert_rows(
        audit_df.filter("field IN ('ath', 'max_supply', 'market_cap')"),
        ("ath", 2, 2, 1, 3, 3, 0),
        ("market_cap", 2, 2, 1, 3, 3, 3),
        ("max_supply", 11, 0, 0, 0, 0, 0),
    )


def test_duplicates_sort_by_parsed_timestamp_with_unparseable_first(answer):
    rows = [raw(price=5.0)] * 2 + [raw(price=6.0), raw(price=7.0, extracted_at="never")]
    rows += [
        raw(
            price=9.0,
            extracted_at="2025-03-01T11:00:00+02:00",
            snapshot_date="2025-3-1",
        )
    ]
    rows += [raw("b"), raw("b", price=0.0), raw("A"), raw(None), raw(None)]
    duplicates_df = answer("bronze_duplicate_keys", bronze_markets=rows)
    assert_rows(duplicates_df, ("a", day(1), 5, 4, 3, 5.0, 9.0, 7.0, 6.0))


def test_reconciliation_marks_key_outdated_only_for_strictly_later_run(answer):
    bronze_rows = [
        raw("new"),
        raw("new"),
        raw("same"),
        raw("invalid", price=None),
        raw("untimed"),
    ]
    bronze_rows += [
        raw("later", extracted_at="2025-03-01T10:00:00.000001Z"),
        raw("a", 2),
    ]
    bronze_rows += [raw("neither", extracted_at="never")]
    history = [make_silver_row(coin) for coin in ("same", "later", "invalid")] + [
        make_silver_row("a", 3)
    ]
    history += [
        make_silver_row(coin, extracted_at=None) for coin in ("untimed", "neither")
    ]
    assert_rows(
        answer(
            "bronze_silver_reconciliation",
            bronze_markets=bronze_rows,
            market_history=history,
        ),
        (day(1), 1, 1, 2, 2),
        (day(2), 1, 0, 0, 0),
        (day(3), 0, 1, 0, 0),
    )


def test_upload_is_late_when_delay_exceeds_thirty_minutes(answer):
    file_names = [
        f"coins_markets_2025030{day_num}T100000Z.parquet" for day_num in range(1, 5)
    ]
    bronze_rows = [raw(on=day_num) for day_num in (1, 2, 3)]
    bronze_rows += [raw(None, extracted_at="2025-03-01T11:00:00.9+01:00")]
    uploads = [
        make_upload(1, f"x/{file_names[0]}", requested_at=make_timestamp(1, 10, 30)),
        make_upload(40, file_names[0]),
    ]
    uploads += [
        make_upload(3, file_names[1], requested_at=make_timestamp(2, 10, 30, 0.5)),
        make_upload(4, file_names[3]),
    ]
    uploads += [
        make_upload(5, file_names[2], size_bytes=None),
        make_upload(6, f"{file_names[2]}.bak"),
    ]
    assert_rows(
        answer(
            "upload_reconciliation", bronze_markets=bronze_rows, bronze_uploads=uploads
        ),
        (file_names[0], 2, 2, make_timestamp(1, 10, 30), "on_time"),
        (file_names[1], 1, 1, make_timestamp(2, 10, 30, 0.5), "late"),
        (file_names[2], 1, 0, None, "not_logged"),
        (file_names[3], 0, 1, make_timestamp(1, 10, 4), "no_rows"),
    )


def test_calendar_fills_missing_dates_and_measures_gaps_from_day_boundaries(answer):
    run_outcomes = [(1, "failed"), (1, "succeeded"), (3, "cancelled")]
    runs = [
        {"started_at": make_timestamp(day_num, 10, 30), "outcome": outcome}
        for day_num, outcome in run_outcomes
    ]
    timestamps = ["2025-03-01T12:00:00+02:00", "2025-03-01T22:00:00.9Z", "never"]
    bronze_rows = [
        raw(on=1),
        raw(on=3),
        raw(on=4),
        *[raw(None, extracted_at=ts) for ts in timestamps],
    ]
    assert_rows(
        answer("ingestion_calendar", bronze_markets=bronze_rows, transform_runs=runs),
        (day(1), 3, 2, 12 * 3_600, 2, 1, "ok"),
        (day(2), 0, 0, 86_400, 0, 0, "no_data"),
        (day(3), 1, 1, 14 * 3_600, 1, 0, "not_transformed"),
    )


def test_freshness_flags_quotes_older_than_one_hour_and_includes_negative_ages(answer):
    times = ["10:00:30", "10:00:00", "09:00:00", "08:59:59.5"]
    bronze_rows = [raw(last_updated=f"2025-03-01T{time}Z") for time in times]
    bronze_rows += [
        raw(None, last_updated="?", snapshot_date="2025-3-1"),
        raw(on=2, last_updated=None),
    ]
    assert_rows(
        answer(
            "quote_freshness_daily",
            bronze_markets=[*bronze_rows, raw(snapshot_date="?")],
        ),
        (day(1), 5, 1, 1, 1, 1_800.0, 3_600.5),
        (day(2), 1, 1, 0, 0, None, None),
    )


def test_consistency_checks_allow_boundary_values_and_nulls(answer):
    history = [
        make_silver_row(
            "edge",
            high_24h=8.0,
            low_24h=8.0,
            ath=8.0,
            atl=8.0,
            circulating_supply=1_050.0,
        ),
        make_silver_row(
            "unknown",
            high_24h=None,
            low_24h=9.0,
            ath=None,
            total_supply=None,
            market_cap=0,
        ),
        make_silver_row("a", high_24h=5.0, low_24h=6.0, circulating_supply=1_051.0),
        make_silver_row(
            "b", high_24h=7.0, atl=9.0, ath=None, total_supply=999.0, max_supply=999.0
        ),
    ]
    assert_rows(
        answer("quote_consistency_checks", market_history=history).drop(
            "snapshot_date"
        ),
        ("a", "cap_mismatch"),
        ("a", "range_swapped"),
        ("b", "price_outside_range"),
        ("b", "price_outside_records"),
        ("b", "supply_above_max"),
        ("b", "supply_above_total"),
    )


def test_reported_changes_are_compared_over_exact_horizons(answer):
    history = [
        make_silver_row(on=1, price=8.0),
        make_silver_row(on=2, price=10.0, price_change_pct_24h=20.0),
    ]
    history += [
        make_silver_row(on=8, price=4.0, price_change_pct_7d=-55.5),
        make_silver_row("b", 3),
        make_silver_row("b", 5),
    ]
    history += [make_silver_row(on=31, price=16.0, price_change_pct_30d=None)]
    assert_rows(
        answer("reported_change_audit", market_history=history),
        ("a", day(2), 1, 25.0, 20.0, False),
        ("a", day(8), 7, -50.0, -55.5, True),
        ("a", day(31), 30, 100.0, None, None),
    )


def test_symbols_collide_after_trimming_spaces_only(answer):
    coins = [
        ("a", "X", None),
        ("c", " X", 5),
        ("b", "X ", 5),
        ("d", "x", 9),
        ("e", "\tX", 9),
    ]
    coins += [
        ("g", "Y", None),
        ("f", "Y", None),
        ("h", " ", 1),
        ("i", "", 1),
        ("j", None, 1),
    ]
    history = [
        make_silver_row(coin, symbol=symbol, market_cap=cap)
        for coin, symbol, cap in coins
    ]
    assert_rows(
        answer(
            "symbol_collisions",
            market_history=[*history, make_silver_row("a", 2, symbol="X")],
        ),
        (day(1), "X", 3, "b", 10),
        (day(1), "Y", 2, "f", None),
    )
