"""Tests for dashboard and analytics queries on small inputs with hand-computed expected results.

``day(1)`` is a Saturday, so ``day(-4)`` and ``day(3)`` are Mondays.
"""

from itertools import accumulate
from math import exp, log, sqrt

from tests.comparing import assert_rows
from tests.rows import day, make_exchange_row, make_price_series, make_silver_row


def test_period_rollup_opens_on_first_day_even_if_total_is_null(answer):
    null_metrics = {
        "market_cap": None,
        "total_volume": None,
        "price_change_pct_24h": None,
    }
    history = [
        make_silver_row("a", 0, **null_metrics),
        make_silver_row("a", 1, 3.0),
        make_silver_row("a", 3, 1.0),
    ]
    history += [
        make_silver_row("b", 1, 2.0, price_change_pct_24h=7.0),
        make_silver_row("a", 2, 4.0),
    ]
    assert_rows(
        answer("market_period_rollup", market_history=history),
        ("month", day(-27), 1, 1, None, None, None, None, None, None),
        ("month", day(1), 3, 2, 5_000, 1_000, 5_000, 1_000, 1_000, 2.5),
        ("week", day(-4), 3, 2, None, 4_000, 5_000, 4_000, 900, 3.0),
        ("week", day(3), 1, 1, 1_000, 1_000, 1_000, 1_000, 100, 1.0),
    )


def test_cube_distinguishes_null_dimensions_from_subtotals(answer):
    rows = [
        ("a", 1, 10, 2.0),
        ("a", 2, 11, 0.0),
        ("b", 1, 250, -5.0),
        ("b", 0, 251, 7.0),
    ]
    history = [
        make_silver_row(
            coin, day_num, market_cap_rank=rank, price_change_pct_24h=change
        )
        for coin, day_num, rank, change in [*rows, ("c", 1, None, None)]
    ]
    cube_df = answer("dashboard_tier_cube", market_history=history)
    assert_rows(
        cube_df.filter(
            "IF(tier = 'all', direction = 'all', 'all' NOT IN (direction, month_label))"
        ),
        ("2025-02", "all", "all", 1, 1, 800, 7.0),
        ("2025-02", "rest", "up", 1, 1, 800, 7.0),
        ("2025-03", "all", "all", 4, 3, 3_200, -1.0),
        ("2025-03", "top10", "up", 1, 1, 800, 2.0),
        ("2025-03", "top250", "down", 1, 1, 800, -5.0),
        ("2025-03", "top50", "flat", 1, 1, 800, 0.0),
        ("2025-03", "unranked", "unknown", 1, 1, 800, None),
        ("all", "all", "all", 5, 3, 4_000, 1.0),
    )


def test_coverage_counts_distinct_exchanges_per_coin(answer):
    exchanges = [
        make_exchange_row("x", coin_ids=["a", "a", None, "A"], trust_score=6)
    ] * 2
    exchanges += [
        make_exchange_row("x", coin_ids=["a"], trust_score=7),
        make_exchange_row("w", coin_ids=None),
    ]
    exchanges += [
        make_exchange_row("y", coin_ids=["a"], trust_score=None),
        make_exchange_row(None, coin_ids=["a"]),
    ]
    exchanges += [
        make_exchange_row("z", volume=0.0, coin_ids=["a"]),
        make_exchange_row("x", 2, coin_ids=["a"]),
    ]
    history = [make_silver_row("a", 1, market_cap=None), make_silver_row("a", 2)]
    assert_rows(
        answer(
            "coin_exchange_coverage", bronze_exchanges=exchanges, market_history=history
        ),
        (day(1), "A", 1, 0, False, None),
        (day(1), "a", 2, 1, True, None),
        (day(2), "a", 1, 1, True, 8_000),
    )


def test_dominance_ranking_breaks_ties_by_id_and_uses_seven_day_lookback(answer):
    market_caps = [("b", 1, 5), ("a", 1, 5), ("c", 1, 0), ("c", 2, 1), ("d", 2, None)]
    market_caps += [("a", 8, 1), ("b", 8, 6), ("c", 8, 3)]
    history = [
        make_silver_row(coin, day_num, market_cap=cap)
        for coin, day_num, cap in market_caps
    ]
    assert_rows(
        answer("coin_dominance_ranking", market_history=history),
        (day(1), "a", 1, 50.0, 50.0, None),
        (day(1), "b", 2, 50.0, 100.0, None),
        (day(2), "c", 1, 100.0, 100.0, None),
        (day(8), "a", 3, 10.0, 100.0, -2),
        (day(8), "b", 1, 60.0, 60.0, 1),
        (day(8), "c", 2, 30.0, 90.0, None),
    )


def test_new_high_requires_ten_prices_in_prior_thirty_days(answer):
    coins = [("high", 1, 9.0, 1.0), ("low", 1, 7.0, -1.0)]
    coins += [("tie", 1, 8.0, 0.0), ("few", 0, 9.0, None)]
    history = []
    for coin, start_day, price, change in coins:
        history += [
            make_silver_row(coin, day_num)
            for day_num in range(start_day, start_day + 10)
        ]
        history += [make_silver_row(coin, 31, price, price_change_pct_24h=change)]
    breadth_df = answer(
        "market_breadth_daily",
        market_history=[*history, make_silver_row("high", 0, 99.0)],
    )
    assert_rows(
        breadth_df.filter("snapshot_date = '2025-03-31'"),
        (day(31), 1, 1, 1, 1, 41, 1, 1),
    )


def test_quintiles_break_ties_by_id_and_avoid_survivorship_bias(answer):
    momentum = {"b": 1.0, "c": 1.0, "a": 1.0, "d": 2.0, "e": 3.0, "f": 4.0, "g": None}
    history = [
        make_silver_row(coin, price_change_pct_30d=value)
        for coin, value in momentum.items()
    ]
    later_prices = [
        ("a", 8, 10.0),
        ("b", 8, 16.0),
        ("c", 8, 4.0),
        ("d", 9, 9.0),
        ("g", 8, 9.0),
    ]
    history += [
        make_silver_row(*row, price_change_pct_30d=None) for row in later_prices
    ]
    assert_rows(
        answer("momentum_quintile_returns", market_history=history),
        (day(1), 1, 2, 2, 62.5, 62.5),
        (day(1), 2, 1, 1, -50.0, -50.0),
        *[(day(1), quintile, 1, 0, None, None) for quintile in (3, 4, 5)],
    )


def test_turnover_compares_with_previous_snapshot_date(answer):
    ranks = [
        ("a", 1, 10),
        ("a", 4, 11),
        ("b", 1, 51),
        ("b", 4, 250),
        ("c", 1, None),
        ("d", 4, 251),
    ]
    history = [
        make_silver_row(coin, day_num, market_cap_rank=rank)
        for coin, day_num, rank in [*ranks, ("c", 5, 50)]
    ]
    assert_rows(
        answer("top_listing_turnover", market_history=history),
        (day(4), "absent", "rest", 1),
        (day(4), "top10", "top50", 1),
        (day(4), "top250", "top250", 1),
        (day(4), "unranked", "absent", 1),
        (day(5), "absent", "top50", 1),
        *[(day(5), tier, "absent", 1) for tier in ("rest", "top250", "top50")],
    )


def test_latest_state_does_not_forward_fill_nulls(answer):
    history = [
        make_silver_row("a", 1),
        make_silver_row("a", 5, 10.0, symbol=None, market_cap=None),
        make_silver_row("b", 4),
    ]
    assert_rows(
        answer("coin_latest_state", market_history=history),
        ("a", day(1), day(5), 2, None, "A", 10.0, None, 1, 25.0, True),
        ("b", day(4), day(4), 1, "B", "B", 8.0, 8_000, 1, 0.0, False),
    )


def test_weekly_candle_spans_year_boundary(answer):
    null_metrics = {"market_cap": None, "total_volume": None}
    history = [
        make_silver_row("a", -59, 2.0),
        make_silver_row("a", -58, 5.0, **null_metrics),
        make_silver_row("a", -54, 1.0),
    ]
    assert_rows(
        answer(
            "coin_weekly_candles",
            market_history=[*history, make_silver_row("a", -53, 3.0, **null_metrics)],
        ),
        ("a", day(-60), 2.0, 5.0, 1.0, 1.0, 3, 300, 1_500.0),
        ("a", day(-53), 3.0, 3.0, 3.0, 3.0, 1, None, None),
    )


def test_rolling_windows_count_calendar_days(answer):
    history = [
        *make_price_series("a", [1.0, 2.0, 1.0]),
        make_silver_row("a", 8, 6.0),
        make_silver_row("a", 32, 8.0),
    ]
    volatility = log(2) * sqrt(2 * 365)
    assert_rows(
        answer("coin_rolling_metrics", market_history=history),
        ("a", day(1), 1.0, 1.0, None, 0, None),
        ("a", day(2), 1.5, 1.5, log(2), 1, None),
        ("a", day(3), 4 / 3, 4 / 3, -log(2), 2, volatility),
        ("a", day(8), 3.0, 2.5, None, 2, volatility),
        ("a", day(32), 8.0, 5.0, None, 1, None),
    )


def test_spike_requires_three_times_baseline_of_ten_non_null_volumes(answer):
    volumes = {
        "exact": [0] * 5 + [20] * 5 + [30],
        "short": [10] * 10 + [29, None],
        "few": [None] + [10] * 9 + [99],
        "idle": [0] * 10 + [99],
    }
    history = [
        make_silver_row(coin, day_num, total_volume=volume, price_change_pct_24h=None)
        for coin, values in volumes.items()
        for day_num, volume in enumerate(values, 1)
    ]
    spikes_df = answer("volume_spikes", market_history=history)
    assert_rows(spikes_df, ("exact", day(11), 30, 10, 10.0, 3.0, None))


def test_dilution_uses_supply_cap_from_last_row_with_positive_supply(answer):
    rows = [
        ("a", 1, 100.0, 9.0, 9.0),
        ("a", 30, 150.0, 0.0, 100.0),
        ("a", 31, 0.0, 9.0, 9.0),
    ]
    rows += [
        ("a", 32, 50.0, 200.0, 100.0),
        ("b", 1, 10.0, None, 0.0),
        ("c", 1, None, 9.0, 9.0),
    ]
    history = [
        make_silver_row(
            coin,
            day_num,
            circulating_supply=supply,
            max_supply=max_supply,
            total_supply=total_supply,
        )
        for coin, day_num, supply, max_supply, total_supply in rows
    ]
    assert_rows(
        answer("supply_dilution_monthly", market_history=history),
        ("a", day(1), 100.0, 150.0, 1.5, 150.0, 800.0),
        ("a", day(32), 50.0, 50.0, 1.0, 25.0, 1_600.0),
        ("b", day(1), 10.0, 10.0, 1.0, None, None),
    )


def test_beta_requires_twenty_return_pairs_and_is_zero_for_constant_price(answer):
    def make_series_from_returns(coin_id, log_returns):
        return make_price_series(coin_id, map(exp, accumulate(log_returns, initial=0)))

    market_returns = [0.1, -0.2, 0.3, 0.0] * 5
    history = make_series_from_returns(
        "bitcoin", market_returns
    ) + make_series_from_returns(
        "mirror", [0.01 - 2 * log_return for log_return in market_returns]
    )
    history += make_series_from_returns("flat", [0] * 20) + make_series_from_returns(
        "young", market_returns[:19]
    )
    betas_df = answer("coin_beta", market_history=history)
    assert_rows(
        betas_df, ("flat", 20, 0.0, 0.0, None), ("mirror", 20, -2.0, 0.01, -1.0)
    )


def test_scd2_version_starts_on_attribute_change_but_not_date_gap(answer):
    symbols = {1: "A", 4: "A", 5: None, 6: None, 8: "A"}
    history = [
        make_silver_row(on=day_num, symbol=symbol)
        for day_num, symbol in symbols.items()
    ]
    assert_rows(
        answer(
            "coin_identity_history",
            market_history=[*history, make_silver_row(on=9, name="a")],
        ),
        ("a", 1, "A", "A", day(1), day(5), 2),
        ("a", 2, None, "A", day(5), day(8), 2),
        ("a", 3, "A", "A", day(8), day(9), 1),
        ("a", 4, "A", "a", day(9), None, 1),
    )
