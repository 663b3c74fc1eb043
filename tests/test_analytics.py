"""Tests for the analytics queries, using small datasets that can be verified by hand."""

import numpy as np
import pandas as pd
from pytest import approx

from coinstrata.analytics import (
    correlations,
    feed,
    indices,
    listings,
    prices,
    structure,
    trend,
)
from tests.comparing import rows_of
from tests.rows import (
    make_timestamp,
    make_bronze_df,
    day,
    make_history_df,
    make_message,
    raw,
    make_price_series,
    make_silver_row,
    make_input_df,
)


def test_max_drawdown_and_recovery_date(spark):
    rows = make_price_series(
        "a", [8.0, 8.0, 2.0, 4.0, 8.0, 16.0, 4.0]
    ) + make_price_series("rising", [1.0, 1.0, 2.0])
    assert rows_of(prices.compute_max_drawdown(make_history_df(spark, *rows))) == [
        ("a", 75.0, day(1), day(3), day(5)),
        ("rising", 0.0, None, None, None),
    ]


def test_fills_gaps_only_within_coin_date_range(spark):
    filled_df = prices.fill_price_gaps(
        make_history_df(spark, *make_price_series("a", [None, 1.0, None, 2.0, None]))
    )
    expected = [(day(2), 1.0, 1.0, 0), (day(3), 1.0, 1.5, 1), (day(4), 2.0, 2.0, 0)]
    assert rows_of(filled_df.drop("coin_id")) == expected


def test_trend_indicators_use_row_based_periods(spark):
    rows = make_price_series("a", [13.0, 13.0, None, 26.0, 13.0]) + make_price_series(
        "once", [5.0]
    )
    indicators = rows_of(
        trend.compute_trend_indicators(make_history_df(spark, *rows)).drop("ema_26")
    )
    assert [row[2:] for row in indicators] == [
        (13.0, None),
        (13.0, None),
        approx((15.0, 100.0)),
        approx((15 - 4 / 13, 100 * 13 / 27)),
        (5.0, None),
    ]


def test_market_concentration_excludes_zero_and_null_caps(spark):
    rows = [
        make_silver_row(coin, market_cap=cap)
        for coin, cap in zip("abcdef", [5, 5, 20, 70, 0, None])
    ]
    [(_, *metrics)] = rows_of(
        structure.compute_market_concentration(make_history_df(spark, *rows))
    )
    assert metrics == approx([4, 0.535, 1.0, 2, 0.525, 12.5])


def test_attribution_decomposes_total_market_cap_change(spark):
    rows = [
        make_silver_row("stays", 1, 1.0),
        make_silver_row("stays", 3, 2.0, market_cap=2_500),
    ]
    rows += [make_silver_row("leaves", 1, 4.0), make_silver_row("enters", 3, 8.0)]
    attribution = rows_of(
        structure.compute_cap_change_attribution(make_history_df(spark, *rows))
    )
    assert attribution == [(day(3), day(1), 5_500, 8_000, 4_000, 1_000.0, 500.0)]


def test_index_constituents_are_top_coins_from_previous_snapshot(spark):
    rows = (
        make_price_series("a", [3.0, 6.0, 3.0])
        + make_price_series("b", [1.0, 1.0, 9.0])
        + make_price_series("c", [0.5, 2.0])
    )
    assert rows_of(
        indices.compute_price_index(make_history_df(spark, *rows), size=2)
    ) == [
        (day(1), 0, 1.0, 100.0),
        (day(2), 2, 1.75, 175.0),
        (day(3), 1, 0.5, 87.5),
    ]


def test_weight_capping_cascades_after_redistribution(spark):
    rows = [
        make_silver_row(coin, market_cap=cap)
        for coin, cap in zip("abcde", [80, 12, 4, 2, 2])
    ]
    history_df = make_history_df(
        spark, *rows, make_silver_row("a", 2, 9.0), make_silver_row("b", 2, 1.0)
    )
    weights = [
        row[-1]
        for row in rows_of(indices.compute_capped_weights(history_df, limit=0.3))
    ]
    assert weights == approx([0.3, 0.3, 0.2, 0.1, 0.1, 0.5, 0.5])


def test_missing_snapshot_does_not_split_listing_spells(spark):
    rows = make_price_series("a", [1.0, None, 1.0, None, 1.0]) + make_price_series(
        "b", [1.0, None, 1.0, 1.0]
    )
    assert rows_of(
        listings.compute_listing_spells(make_history_df(spark, *rows)).drop("best_rank")
    ) == [
        ("a", 1, day(1), day(3), 2, False),
        ("a", 2, day(5), day(5), 1, True),
        ("b", 1, day(1), day(4), 3, False),
    ]


def test_lineage_groups_link_shared_labels_transitively(spark):
    labels = [
        ("z", "OLD", "Émile"),
        ("m", " old", "émile "),
        ("m", "NEW", "N"),
        ("a", "new", "n"),
    ]
    labels += [("blank", " ", "n"), ("unnamed", " ", "n")]
    rows = [
        make_silver_row(coin, day_number, symbol=symbol, name=name)
        for day_number, (coin, symbol, name) in enumerate(labels)
    ]
    assert rows_of(
        listings.compute_lineage_groups(make_history_df(spark, *rows)).drop(
            "first_date"
        )
    ) == [
        ("a", "z", 3),
        ("blank", "blank", 1),
        ("m", "z", 3),
        ("unnamed", "unnamed", 1),
        ("z", "z", 3),
    ]


def test_blockwise_correlation_matrix_matches_pandas(spark):
    rng = np.random.default_rng(1)
    prices_pdf = pd.DataFrame(
        rng.lognormal(size=(30, 2 * correlations.COINS_PER_BLOCK + 2))
    )
    prices_pdf = prices_pdf.mask(rng.random(prices_pdf.shape) < 0.08).rename(
        columns="c{:03}".format
    )
    prices_pdf["constant"] = 2.0
    rows = [
        make_silver_row(coin, day_number, price)
        for (day_number, coin), price in prices_pdf.stack().dropna().items()
    ]

    listed_prices = prices_pdf.loc[:, prices_pdf.iloc[-1].notna()]
    returns = np.log(listed_prices / listed_prices.shift())
    overlap_counts = returns.notna().astype(int).T @ returns.notna()
    pairs = [
        pair
        for pair, days in overlap_counts.stack().items()
        if pair[0] < pair[1] and days >= 20
    ]

    matrix = correlations.compute_listing_correlations(
        make_history_df(spark, *rows)
    ).toPandas()
    matrix = matrix.set_index(["coin_a", "coin_b"]).sort_index()
    assert list(matrix.index) == pairs
    np.testing.assert_allclose(
        matrix["correlation"], returns.corr().unstack()[pairs], atol=1e-9
    )


def test_asof_join_matches_quote_to_latest_run_within_24_hours(spark):
    minutes = [599, 600, 600 + 1_440, 601 + 1_440]
    messages_df = make_input_df(
        spark, "push_quotes", [make_message(minute, minute) for minute in minutes] * 2
    )
    bronze_df = make_bronze_df(
        spark, raw(price=2.0), raw(price=4.0), raw("b", 2), raw(on=2, price=0.0)
    )
    joined_df = feed.join_latest_run_asof(messages_df, bronze_df)
    matches = [
        row[1:]
        for row in rows_of(joined_df, "message_id", "snapshot_at", "price_ratio")
    ]
    assert matches == [
        (None, None),
        (make_timestamp(1, 10), 2.0),
        (make_timestamp(1, 10), 2.0),
        (None, None),
    ]
