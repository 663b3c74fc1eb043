"""Tests for the Gold tables, using small datasets that can be verified by hand."""

from coinstrata.gold import dashboard, exchanges
from coinstrata.gold.overview import build_hourly_overview, build_market_overview
from coinstrata.gold.performance import coin_performance
from coinstrata.gold.tables import refresh_gold
from tests.comparing import get_parquet_mtimes, rows_of
from tests.rows import (
    make_timestamp,
    make_bronze_df,
    day,
    make_exchange_row,
    make_history_df,
    raw,
    make_silver_row,
    make_input_df,
)

TOP_MOVER_COLUMNS = [
    "top_gainer_symbol",
    "top_gainer_pct_24h",
    "top_loser_symbol",
    "top_loser_pct_24h",
]


def test_market_overview_computes_daily_metrics(spark):
    coins = [("bitcoin", 5.0, -1.0), ("ethereum", 2.0, 4.0), ("x", 3.0, 0.0)]
    rows = [
        make_silver_row(coin, 1, price, price_change_pct_24h=change)
        for coin, price, change in coins
    ]
    assert rows_of(build_market_overview(make_history_df(spark, *rows))) == [
        (day(1), 10_000, 1_000, 3, 50.0, 20.0, 1.0, "ETHEREUM", 4.0, "BITCOIN", -1.0)
    ]


def test_dominance_is_zero_without_coin_and_null_without_total_cap(spark):
    history_df = make_history_df(
        spark,
        make_silver_row("Bitcoin", 1),
        make_silver_row("bitcoin", 2, market_cap=None),
        make_silver_row("bitcoin", 3, market_cap=0),
        make_silver_row("bitcoin", 4, market_cap=None),
        make_silver_row("x", 4),
    )
    dominance = rows_of(
        build_market_overview(history_df), "snapshot_date", "btc_dominance_pct"
    )
    assert dominance == [(day(1), 0.0), (day(2), None), (day(3), None), (day(4), 0.0)]


def test_null_price_change_is_top_loser_unless_nulls_are_ignored(spark):
    changes = {"b": 2.0, "a": 2.0, "n": None, "d": -1.0, "c": -1.0}
    rows = [
        make_silver_row(coin, price_change_pct_24h=change)
        for coin, change in changes.items()
    ]
    history_df = make_history_df(spark, *rows)
    assert rows_of(build_market_overview(history_df), *TOP_MOVER_COLUMNS) == [
        ("A", 2.0, "N", None)
    ]
    assert rows_of(
        build_market_overview(history_df, ignore_nulls=True), *TOP_MOVER_COLUMNS
    ) == [("A", 2.0, "C", -1.0)]


def test_performance_ratios_are_null_when_undefined(spark):
    history_df = make_history_df(
        spark,
        make_silver_row("a"),
        make_silver_row("b", high_24h=6.0, low_24h=10.0, market_cap=0),
        make_silver_row("c", low_24h=None, market_cap=None),
        make_silver_row("d", current_price=1e-300, high_24h=1e300, total_volume=None),
    )
    columns = ["coin_id", "intraday_range_pct", "volume_to_mcap_ratio"]
    expected = [
        ("a", 50.0, 0.1),
        ("b", -50.0, None),
        ("c", None, None),
        ("d", None, None),
    ]
    assert rows_of(coin_performance(history_df), *columns) == expected


def test_refresh_overwrites_only_requested_partitions(spark, lake):
    lake.silver.append(
        make_history_df(
            spark, *[make_silver_row("a", day_number) for day_number in (1, 2, 3)]
        )
    )
    refresh_gold(lake)
    tables = (lake.overview, lake.performance)
    first_day_paths = [f"{table.path}/snapshot_date={day(1)}" for table in tables]
    mtimes_before = [get_parquet_mtimes(path) for path in first_day_paths]

    lake.silver.append(
        make_history_df(spark, make_silver_row("b", 1), make_silver_row("b", 2))
    )
    lake.silver.replace_dates(make_history_df(spark), [day(3)])
    refresh_gold(lake, [day(2), day(3)])

    assert rows_of(lake.overview.read(), "snapshot_date", "num_coins") == [
        (day(1), 1),
        (day(2), 2),
    ]
    assert rows_of(lake.performance.read(), "snapshot_date") == [
        (day(1),),
        (day(2),),
        (day(2),),
    ]
    assert [get_parquet_mtimes(path) for path in first_day_paths] == mtimes_before


def test_hourly_overview_forward_fills_quotes_for_up_to_24_hours(spark):
    rerun_row = raw("a", price=3.0, extracted_at="2025-03-01T11:00:00.000001Z")
    bronze_df = make_bronze_df(
        spark, raw("bitcoin", price=1.0), raw("a", price=1.0), rerun_row
    )
    metrics_by_hour = {
        row[0]: row[1:]
        for row in rows_of(build_hourly_overview(bronze_df).drop("total_volume_24h"))
    }
    assert list(metrics_by_hour) == [make_timestamp(1, hour) for hour in range(10, 36)]
    assert [
        metrics_by_hour[make_timestamp(1, hour)] for hour in (10, 11, 12, 33, 34)
    ] == [
        (2, 2, 2_000, 50.0),
        (2, 0, 2_000, 50.0),
        (2, 1, 4_000, 25.0),
        (2, 0, 4_000, 25.0),
        (1, 0, 3_000, 0.0),
    ]


def test_top_movers_returns_full_rankings_with_ties_and_nulls(spark):
    changes = {f"c{i:03}": [None, -1.0, 0.0, 1.0, 1.0][i % 5] for i in range(300)}
    changes |= {"y": 7.0, "z": -7.0}
    rows = [
        make_silver_row(coin, price_change_pct_7d=change)
        for coin, change in changes.items()
    ]
    top_movers_df = dashboard.compute_top_movers(
        make_history_df(spark, *rows), 3
    ).filter("horizon = '7d'")
    coins = [coin for *_, coin in rows_of(top_movers_df, "side", "position", "coin_id")]
    assert coins == ["y", "c003", "c004", "z", "c001", "c006"]


def test_exchange_volume_uses_last_known_btc_price(spark):
    rows = [
        make_exchange_row("x", 1),
        make_exchange_row("y", 4, 3.0),
        make_exchange_row("x", 4, 3.0),
        make_exchange_row("x", 4, 1.0),
    ]
    history_df = make_history_df(
        spark,
        make_silver_row("bitcoin", 2, 10.0),
        make_silver_row("a", 3),
        make_silver_row("bitcoin", 5),
    )
    overview_df = exchanges.exchange_overview(
        make_input_df(spark, "bronze_exchanges", rows), history_df
    )
    assert rows_of(overview_df) == [
        (day(1), 1, 4.0, None, None, "x", 100.0),
        (day(4), 2, 6.0, 60.0, day(2), "x", 50.0),
    ]
