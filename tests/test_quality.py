"""Tests for the quality reports on handcrafted rows and for sketches against exact counts."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinstrata.quality import consistency, feed, profile, sketches, snapshots
from tests.comparing import rows_of
from tests.rows import (
    make_timestamp,
    make_bronze_df,
    day,
    make_history_df,
    make_message,
    raw,
    make_price_series,
    make_input_df,
)


def test_report_groups_by_raw_date_string_and_counts_null_ids_as_duplicates(spark):
    rows = [raw("a", price=-2.0), raw("a", price=None), raw(None, price=5.0)]
    rows += [
        raw(price=1.0, snapshot_date=date_str)
        for date_str in ("2025-3-1", "bad", "worse")
    ]
    assert rows_of(
        snapshots.build_market_quality_report(make_bronze_df(spark, *rows))
    ) == [
        (None, 1, 0, 0, 1.0, 1.0),
        (None, 1, 0, 0, 1.0, 1.0),
        (day(1), 1, 0, 0, 1.0, 1.0),
        (day(1), 3, 2, 2, -2.0, 5.0),
    ]


def test_partial_report_refresh_preserves_other_dates(spark, lake):
    report_table = lake.quality_report
    invalid_date_row = raw(snapshot_date="bad")
    snapshots.refresh_quality_report(
        make_bronze_df(spark, raw(on=1), raw(on=2), invalid_date_row), report_table
    )
    snapshots.refresh_quality_report(
        make_bronze_df(spark, *[raw(on=2)] * 2), report_table, [day(2)]
    )
    snapshots.refresh_quality_report(
        make_bronze_df(spark, *[invalid_date_row] * 3), report_table, [None]
    )
    row_counts = rows_of(report_table.read(), "snapshot_date", "rows_loaded")
    assert row_counts == [(None, 3), (day(1), 1), (day(2), 2)]


def test_redelivered_message_counts_as_late_or_invalid_only_once(spark):
    published_at_noon = {"published_at": make_timestamp(1, 12)}
    rows = [
        make_message(1, 660, **published_at_noon),
        *[
            make_message(2, 600, **published_at_noon),
            make_message(3, 0, 0.0, **published_at_noon),
        ]
        * 3,
    ]
    report_df = feed.build_feed_quality_report(
        make_input_df(spark, "push_quotes", rows)
    )
    assert rows_of(report_df) == [(day(1), 3, 4, 1, 1, 7_200.0)]


def test_anomalies_are_flagged_only_beyond_thresholds(spark):
    counts_by_day = {1: (80, 1), 2: (40, 2), 5: (19, 5), 6: (400, 11)}
    rows = [
        raw(on=day_num, price=0.0 if i < invalid_count else 1.0)
        for day_num, (row_count, invalid_count) in counts_by_day.items()
        for i in range(row_count)
    ]
    anomalies_df = snapshots.detect_daily_anomalies(make_bronze_df(spark, *rows))
    flags = rows_of(anomalies_df, "snapshot_date", "rows_fell", "null_prices_rose")
    assert flags == [
        (day(day_num), day_num == 5, day_num == 5) for day_num in counts_by_day
    ]


def test_price_spike_detection_requires_enough_neighbours(spark):
    rows = make_price_series("a", [1.0, 2.0, 30.0, 4.0, 5.0]) + make_price_series(
        "sparse", [1.0, 30.0, 1.0]
    )
    spikes_df = consistency.find_price_spikes(make_history_df(spark, *rows))
    assert rows_of(spikes_df) == [("a", day(3), 30.0, 3.0, 10.0, 4)]


def test_profile_distinguishes_large_integers_and_rejects_unsupported_types(spark):
    df = spark.createDataFrame(
        [(2**53, "😀"), (2**53 + 1, ""), (None, "")], "n long, text string"
    )
    columns = [
        "column_name",
        "null_count",
        "distinct_count",
        "min_length",
        "max_length",
    ]
    expected = [("n", 1, 2, None, None), ("text", 0, 2, 0, 1)]
    assert rows_of(profile.profile_columns(df), *columns) == expected
    with pytest.raises(ValueError, match="flag"):
        profile.profile_columns(df.withColumn("flag", F.lit(True)))


def test_distinct_coin_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    coins_by_day = {
        1: range(30_000),
        2: range(20_000, 60_000),
        8: range(50_000, 70_000),
    }
    coins_by_day = {
        day_num: set(map(str, ids)) for day_num, ids in coins_by_day.items()
    }
    coins_by_day |= {20: {"", " "}, 30: set()}
    rows = [
        (coin, f"2025-3-{day_num}")
        for day_num, ids in coins_by_day.items()
        for coin in [None, *ids]
    ]
    bronze_df = spark.createDataFrame(
        [*rows, ("x", "bad")], "coin_id string, snapshot_date string"
    )

    def collect_estimates(df):
        return rows_of(
            sketches.estimate_distinct_coins(sketches.build_coin_sketches(df))
        )

    def count_distinct(start, end):
        return len(
            {
                coin
                for day_num, ids in coins_by_day.items()
                if start <= day_num <= end
                for coin in ids
            }
        )

    baseline = collect_estimates(bronze_df)
    with_duplicates = collect_estimates(bronze_df.union(bronze_df).repartition(7))
    assert [row[:2] for row in baseline] == [
        (day(day_num), len(ids) + 1) for day_num, ids in coins_by_day.items()
    ]
    expected = [
        (
            count_distinct(day_num, day_num),
            count_distinct(day_num - 6, day_num),
            count_distinct(1, day_num),
        )
        for day_num in coins_by_day
    ]
    np.testing.assert_allclose([row[2:] for row in baseline], expected, rtol=0.05)
    assert [row[2:] for row in with_duplicates] == [row[2:] for row in baseline]


def test_change_quantiles_are_input_values_within_rank_tolerance(spark):
    rng = Random(1)
    changes_by_date = {
        day(size): [rng.expovariate(1) for _ in range(size)]
        for size in (0, 1, 3, 30_000)
    }
    rows = [
        (date, change)
        for date, changes in changes_by_date.items()
        for change in [None, *changes]
    ]
    history_df = spark.createDataFrame(
        rows, "snapshot_date date, price_change_pct_24h double"
    )

    empty_day_row, *quantile_rows = rows_of(
        sketches.estimate_change_quantiles(history_df)
    )
    assert empty_day_row == (day(0), 0, *[None] * 5)
    assert [count for _, count, *_ in quantile_rows] == [1, 3, 30_000]
    for date, count, *values in quantile_rows:
        for quantile, value in zip(sketches.QUANTILES.values(), values):
            assert (
                abs(sorted(changes_by_date[date]).index(value) + 1 - quantile * count)
                <= 0.005 * count + 1
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {"bitcoin": 33_000, "": 1_000, "busy": 499} | dict.fromkeys(
        map(str, range(65_501)), 1
    )
    ids = [(coin,) for coin, count in counts.items() for _ in range(count)] + [
        (None,)
    ] * 9_000
    polls_df = spark.createDataFrame(Random(2).sample(ids, len(ids)), "coin_id string")

    heavy_hitters = rows_of(
        sketches.find_heavy_hitter_coins(
            {"polls": polls_df, "nothing": polls_df.limit(0)}
        )
    )
    assert heavy_hitters == [
        ("polls", coin, pytest.approx(counts[coin], abs=250), 100_000)
        for coin in ("", "bitcoin")
    ]
