"""Tests for the models: brute-force comparisons, holdout evaluation and insufficient data."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coinstrata.catalog import QUERIES
from coinstrata.definitions import has_sql
from coinstrata.models import comovement, quote_scores
from coinstrata.models.delisting import score_delisting
from coinstrata.models.range_forecast import forecast_ranges
from coinstrata.models.regimes import label_regimes
from coinstrata.models.segments import segment_coins
from coinstrata.models.volatility import fit_volatility
from coinstrata.sources.inputs import INPUT_SCHEMAS, read_input
from tests import brute_force
from tests.comparing import assert_same_rows, rows_of
from tests.rows import (
    make_bronze_df,
    day,
    make_history_df,
    raw,
    make_silver_row,
    write_parquet_file,
)

DAYS = 70


def simulate_coin_history(
    coin_id: str, rng: np.random.Generator, sector_changes: np.ndarray
) -> list[dict]:
    """Simulate a coin with sector-driven returns, its own range and falling volume before delisting."""
    changes = sector_changes + rng.normal(scale=rng.choice([0.5, 3.0]), size=DAYS)
    prices = rng.lognormal(sigma=2) * np.cumprod(1 + changes / 100)
    half_ranges = rng.uniform(0.01, 0.1) * rng.lognormal(sigma=0.4, size=DAYS)
    last_day = rng.integers(25, 2 * DAYS)
    turnover = rng.lognormal(-3)
    return [
        make_silver_row(
            coin_id,
            day_num,
            price,
            market_cap=None if rng.random() < 0.03 else int(price * 1e9),
            total_volume=int(
                price * 1e9 * turnover * min(1, (last_day - day_num) / 20)
            ),
            high_24h=price * (1 + half_range),
            low_24h=price * (1 - half_range),
            price_change_pct_24h=None if rng.random() < 0.03 else change,
        )
        for day_num, (price, change, half_range) in enumerate(
            zip(prices, changes, half_ranges), 1
        )
        if day_num <= last_day and rng.random() < 0.97
    ]


@pytest.fixture(scope="module")
def simulated_dir(tmp_path_factory) -> str:
    rng = np.random.default_rng(1)
    sectors = rng.normal(scale=2, size=(8, DAYS)) + rng.normal(size=DAYS)
    rows = [
        row
        for i in range(320)
        for row in simulate_coin_history(f"coin{i}", rng, rng.choice(sectors))
    ]
    null_fields = dict.fromkeys(
        ["market_cap", "total_volume", "high_24h", "price_change_pct_24h"]
    )
    for day_num in range(1, DAYS + 1):
        rows += [
            make_silver_row("", day_num, **null_fields),
            make_silver_row("flat", day_num, price_change_pct_24h=0.0),
        ]
    rows += [row | {"coin_id": "copy"} for row in rows if row["coin_id"] == "coin0"]
    rows += [make_silver_row("newcomer", DAYS - 14)]
    data_dir = tmp_path_factory.mktemp("simulated")
    write_parquet_file(data_dir / "market_history.parquet", "market_history", rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def simulated(spark, simulated_dir):
    return read_input(spark, simulated_dir, "market_history")


@pytest.fixture(scope="module", params=["simulated_dir", "sample_dir"])
def history(spark, request):
    return read_input(spark, request.getfixturevalue(request.param), "market_history")


def perturb_history_after(history, cutoff_day: int):
    """Triple selected metrics after the cutoff day without adding or removing rows."""
    factor = F.when(F.col("snapshot_date") > day(cutoff_day), 3).otherwise(1)
    columns = (
        "high_24h",
        "total_volume",
        "price_change_pct_24h",
        "price_change_pct_30d",
    )
    return history.withColumns({name: F.col(name) * factor for name in columns})


def test_comovement_clusters_match_brute_force(history):
    expected = brute_force.clusters_of(
        brute_force.build_normalized_profiles(history.toPandas()), 0.85
    )
    sizes = pd.Series(expected).value_counts()
    assert sizes.max() > 1 and len(sizes) > 1
    assert rows_of(comovement.cluster_by_similarity(history)) == sorted(
        (coin, cluster, sizes[cluster]) for coin, cluster in expected.items()
    )


def test_change_vector_batches_do_not_exceed_one_megabyte(spark, monkeypatch):
    num_coins = 8_000
    num_days = 100
    original_from_matrix = comovement.from_matrix
    oversized_batches = spark.sparkContext.accumulator(0)

    def from_matrix_spy(matrix):
        oversized_batches.add(int(matrix.nbytes > 1e6))
        return original_from_matrix(matrix)

    monkeypatch.setattr(comovement, "from_matrix", from_matrix_spy)
    changes_df = spark.range(num_coins * num_days).selectExpr(
        f"lpad(string(id div {num_days}), 4, '0') AS coin_id",
        f"date_from_unix_date(int(id % {num_days})) AS snapshot_date",
        "double(id % 101) AS price_change_pct_24h",
    )
    profiles = comovement.build_change_vectors(changes_df).toArrow().sort_by("id")
    expected = brute_force.normalize_rows(
        pd.DataFrame(np.arange(num_coins * num_days).reshape(-1, num_days) % 101)
    )
    np.testing.assert_allclose(np.stack(profiles["vector"].to_numpy()), expected)
    assert oversized_batches.value == 0


def test_similar_coins_meet_recall_threshold(history):
    profiles = brute_force.build_normalized_profiles(history.toPandas())
    matches = comovement.find_similar_coins(history).toDF(
        "id", "position", "other", "similarity"
    )
    matches = matches.orderBy("id", F.desc("similarity"), "other").toPandas()
    assert matches["position"].tolist() == [1, 2, 3, 4, 5] * len(profiles)
    assert brute_force.approximate_recall(profiles, matches, slack=0.02) >= 0.9


def test_factor_loadings_match_full_svd(history):
    profiles = brute_force.build_normalized_profiles(history.toPandas())
    expected = profiles @ np.linalg.svd(profiles).Vh[0]
    expected *= np.sign(expected.sum())
    loadings = (
        comovement.compute_factor_loadings(history)
        .toPandas()
        .set_index("coin_id")
        .sort_index()
    )
    assert list(loadings.index) == list(profiles.index)
    np.testing.assert_allclose(loadings["loading"], expected, atol=1e-9)
    np.testing.assert_allclose(loadings["explained_share"], expected**2, atol=1e-9)


def test_segments_are_compact_converged_and_deterministic(history):
    segments_df = segment_coins(history)
    features = segments_df.toPandas().set_index("coin_id")
    labels = features.pop("segment")
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(labels).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        distances[np.arange(len(points)), labels].sum()
        <= (points**2).to_numpy().sum() / 2
    )
    assert_same_rows(segment_coins(history.repartition(5)), segments_df)


def test_volatility_fits_are_consistent_and_no_worse_than_grid_search(history):
    returns = brute_force.log_returns(history.toPandas())
    fits = fit_volatility(history).collect()
    eligible_coins = {
        coin for coin, values in returns.items() if len(values) >= 30 and values.any()
    }
    assert sorted(fit.coin_id for fit in fits) == sorted(eligible_coins)

    grid = [(alpha, beta) for alpha in (0, 0.05, 0.1, 0.2) for beta in (0, 0.5, 0.75)]
    for fit in fits:
        values = returns[fit.coin_id]
        assert fit[1:3] == pytest.approx((len(values), (values**2).mean()))
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert fit[-2:] == pytest.approx(brute_force.garch(values, fit.alpha, fit.beta))
        assert (
            fit.log_likelihood
            >= max(brute_force.garch(values, *params)[0] for params in grid) - 1e-6
        )


def test_range_forecasts_beat_previous_day_baseline(history):
    forecasts = forecast_ranges(history).toPandas()
    mae = (
        forecasts.filter(like="range")
        .sub(forecasts["actual_range_pct"], axis=0)
        .abs()
        .mean()
    )
    assert len(forecasts) >= 500 and forecasts["snapshot_date"].nunique() <= 14
    assert forecasts["predicted_range_pct"].between(0, np.inf, "left").all()
    assert mae["predicted_range_pct"] <= 0.95 * mae["previous_range_pct"]


def test_range_forecast_has_no_same_day_leakage(simulated):
    def forecast_first_holdout_day(history):
        first_day_df = forecast_ranges(history).where(
            F.col("snapshot_date") == day(DAYS - 13)
        )
        return first_day_df.select("coin_id", "predicted_range_pct").toArrow()

    expected = forecast_first_holdout_day(simulated)
    assert len(expected) > 100
    assert_same_rows(
        forecast_first_holdout_day(perturb_history_after(simulated, DAYS - 14)),
        expected,
    )


def test_delisting_risk_predicts_delistings_without_lookahead(simulated):
    scored_df = score_delisting(simulated)
    risks = scored_df.toPandas().set_index("coin_id")
    assert set(risks["snapshot_date"]) == {day(DAYS - 14)}
    assert risks["dropped_out"].sum() >= 20
    assert risks["dropped_out"][["", "newcomer"]].tolist() == [False, True]
    assert risks["risk"].between(0, 1).all()
    assert brute_force.area_under_roc(risks["risk"], risks["dropped_out"]) >= 0.8
    assert_same_rows(
        score_delisting(perturb_history_after(simulated, DAYS - 14)), scored_df
    )


def test_regime_labels_match_simulated_regimes_despite_outlier(spark):
    rng = np.random.default_rng(2)
    regime_params = {"calm": (0, 1), "trending": (3, 1), "stressed": (0, 9)}
    true_regimes = [
        regime for regime in ("calm", "trending", "stressed", "calm") for _ in range(30)
    ]
    rows = [
        make_silver_row(f"coin{i}", day_num, price_change_pct_24h=change)
        for day_num, regime in enumerate(true_regimes)
        for i, change in enumerate(
            [None, *rng.normal(*regime_params[regime], size=100)]
        )
    ]
    outlier_row = make_silver_row("faulty", 10, price_change_pct_24h=1e9)
    daily_labels = rows_of(
        label_regimes(make_history_df(spark, *rows, outlier_row)),
        "snapshot_date",
        "regime",
    )
    assert daily_labels[10] == (day(10), "calm")
    assert (
        np.mean(
            [label == regime for (_, label), regime in zip(daily_labels, true_regimes)]
        )
        >= 0.9
    )


def test_calm_history_yields_single_phase(spark):
    changes = np.random.default_rng(3).normal(size=(120, 60))
    rows = [
        make_silver_row(f"c{n}", day_num, price_change_pct_24h=x)
        for (day_num, n), x in np.ndenumerate(changes)
    ]
    phases_df = (
        label_regimes(make_history_df(spark, *rows))
        .select("regime", "phase_number")
        .distinct()
    )
    assert rows_of(phases_df) == [("calm", 1)]


def test_single_training_row_affects_forecast(spark):
    def forecast(second_high):
        rows = [
            make_silver_row(on=1),
            make_silver_row(on=2, high_24h=second_high),
            make_silver_row("b", 29),
            make_silver_row("b", 30),
        ]
        return (
            forecast_ranges(make_history_df(spark, *rows)).first().predicted_range_pct
        )

    assert forecast(10.0) == pytest.approx(50) and forecast(14.0) == pytest.approx(100)


def test_delisting_risk_meets_auc_threshold_on_largest_sample(spark, sample_dir):
    history = read_input(
        spark, str(Path(sample_dir).with_name("sf0.1")), "market_history"
    )
    risks = score_delisting(history).toPandas()
    assert brute_force.area_under_roc(risks["risk"], risks["dropped_out"]) >= 0.85


def test_injected_faults_are_flagged_and_valid_quotes_score_low(spark):
    valid_rows = [make_silver_row(f"coin{i}", price=float(i)) for i in range(1, 200)]
    model = quote_scores.fit_quote_model(
        make_history_df(spark, *valid_rows, make_silver_row(current_price=80.0))
    )
    # Deliberately corrupted fields, keyed by a substring of the signal expected to flag them.
    faults = {
        "price": {"current_price": 80.0},
        "market_cap": {"market_cap": 0},
        "range": {"high_24h": 6.0, "low_24h": 10.0},
        "quote_age": {"last_updated": "2025-02-01T00:00:00Z"},
        "snapshot_date": {"snapshot_date": "someday"},
        "malformed_id": {"coin_id": " A"},
    }
    rows = [raw(name=label, **overrides) for label, overrides in faults.items()]
    bronze_df = make_bronze_df(
        spark, *rows, *[raw("unseen", price=1e6, name="sound")] * 2
    )
    scores_df = quote_scores.score_quotes(bronze_df, model)

    assert_same_rows(scores_df.select(*bronze_df.columns), bronze_df)
    for label, score, signal in rows_of(
        scores_df, "name", "fault_score", "main_signal"
    ):
        assert (
            (score < 0.1 and signal is None) if label == "sound" else (label in signal)
        )


@pytest.fixture(scope="module")
def single_row_dir(tmp_path_factory) -> str:
    data_dir: Path = tmp_path_factory.mktemp("single")
    rows_by_input = {
        "market_history": [make_silver_row(price_change_pct_24h=None)],
        "bronze_markets": [raw()],
    }
    for name in INPUT_SCHEMAS:
        write_parquet_file(
            data_dir / f"{name}.parquet", name, rows_by_input.get(name, [])
        )
    return str(data_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_sql(name)])
def test_queries_handle_empty_and_single_row_inputs(
    spark, empty_dir, single_row_dir, name
):
    empty_df, single_row_df = (
        QUERIES[name](spark, data_dir) for data_dir in (empty_dir, single_row_dir)
    )
    assert empty_df.dtypes == single_row_df.dtypes
    assert len(empty_df.collect()) == 0 and len(single_row_df.collect()) <= 1
