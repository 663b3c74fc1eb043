"""Brute-force reference implementations of the library's algorithms, for in-memory data."""

import math
import re
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from coinstrata.schemas import BRONZE_MARKETS


def components_of(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def clusters_of(vectors: pd.DataFrame, threshold: float) -> dict:
    """Cluster unit vectors into connected components by all-pairs cosine similarity."""
    src_idx, dst_idx = np.nonzero((vectors @ vectors.T).to_numpy() >= threshold)
    return components_of(
        vectors.index, zip(vectors.index[src_idx], vectors.index[dst_idx])
    )


def normalize_rows(vectors: pd.DataFrame) -> pd.DataFrame:
    """Scale each row to unit L2 norm."""
    return vectors.div(np.linalg.norm(vectors, axis=1), axis=0)


def build_normalized_profiles(history: pd.DataFrame) -> pd.DataFrame:
    """Build unit vectors of 24-hour changes by date for coins with 20+ values, not all zero."""
    changes = history.pivot(
        index="coin_id", columns="snapshot_date", values="price_change_pct_24h"
    )
    return normalize_rows(
        changes[(changes.count(axis=1) >= 20) & changes.any(axis=1)].fillna(0)
    )


def approximate_recall(
    vectors: pd.DataFrame, matches: pd.DataFrame, slack: float
) -> float:
    """Validate ``matches`` (id, other, similarity) and return recall@k with tolerance ``slack``."""
    similarities = (vectors @ vectors.T).to_numpy(copy=True)
    np.fill_diagonal(similarities, -np.inf)
    query_idx, match_idx = (
        vectors.index.get_indexer(matches[name]) for name in ("id", "other")
    )
    np.testing.assert_allclose(
        matches["similarity"], similarities[query_idx, match_idx], atol=1e-9
    )
    assert not matches.duplicated(["id", "other"]).any()
    kth_similarity = np.sort(similarities, axis=1)[:, -(len(matches) // len(vectors))]
    return (matches["similarity"] >= kth_similarity[query_idx] - slack).mean()


def log_returns(history: pd.DataFrame) -> dict[str, np.ndarray]:
    """Compute each coin's log returns between consecutive calendar days, oldest first."""
    prices = history.pivot(
        index="snapshot_date", columns="coin_id", values="current_price"
    )
    daily_prices = prices.set_axis(pd.to_datetime(prices.index)).asfreq("D")
    returns = np.log(daily_prices / daily_prices.shift())
    return {coin: returns[coin].dropna().to_numpy() for coin in returns}


def garch(returns: Sequence[float], alpha: float, beta: float) -> tuple[float, float]:
    """Return the GARCH(1,1) log-likelihood and the one-step-ahead variance forecast."""
    variance = long_run_variance = sum(value**2 for value in returns) / len(returns)
    log_likelihood = 0.0
    for value in returns:
        log_likelihood -= (math.log(variance) + value**2 / variance) / 2
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return log_likelihood, variance


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    score_diffs = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def load_valid_run_files(landing_files: str) -> list[pa.Table]:
    """Load valid files, deduplicating by content and then by name and keeping the earliest."""
    schema = to_arrow_schema(BRONZE_MARKETS)
    seen_contents = set()
    tables_by_name = {}
    files = pq.read_table(landing_files).to_pylist()
    for file in sorted(files, key=lambda file: (file["landed_at"], file["file_id"])):
        name = file["path"].rpartition("/")[2]
        try:
            table = pq.read_table(pa.BufferReader(file["content"] or b""))
        except (pa.ArrowException, OSError):
            continue
        has_valid_name = re.fullmatch(
            r"coins_markets_[0-9]{8}T[0-9]{6}Z\.parquet", name
        )
        if has_valid_name and len(table) and set(table.schema) == set(schema):
            if file["content"] not in seen_contents:
                tables_by_name.setdefault(name, table.select(schema.names))
            seen_contents.add(file["content"])
    return list(tables_by_name.values())
