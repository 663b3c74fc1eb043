"""Coin co-movement, measured by the cosine similarity of daily price change vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.arrays import from_matrix, to_padded
from coinstrata.operators.components import with_component_aggregates
from coinstrata.operators.neighbours import nearest_neighbours
from coinstrata.operators.similarity import (
    compute_principal_axes,
    find_similarity_edges,
)
from coinstrata.session import checkpoint
from coinstrata.sources.table import collect_distinct_dates

MIN_REPORTED_DAYS = 20
MIN_COSINE_SIMILARITY = 0.85
NUM_NEIGHBOURS = 5

# Target recall: the fraction of neighbours within the tolerance of the true fifth-best similarity.
SEARCH_RECALL = 0.97
SEARCH_TOLERANCE = 0.02

# Build vectors in chunks of this many values (1 MB), because each chunk is copied several times.
_VALUES_PER_STEP = 125_000


def build_change_vectors(history: DataFrame) -> DataFrame:
    """Build a unit ``vector`` of each coin's 24-hour changes over all dates, filling gaps with 0.

    Returns checkpointed ``id``, ``day_count`` and ``vector`` for coins with enough observations
    and at least one non-zero change. The vector dimension is bounded by the number of dates.
    """
    change = F.col("price_change_pct_24h")
    dates = np.array(
        sorted(collect_distinct_dates(history, "snapshot_date")), "datetime64[D]"
    ).astype(int)
    observation = F.struct(
        F.unix_date("snapshot_date").alias("day"), change.alias("pct")
    )
    coins = (
        history.filter(change.isNotNull())
        .groupBy(F.col("coin_id").alias("id"))
        .agg(
            F.count("*").alias("day_count"),
            F.collect_list(observation).alias("reports"),
        )
        .filter(
            (F.col("day_count") >= MIN_REPORTED_DAYS)
            & F.exists("reports.pct", _is_nonzero_change)
        )
    )
    chunk_size = max(1, _VALUES_PER_STEP // max(1, len(dates)))

    def densify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, chunk_size)
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        )
        for chunk in chunks:
            days, mask = to_padded(chunk["day"])
            vectors = np.zeros((len(chunk), len(dates)))
            indices = np.nonzero(mask)[0], np.searchsorted(dates, days[mask])
            vectors[indices] = chunk["pct"].flatten().to_numpy()
            # Scale by the maximum absolute value first so that the squares do not overflow.
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            yield chunk.select(["id", "day_count"]).append_column(
                "vector", from_matrix(vectors)
            )

    sparse = coins.select("id", "day_count", "reports.day", "reports.pct")
    return checkpoint(
        sparse.mapInArrow(densify, "id string, day_count long, vector array<double>")
    )


def _is_nonzero_change(change: Column) -> Column:
    return change != 0


def cluster_by_similarity(
    history: DataFrame, min_cosine: float = MIN_COSINE_SIMILARITY
) -> DataFrame:
    """Cluster coins into connected components, linking pairs with similarity >= ``min_cosine``."""
    vectors = build_change_vectors(history)
    return with_component_aggregates(
        vectors.select(F.col("id").alias("coin_id")),
        "coin_id",
        find_similarity_edges(vectors, min_cosine),
        {"cluster_id": F.min("coin_id"), "cluster_size": F.count("*")},
    )


def find_similar_coins(history: DataFrame, k: int = NUM_NEIGHBOURS) -> DataFrame:
    """Find each coin's approximate ``k`` nearest neighbours, with exact similarity scores."""
    neighbours = nearest_neighbours(
        build_change_vectors(history), k, SEARCH_RECALL, SEARCH_TOLERANCE
    )
    return neighbours.select(
        F.col("id").alias("coin_id"),
        F.col("position").cast("int"),
        F.col("other").alias("neighbour_id"),
        "similarity",
    )


def compute_factor_loadings(history: DataFrame) -> DataFrame:
    """Compute each coin's market factor loading (cosine) and the share of variation it explains."""
    vectors = build_change_vectors(history)
    market_factor = compute_principal_axes(vectors)[0][:1].sum(axis=0)
    products = F.zip_with("vector", F.lit(market_factor), lambda a, b: a * b)
    cosine = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    loading = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine))
    return vectors.select(
        F.col("id").alias("coin_id"), "day_count", loading.alias("loading")
    ).withColumn("explained_share", F.col("loading") ** 2)
