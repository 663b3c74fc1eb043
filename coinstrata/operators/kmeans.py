"""Deterministic k-means clustering.

Spark's k-means seeds its random generator per partition, so its clusters change when the same rows
are partitioned differently. This implementation initialises with k-means|| (Bahmani et al., 2012),
sampling from all rows by a hash of their id, and runs Lloyd's iterations over all rows as plain
aggregations. The result therefore depends only on the data.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from coinstrata.functions.arrays import to_matrix

SEED_PASSES = 3
SEED_RESTARTS = 16
SEED_ITERATIONS = 30
MAX_ITERATIONS = 300

# Clustering has converged when at most this fraction of rows is closer to another cluster's mean.
CONVERGENCE_THRESHOLD = 0.01

# Standardised points within this distance are treated as equal, because floating-point error can
# make the mean of identical values differ slightly from them.
DISTANCE_EPSILON = 1e-9


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to ``k`` distinct seeds with k-means++, favouring points far from earlier seeds."""
    seeds = []
    distances = np.inf
    sampling_weights = weights
    while len(seeds) < k and sampling_weights.sum() > 0:
        seeds.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        distances = np.minimum(distances, ((points - seeds[-1]) ** 2).sum(axis=1))
        sampling_weights = weights * distances
    return np.array(seeds)


def fit_centres(
    points: np.ndarray, weights: np.ndarray, k: int, restarts: int = 1
) -> np.ndarray:
    """Fit up to ``k`` centres to a small weighted sample in memory, keeping the lowest-cost run."""

    def fit(seed: int) -> tuple[float, np.ndarray]:
        centres = _init_kmeans_plus_plus(
            points, weights, k, np.random.default_rng(seed)
        )
        for _ in range(SEED_ITERATIONS):
            labels = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
            cost = weights @ ((points - centres[labels]) ** 2).sum(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            means = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            if np.array_equal(means, centres):
                break
            centres = means
        return cost, centres

    return min(map(fit, range(restarts)), key=lambda result: result[0])[1]


def _standardise_features(
    rows: DataFrame, features: Sequence[str]
) -> tuple[Column, int]:
    """Return an array of the features scaled to zero mean and unit variance, and the row count."""
    row_count, means, stddevs = rows.agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()
    scaled = [
        (
            (F.col(name) - mean) / stddev
            if stddev and stddev > 1e-12 * abs(mean)
            else F.lit(0.0)
        )
        for name, mean, stddev in zip(features, means, stddevs)
    ]
    return F.array(*scaled), row_count


def _nearest_centre(centres: np.ndarray) -> Column:
    """Return the squared ``distance`` and ``cluster`` index of the centre nearest to ``_point``."""

    @F.arrow_udf("distance double, cluster int")
    def find_nearest(points: pa.Array) -> pa.Array:
        distances = ((to_matrix(points)[:, None] - centres) ** 2).sum(axis=2)
        fields = [distances.min(axis=1), distances.argmin(axis=1).astype(np.int32)]
        return pa.StructArray.from_arrays(fields, ["distance", "cluster"])

    return find_nearest("_point")


def _init_centres(points: DataFrame, id_column: str, width: int, k: int) -> np.ndarray:
    """Fit initial centres to sampled candidates, each weighted by its number of assigned rows.

    Each pass samples ``2 * k`` candidates with probability proportional to their squared distance
    from the existing ones, so a single distant outlier is sampled regardless of the row count.
    """
    candidates = np.zeros((1, width))
    for pass_index in range(SEED_PASSES):
        uniform = (
            F.shiftrightunsigned(F.xxhash64(id_column, F.lit(pass_index)), 12) + 0.5
        ) / 2**52
        priority = _nearest_centre(candidates)["distance"] / F.log(uniform)
        ranked = points.select(priority.alias("priority"), "_point").orderBy(
            "priority", "_point"
        )
        candidates = np.vstack(
            [candidates, *(row["_point"] for row in ranked.take(2 * k))]
        )
    candidate_stats = points.groupBy(_nearest_centre(candidates)["cluster"]).agg(
        F.count("*"), _mean_point(width)
    )
    _, weights, means = map(np.array, zip(*sorted(candidate_stats.collect())))
    return np.array(sorted(fit_centres(means, weights, k, SEED_RESTARTS).tolist()))


def _mean_point(width: int) -> Column:
    return F.array(*[F.avg(F.get("_point", axis)) for axis in range(width)])


def _lloyd_step(
    points: DataFrame, centres: np.ndarray, previous_centres: np.ndarray | None
) -> tuple[np.ndarray, int, Row]:
    """Run one iteration and return the cluster means, reassigned row count and farthest row."""
    cluster = F.col("now.cluster")
    is_reassigned = (
        F.lit(True)
        if previous_centres is None
        else cluster != _nearest_centre(previous_centres)["cluster"]
    )
    assigned = points.select("_point", _nearest_centre(centres).alias("now"))
    cluster_stats = assigned.groupBy(cluster).agg(
        _mean_point(centres.shape[1]),
        F.count_if(is_reassigned),
        F.max(F.struct("now.distance", "_point")),
    )
    _, means, reassigned_counts, farthest_rows = zip(*sorted(cluster_stats.collect()))
    return np.array(means), sum(reassigned_counts), max(farthest_rows)


def _run_lloyd_iterations(
    points: DataFrame, centres: np.ndarray, k: int, row_count: int
) -> np.ndarray:
    """Run Lloyd's iterations to convergence, reseeding a missing cluster at the farthest point."""
    previous_centres = None
    for _ in range(MAX_ITERATIONS):
        means, reassigned_count, (distance, farthest_point) = _lloyd_step(
            points, centres, previous_centres
        )
        if len(means) < k and distance > DISTANCE_EPSILON**2:
            previous_centres = None
            centres = np.array([*means, farthest_point])
        elif len(means) == len(centres) and np.allclose(
            means, centres, rtol=0, atol=DISTANCE_EPSILON
        ):
            return centres
        elif reassigned_count <= CONVERGENCE_THRESHOLD * row_count:
            return previous_centres
        else:
            previous_centres, centres = centres, means
    raise RuntimeError(
        f"the clusters have not settled after {MAX_ITERATIONS} iterations"
    )


def assign_clusters(
    rows: DataFrame, id_column: str, features: Sequence[str], k: int
) -> DataFrame:
    """Add a ``cluster`` column (0 to ``k - 1``) using k-means on the standardised ``features``.

    The input is scanned several times, so it should be checkpointed or cheap to compute.
    """
    scaled_features, row_count = _standardise_features(rows, features)
    if not row_count:
        return rows.withColumn("cluster", F.lit(0))
    points = rows.withColumn("_point", scaled_features)
    centres = _run_lloyd_iterations(
        points, _init_centres(points, id_column, len(features), k), k, row_count
    )
    return points.select(
        *rows.columns, _nearest_centre(centres)["cluster"].alias("cluster")
    )
