"""Exact top-k inner-product search by block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each dimension maps to two terms, its positive and negative direction. A shard's vectors are split
into blocks of consecutive rows, and each block stores the maximum of every term. The query-weighted
sum of these maxima is an upper bound on every score in the block. A query visits blocks in
descending order of upper bound, scores them using their forward indexes, and stops when the bounds
fall below its k-th best score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.arrays import to_padded

BLOCK_SIZE = 16
VECTORS_PER_SHARD = 16_384
QUERIES_PER_TASK = 4_096

_INT64_LIMITS = np.iinfo(np.int64)


def _order_by_locality(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` by recursive bisection on the max-variance dimension, to tighten bounds."""
    if len(indices) <= BLOCK_SIZE or not vectors.shape[1]:
        return indices
    indices = indices[
        np.argsort(vectors[indices, vectors[indices].var(axis=0).argmax()])
    ]
    mid = -(-len(indices) // (2 * BLOCK_SIZE)) * BLOCK_SIZE
    return np.concatenate(
        [_order_by_locality(vectors, part) for part in (indices[:mid], indices[mid:])]
    )


@dataclass(frozen=True)
class BlockIndex:
    """Per-block ``ids``, ``forward`` index, non-padding row mask (``filled``) and term maxima."""

    ids: np.ndarray
    forward: np.ndarray
    filled: np.ndarray
    maxima: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "BlockIndex":
        """Build the index. Requires at least one vector."""
        order = _order_by_locality(vectors.astype(float), np.arange(len(ids)))
        slots = np.arange(-(-len(ids) // BLOCK_SIZE) * BLOCK_SIZE).reshape(
            -1, BLOCK_SIZE
        )
        indices = order.take(slots, mode="clip")
        forward = vectors[indices]
        maxima = np.hstack([forward.max(axis=1), -forward.min(axis=1)])
        return cls(ids[indices], forward, slots < len(ids), maxima)

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids and scores, and the number of blocks scored.

        Rows whose id is ``query_id`` are excluded.
        """
        upper_bounds = self.maxima @ np.maximum(np.concatenate([query, -query]), 0)
        pending, num_scored = np.argsort(-upper_bounds), 0
        ids, scores = self.ids[0, :0], query[:0]
        while len(pending):
            # Double the batch size each time, as one call per block would cost more than it saves.
            blocks, pending = np.split(pending, [num_scored + 1])
            num_scored += len(blocks)
            new_ids = self.ids[blocks]
            new_scores = np.tensordot(self.forward[blocks], query, 1)
            is_candidate = self.filled[blocks] & (new_ids != query_id)
            if len(ids) == k:
                is_candidate &= new_scores >= scores[-1]
            ids = np.append(ids, new_ids[is_candidate])
            scores = np.append(scores, new_scores[is_candidate])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return ids, scores, num_scored


def _to_exact_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Pad the vectors to a common width, using the fastest dtype that keeps products exact."""
    matrices = [to_padded(table["vector"])[0] for table in tables]
    width = max(matrix.shape[1] for matrix in matrices)
    abs_queries, abs_vectors = (np.abs(matrix.astype(float)) for matrix in matrices)
    score_bound = abs_queries.sum(axis=1).max(initial=1) * abs_vectors.max(initial=1)
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**52 else object
    )
    return [
        np.pad(m, [(0, 0), (0, width - m.shape[1])]).astype(dtype) for m in matrices
    ]


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    hits = []
    if len(queries) and len(shard):
        query_matrix, vectors = _to_exact_matrices(queries, shard)
        index = BlockIndex.build(shard["vec_id"].to_numpy(), vectors)
        for query_id, query in zip(queries["vec_id"].to_pylist(), query_matrix):
            ids, scores, _ = index.search(query, query_id, k)
            clamped = [
                min(max(int(score), _INT64_LIMITS.min), _INT64_LIMITS.max)
                for score in scores
            ]
            hits += zip([query_id] * len(ids), ids, clamped)
    columns = np.array(hits, np.int64).reshape(-1, 3).T
    return pa.table(list(columns), ["query_id", "vec_id", "score"])


def quantise(embeddings: DataFrame, scale: int = 1_024) -> DataFrame:
    """Quantise each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows with a null id or embedding, or with a null or non-finite component, are dropped.
    """
    doubles = F.col("embedding").cast("array<double>")
    is_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    vector = F.transform(doubles, lambda x: F.floor(x * scale))
    valid_embeddings = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    vectors_per_shard: int = VECTORS_PER_SHARD,
    queries_per_task: int = QUERIES_PER_TASK,
) -> DataFrame:
    """Find the top ``k`` vectors by inner product for each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Both inputs use the output schema of
    ``quantise``; other columns are ignored. Each (query block, shard) pair is searched in a task of
    bounded size.

    Ties go to the smaller id. Rows with the query's id are excluded; other duplicate rows count
    separately. Queries are deduplicated by id, keeping the greatest vector. Shorter vectors are
    zero-padded, and scores are clamped to the int64 range. If there are fewer than ``k``
    candidates, all are returned; an empty input gives an empty result.
    """
    queries = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    num_shards = vectors.count() // vectors_per_shard + 1
    num_query_blocks = queries.count() // queries_per_task + 1

    def hash_to_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_buckets)).cast("int")

    def replicate(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    # Cap duplicate rows at k: they would skew one shard, and no query can return more than k.
    row_counts = vectors.groupBy("vec_id", "vector").count()
    copy_number = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k))))
    candidates = row_counts.select("vec_id", "vector", copy_number)

    tile_keys = ["query_block", "shard"]
    columns = [*tile_keys, "vec_id", "vector"]
    tiled_queries = queries.select(
        hash_to_bucket(num_query_blocks), replicate(num_shards), *columns[2:]
    ).toDF(*columns)
    tiled_vectors = candidates.select(
        replicate(num_query_blocks), hash_to_bucket(num_shards), *columns[2:]
    ).toDF(*columns)
    tiles = tiled_queries.groupBy(*tile_keys).cogroup(tiled_vectors.groupBy(*tile_keys))
    hits = tiles.applyInArrow(
        lambda query_block, shard: _search_shard(query_block, shard, k),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
