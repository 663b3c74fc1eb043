"""Cosine similarity threshold search over unit vectors, without materialising all pairs as rows.

Two exact bounds prune nearly all comparisons. Vectors whose angles to the principal axis differ by
more than the threshold angle cannot be similar, so they are sorted by that angle and only a band of
pairs is checked, each pair once. Within the band, the leading principal coordinates and the
residual norm give an upper bound on the cosine similarity at a fraction of its cost.

Inputs have the columns ``id`` (unique string) and ``vector`` (doubles, fixed length, unit norm).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.arrays import (
    to_contiguous_array,
    from_matrix,
    merge_roots,
    to_matrix,
)
from coinstrata.operators.joins import lookup_join
from coinstrata.operators.ordering import rank_within_group
from coinstrata.session import checkpoint

# Number of values in one block of vectors (16 MB).
VALUES_PER_BLOCK = 2_000_000
MIN_BLOCKS = 4

# Blocks are shuffled and compared in strips of this many vectors. Two strips give a 1 MB product.
STRIP_ROWS = 512

# Keep enough leading axes to limit the residual's contribution to this fraction of the threshold.
REMAINDER_SHARE = 1 / 3

_STRIPS_SCHEMA = (
    "block int, strip long, low double, high double, ids array<string>, vectors binary"
)
_PAIRS_PER_STEP = 4 * STRIP_ROWS
# Exceeds the rounding error of an angle or of a single-precision bound.
_TOLERANCE = 1e-4


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's Gram matrix, with the sum of its vectors appended as the last row."""
    matrices = (to_matrix(batch["vector"]) for batch in batches)
    moments = sum(
        np.vstack([vectors.T @ vectors, vectors.sum(axis=0)]) for vectors in matrices
    )
    if np.ndim(moments):
        yield pa.record_batch(
            {"index": np.arange(len(moments)), "row": from_matrix(moments)}
        )


def compute_principal_axes(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the right singular vectors as rows, and their explained ratios, in descending order.

    Each axis is oriented towards the sum of the vectors. The Gram matrix is aggregated in one pass,
    and its size depends on the vector dimension, not the row count. Empty input yields no axes.
    """
    row_sum = vector_to_array(Summarizer.sum(array_to_vector("row")))
    partial_moments = vectors.select("vector").mapInArrow(
        _compute_partial_moments, "index long, row array<double>"
    )
    summed = (
        partial_moments.groupBy("index")
        .agg(row_sum.alias("row"))
        .toArrow()
        .sort_by("index")
    )
    if not len(summed):
        return np.zeros((0, 1)), np.zeros(0)
    moments = to_matrix(summed["row"])
    eigenvalues, axes = np.linalg.eigh(moments[:-1])
    axes *= np.where(moments[-1] @ axes >= 0, 1, -1)
    return axes.T[::-1], eigenvalues[::-1] / eigenvalues.sum()


@dataclass(frozen=True)
class _Strip:
    """Vectors with angles from ``low`` to ``high``, starting at index ``first`` in their tile.

    ``outline`` holds each vector's leading principal coordinates and residual norm.
    """

    block: int
    first: int
    low: float
    high: float
    vectors: np.ndarray
    outline: np.ndarray


@dataclass(frozen=True)
class _TileSearch:
    """Finds the edges between two blocks, or within one, and reduces them to a spanning forest."""

    threshold: float
    leading_axes: np.ndarray
    cosines: Accumulator | None

    @property
    def reach(self) -> float:
        """Maximum difference between the angles of two similar vectors to any axis."""
        return math.acos(self.threshold) + _TOLERANCE

    def _strips(self, tile: pa.Table, order: list[int]) -> Iterator[_Strip]:
        """Yield the tile's strips, with vectors as zero-copy views of the Arrow buffers."""
        offset = 0
        for row in order:
            block, low, high = (
                tile[name][row].as_py() for name in ("block", "low", "high")
            )
            values = np.frombuffer(tile["vectors"][row].as_buffer())
            vectors = values.reshape(len(tile["ids"][row]), -1)
            projected = vectors @ self.leading_axes.T
            residual_norms = np.sqrt(
                np.maximum(1 - (projected**2).sum(axis=1, keepdims=True), 0)
            )
            reduced_vectors = np.hstack([projected, residual_norms]).astype(np.float32)
            yield _Strip(block, offset, low, high, vectors, reduced_vectors)
            offset += len(vectors)

    def _candidates(self, one: _Strip, other: _Strip) -> Iterator[np.ndarray]:
        """Yield the index pairs that neither bound prunes, in batches of bounded size."""
        if other.low > one.high + self.reach:
            return
        flat_indices = np.flatnonzero(
            one.outline @ other.outline.T >= self.threshold - _TOLERANCE
        )
        for start in range(0, len(flat_indices), _PAIRS_PER_STEP):
            row, column = np.divmod(
                flat_indices[start : start + _PAIRS_PER_STEP], len(other.vectors)
            )
            pairs = np.stack([one.first + row, other.first + column])
            yield pairs[:, pairs[0] < pairs[1]]

    def links(self, tile: pa.Table) -> pa.Table:
        """Return the edges of the tile's spanning forest.

        Already connected pairs are skipped, so dense clusters also need few cosine computations.
        """
        order = np.lexsort(
            [tile["strip"].to_numpy(), tile["block"].to_numpy()]
        ).tolist()
        strips = list(self._strips(tile, order))
        ids = to_contiguous_array(tile["ids"].take(order)).flatten()
        indices = roots = np.arange(len(ids))
        for left_strip, right_strip in combinations_with_replacement(strips, 2):
            if (left_strip.block, right_strip.block) != (
                strips[0].block,
                strips[-1].block,
            ):
                continue
            for pairs in self._candidates(left_strip, right_strip):
                left, right = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
                if self.cosines:
                    self.cosines.add(len(left))
                similarities = np.vecdot(
                    left_strip.vectors[left - left_strip.first],
                    right_strip.vectors[right - right_strip.first],
                )
                if (is_similar := similarities >= self.threshold - 1e-12).any():
                    roots = merge_roots(roots, left[is_similar], right[is_similar])
        non_roots = np.flatnonzero(roots != indices)
        return pa.table(
            {"id": ids.take(non_roots), "other": ids.take(roots[non_roots])}
        )


def _pack_strip(strip: pa.Table) -> pa.Table:
    """Pack a strip into a single row, serialising its matrix to bytes in ``vectors``."""
    strip = strip.sort_by("position")
    return pa.table(
        {
            "block": strip["block"][:1],
            "strip": strip["strip"][:1],
            "low": strip["angle"][:1],
            "high": strip["angle"][-1:],
            "ids": [strip["id"].to_pylist()],
            "vectors": [to_matrix(strip["vector"]).tobytes()],
        }
    )


def _partition_into_blocks(
    vectors: DataFrame, axis: np.ndarray, block_rows: int
) -> DataFrame:
    """Return one row per ``block`` and ``strip``, both numbered in order of angle to ``axis``."""

    @F.arrow_udf("double")
    def compute_angle(batch: pa.Array) -> pa.Array:
        return pa.array(np.arccos(np.clip(to_matrix(batch) @ axis, -1, 1)))

    with_angles = vectors.select(
        "id", "vector", compute_angle("vector").alias("angle"), F.lit(0).alias("all")
    )
    block_count = F.greatest(F.ceil(F.col("row_count") / block_rows), F.lit(MIN_BLOCKS))
    block = F.floor((F.col("position") - 1) / F.ceil(F.col("row_count") / block_count))
    strip = F.floor((F.col("position") - 1) / STRIP_ROWS)
    return (
        rank_within_group(with_angles, "all", ["angle", "id"])
        .withColumns({"block": block.cast("int"), "strip": strip})
        .groupBy("block", "strip")
        .applyInArrow(_pack_strip, _STRIPS_SCHEMA)
    )


def _replicate_to_tiles(strips: DataFrame, reach: float) -> DataFrame:
    """Replicate each row to its tiles. A ``tile`` pairs blocks with angles within ``reach``."""
    angle_ranges = strips.groupBy("block").agg(F.min("low"), F.max("high"))
    _, min_angles, max_angles = np.array(sorted(angle_ranges.collect())).T
    first_block = F.get(F.lit(np.searchsorted(max_angles + reach, min_angles)), "block")
    last_block = F.get(
        F.lit(np.searchsorted(min_angles, max_angles + reach, "right") - 1), "block"
    )
    replicated = strips.withColumn(
        "partner", F.explode(F.sequence(first_block, last_block))
    )
    return replicated.withColumn("tile", F.sort_array(F.array("block", "partner")))


def find_similarity_edges(
    vectors: DataFrame,
    threshold: float,
    block_values: int = VALUES_PER_BLOCK,
    cosines: Accumulator | None = None,
) -> DataFrame:
    """Return edges (``id``, ``other``) that span the connected components of the similarity graph.

    The graph includes every pair with a similarity of at least ``threshold``. Identical vectors are
    deduplicated before the search. The ``cosines`` accumulator counts full cosine computations. The
    cheap bound checks and the number of tiles still grow quadratically with the number of vectors.
    """
    distinct_vectors = vectors.groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    distinct_vectors = checkpoint(distinct_vectors)
    duplicates = distinct_vectors.filter(F.col("copies") > 1).select(
        "vector", F.col("id").alias("other")
    )
    duplicate_edges = lookup_join(vectors, duplicates, ["vector"], "inner").select(
        "id", "other"
    )
    axes, explained_ratios = compute_principal_axes(distinct_vectors)
    if not len(axes):
        return duplicate_edges

    axis_count = 1 + np.searchsorted(
        explained_ratios.cumsum(), 1 - REMAINDER_SHARE * threshold
    )
    search = _TileSearch(threshold, axes[:axis_count], cosines)
    strips = _partition_into_blocks(
        distinct_vectors, axes[0], max(1, block_values // len(axes))
    )
    tiled = _replicate_to_tiles(strips, search.reach)
    edges = tiled.groupBy("tile").applyInArrow(
        lambda tile: search.links(tile), duplicate_edges.schema
    )
    return edges.union(duplicate_edges)
