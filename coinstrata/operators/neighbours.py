"""Approximate nearest-neighbour search over unit vectors, using a k-means tree built in Spark.

Cells are split level by level until they are small, around centres that a single task fits to a
bounded sample of the cell. Each vector is indexed in one leaf cell and, as a query, probes several
by following its nearest centres down the tree. A task multiplies one block of a cell's queries by
one block of its candidates, so a skewed cell is split into many tasks of bounded size. Centres stay
in DataFrames regardless of their number.

Inputs have the columns ``id`` (unique string) and ``vector`` (doubles, fixed length, unit norm).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.arrays import from_matrix, to_matrix
from coinstrata.operators.groups import top_n_per_group
from coinstrata.operators.joins import broadcast_if_small
from coinstrata.operators.kmeans import fit_centres
from coinstrata.operators.similarity import VALUES_PER_BLOCK
from coinstrata.session import checkpoint

# Number of values in one chunk of the similarity matrix.
VALUES_PER_CHUNK = 4_000_000

# Shuffling a vector to a cell costs about as much as comparing it with this many candidates.
ROWS_PER_CELL = 1_024
FAN_OUT = 64
SAMPLE_PER_CENTRE = 15

# Number of sample queries, and of exact neighbours per query, used to tune the search.
TUNING_QUERIES = 400
TUNING_NEIGHBOURS = 50

_MATCHES_SCHEMA = "id string, other string, similarity double"


def _find_top_matches(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` most similar candidates, computed in chunks."""
    query_matrix = to_matrix(queries["vector"])
    candidate_matrix = to_matrix(candidates["vector"]).T
    match_count = min(k, len(candidates))
    chunk_rows = max(1, VALUES_PER_CHUNK // len(candidates))
    results = []
    for start in range(0, len(queries), chunk_rows):
        similarities = query_matrix[start : start + chunk_rows] @ candidate_matrix
        top_indices = np.argpartition(similarities, -match_count, axis=1)[
            :, -match_count:
        ].ravel()
        query_indices = np.repeat(np.arange(len(similarities)), match_count)
        matches = {
            "id": queries["id"].take(start + query_indices),
            "other": candidates["id"].take(top_indices),
            "similarity": np.clip(similarities[query_indices, top_indices], -1, 1),
        }
        results.append(pa.table(matches))
    return pa.concat_tables(results)


def _keep_top_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(matches, ["id"], [F.desc("similarity"), "other"], k)


def _match_in_cells(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Return each query's top ``k`` matches from every block of candidates in its ``cell``."""
    is_query = F.col("visiting")
    combined = queries.withColumn("visiting", F.lit(True)).unionByName(
        candidates.withColumn("visiting", F.lit(False))
    )
    grid_sizes = combined.groupBy("cell").agg(
        F.ceil(F.count_if(is_query) / block_rows).alias("rows"),
        F.ceil(F.count_if(~is_query) / block_rows).alias("columns"),
    )
    grid_sizes = checkpoint(grid_sizes.filter("rows * columns > 0"))
    block_count = F.when(is_query, F.col("rows")).otherwise(F.col("columns"))
    other_block_count = F.col("rows") + F.col("columns") - block_count
    block = F.pmod(F.hash("id"), block_count)
    other_block = F.col("other")
    tiled = (
        combined.join(broadcast_if_small(grid_sizes, grid_sizes.count()), "cell")
        .withColumn("other", F.explode(F.sequence(F.lit(0), other_block_count - 1)))
        .select(
            *combined.columns,
            F.when(is_query, block).otherwise(other_block).alias("row"),
            F.when(is_query, other_block).otherwise(block).alias("column"),
        )
    )

    def match_tile(tile: pa.Table) -> pa.Table:
        sides = (
            tile.filter(mask)
            for mask in (tile["visiting"], pc.invert(tile["visiting"]))
        )
        return _find_top_matches(*sides, k)

    return tiled.groupBy("cell", "row", "column").applyInArrow(
        match_tile, _MATCHES_SCHEMA
    )


def _fit_cell_centres(assignments: DataFrame, fan_out: int) -> DataFrame:
    """Fit up to ``fan_out`` unit-norm centres per ``cell``; each ``id`` identifies a subcell."""

    def fit(sample: pa.Table) -> pa.Table:
        points = to_matrix(sample.sort_by("position")["vector"])
        cell = sample["cell"][0].as_py()
        centres = fit_centres(points, np.ones(len(points)), fan_out)
        normalised = centres / np.maximum(
            np.linalg.norm(centres, axis=1, keepdims=True), 1e-9
        )
        ids = [f"{cell}/{index}" for index in range(len(normalised))]
        return pa.table(
            {"id": ids, "vector": from_matrix(normalised), "cell": [cell] * len(ids)}
        )

    samples = top_n_per_group(
        assignments, ["cell"], [F.xxhash64("id"), "id"], SAMPLE_PER_CENTRE * fan_out
    )
    schema = "id string, vector array<double>, cell string"
    return checkpoint(samples.groupBy("cell").applyInArrow(fit, schema))


def _assign_to_subcells(
    vectors: DataFrame,
    assignments: DataFrame,
    centres: DataFrame,
    probe_count: int,
    block_rows: int,
) -> DataFrame:
    """Return one row per vector for each of its ``probe_count`` nearest subcells.

    Only subcells of the vector's currently assigned cells are considered.
    """
    nearest = _keep_top_matches(
        _match_in_cells(assignments, centres, probe_count, block_rows), probe_count
    )
    return vectors.join(
        checkpoint(nearest.select("id", F.col("other").alias("cell"))), "id"
    )


def _find_exact_neighbours(
    queries: pa.Table, candidates: DataFrame, k: int
) -> DataFrame:
    """Find the exact top ``k`` candidates for a small set of queries in a single pass."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_matches(queries, pa.table(batch), k + 1).to_batches()

    return _keep_top_matches(
        candidates.mapInArrow(search, _MATCHES_SCHEMA).filter("id != other"), k
    )


def _estimate_probe_count(
    queries: pa.Table,
    relevant_matches: DataFrame,
    levels: list[DataFrame],
    k: int,
    recall: float,
) -> int:
    """Estimate the number of cells to probe per level.

    The target is for a ``recall`` fraction of the queries to reach ``k`` relevant matches. A match
    is reached if, at every level, its cell is among the probed cells nearest to the query.
    """
    required_probes = relevant_matches.select("id", "cell", F.lit(1).alias("visits"))
    for depth, centres in enumerate(levels, 2):
        cell_ranks = _find_exact_neighbours(queries, centres, centres.count())
        level_matches = required_probes.withColumn(
            "other", F.substring_index("cell", "/", depth)
        )
        probe_count = F.greatest("visits", "position").alias("visits")
        required_probes = level_matches.join(cell_ranks, ["id", "other"]).select(
            "id", "cell", probe_count
        )
    lowest_probe_counts = top_n_per_group(required_probes, ["id"], ["visits"], k)
    return (
        lowest_probe_counts.agg(F.percentile_approx("visits", recall)).first()[0] or 1
    )


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    recall: float,
    tolerance: float,
    block_values: int = VALUES_PER_BLOCK,
    max_fan_out: int = FAN_OUT,
) -> DataFrame:
    """Find each vector's approximate ``k`` nearest neighbours, with their exact ``similarity``.

    The probe count is tuned so that a ``recall`` fraction of a sample's matches is within
    ``tolerance`` of the true k-th highest similarity. Returns ``id``, ``other``, ``similarity``
    and ``position``.
    """
    vectors = vectors.select("id", "vector")
    queries = (
        vectors.orderBy(F.hash("id"), "id").limit(max(TUNING_QUERIES, k + 1)).toArrow()
    )
    if not len(queries):
        return _keep_top_matches(
            vectors.sparkSession.createDataFrame([], _MATCHES_SCHEMA), k
        )
    row_count = vectors.count()
    block_rows = max(1, block_values // len(queries["vector"][0]))
    cell_count = 1 + math.sqrt(row_count) / 2 + row_count / ROWS_PER_CELL
    depth = math.ceil(math.log(cell_count, max_fan_out))

    root = assignments = vectors.withColumn("cell", F.lit(""))
    levels = []
    for _ in range(depth):
        levels.append(
            _fit_cell_centres(assignments, math.ceil(cell_count ** (1 / depth)))
        )
        assignments = _assign_to_subcells(
            vectors, assignments, levels[-1], 1, block_rows
        )

    exact_matches = _find_exact_neighbours(queries, vectors, max(k, TUNING_NEIGHBOURS))
    kth = F.min(F.when(F.col("position") <= k, F.col("similarity"))).over(
        Window.partitionBy("id")
    )
    relevant_matches = exact_matches.withColumn("kth", kth).filter(
        F.col("similarity") >= F.col("kth") - tolerance
    )
    matches_with_cell = relevant_matches.join(
        assignments.select(F.col("id").alias("other"), "cell"), "other"
    )
    probe_count = _estimate_probe_count(queries, matches_with_cell, levels, k, recall)
    probes = root
    for centres in levels:
        probes = _assign_to_subcells(vectors, probes, centres, probe_count, block_rows)

    # Also compare every vector with the same k + 1 vectors to guarantee k matches in sparse cells.
    fallback = queries.slice(0, k + 1)

    def match_fallback(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_matches(pa.table(batch), fallback, k + 1).to_batches()

    # Keep at most k + 1 duplicates of a vector, which is enough for any query's neighbours.
    non_fallback = assignments.filter(~F.col("id").isin(fallback["id"].to_pylist()))
    candidates = top_n_per_group(non_fallback, ["vector", "cell"], ["id"], k + 1).drop(
        "position"
    )
    matches = _match_in_cells(probes, candidates, k + 1, block_rows)
    matches = matches.union(vectors.mapInArrow(match_fallback, _MATCHES_SCHEMA))
    return _keep_top_matches(matches.filter("id != other"), k)
