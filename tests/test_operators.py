"""Tests for the generic operators: brute-force comparisons and data skew handling."""

import statistics
import tracemalloc
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coinstrata.functions.arrays import from_matrix
from coinstrata.operators import joins, kmeans, ordering, similarity
from coinstrata.operators.components import connected_components
from coinstrata.operators.groups import deduplicate_by_key, top_n_per_group
from coinstrata.operators.kmeans import assign_clusters
from coinstrata.operators.medians import summarise_with_median
from coinstrata.operators.neighbours import nearest_neighbours
from tests import brute_force
from tests.comparing import executed_plan, max_partition_fraction, rows_of, settings
from tests.rows import day


@pytest.fixture
def many_slices(spark):
    """Force 12 shuffle partitions so small inputs are split as they would be at scale."""
    overrides = {
        "spark.sql.shuffle.partitions": 12,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, overrides):
        yield


def test_deduplicate_keeps_entire_max_row_with_nulls_lowest(spark):
    rows = [
        ("a", 1, 9, "x"),
        ("a", 2, None, "z"),
        ("a", 2, 0, None),
        ("b", None, None, None),
    ] * 2
    df = spark.createDataFrame(rows, "key string, time int, first int, second string")
    expected = [("a", 2, 0, None), ("b", None, None, None)]
    assert rows_of(deduplicate_by_key(df, ["key"], ["time"])) == expected


@pytest.mark.parametrize("limit", [3, 1_200])
def test_top_n_per_group(spark, limit):
    df = spark.range(9_000, numPartitions=5).withColumn("small", F.col("id") < 2)
    top_df = top_n_per_group(df, ["small"], [F.desc("id")], limit)
    large_group = [
        (False, position, 9_000 - position) for position in range(1, limit + 1)
    ]
    assert rows_of(top_df, "small", "position", "id") == [
        *large_group,
        (True, 1, 1),
        (True, 2, 0),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition(spark, how):
    join_key = F.when(F.rand(0) < 0.5, 0).otherwise(F.col("id"))
    skewed_df = spark.range(20_000, numPartitions=8).select(
        join_key.alias("key"), F.rand(1).alias("load")
    )
    lookup_df = (
        spark.range(100).groupBy(F.greatest("id", F.lit(0)).alias("key")).count()
    )
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, overrides):
        assert "skew=true" in executed_plan(
            joins.lookup_join(skewed_df, lookup_df, ["key"], how)
        )


def test_broadcasts_only_within_row_limit(spark):
    def get_join_plan(max_rows):
        right_df = joins.broadcast_if_small(spark.range(9), max_rows)
        return executed_plan(spark.range(99).join(right_df, "id"))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" in get_join_plan(9)
        assert "Broadcast" not in get_join_plan(joins.BROADCAST_ROW_LIMIT + 1)


@pytest.mark.usefixtures("many_slices")
def test_ranks_and_running_totals_span_partitions(spark):
    rng = Random(1)
    days = [day(1), *[day(2)] * 4, day(3)]
    rows = [(rng.choice(days), item, rng.randint(1, 9)) for item in range(600)]
    df = spark.createDataFrame(rows, "day date, item int, amount long")
    ranked_df = ordering.rank_within_group(
        df, "day", [F.desc("amount"), "item"], F.col("amount")
    )

    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (row[0], -row[2])), lambda row: row[0]
    ):
        _, items, amounts = zip(*group)
        for position, (item, running_total) in enumerate(
            zip(items, accumulate(amounts)), 1
        ):
            expected.append((item, position, len(items), running_total, sum(amounts)))
    assert rows_of(ranked_df.drop("day", "amount")) == sorted(expected)
    assert max_partition_fraction(ranked_df) < 0.4


@pytest.mark.usefixtures("many_slices")
def test_as_of_join_finds_latest_state_across_partitions(spark):
    rng = Random(2)
    keys = ["alone", "cold", *["hot"] * 8, "stateless"]
    rows = [(row_id, rng.choice(keys), rng.randint(0, 200)) for row_id in range(600)]
    states = [
        ("alone", 0),
        ("cold", 50),
        ("cold", 51),
        ("hot", 10),
        ("hot", 190),
        ("unused", 5),
    ]
    joined_df = ordering.join_as_of(
        spark.createDataFrame(rows, "id int, key string, time int"),
        spark.createDataFrame(states, "key string, since int"),
        "key",
        "time",
        "since",
        "id",
    )

    def get_latest_state_time(key, time):
        return max(
            (
                since
                for state_key, since in states
                if state_key == key and since <= time
            ),
            default=None,
        )

    expected = [
        (row_id, get_latest_state_time(key, time)) for row_id, key, time in rows
    ]
    assert rows_of(joined_df, "id", "state.since") == expected
    assert max_partition_fraction(joined_df) < 0.4


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = Random(3)
    groups = [
        [rng.gauss(0, 1) for _ in range(size)]
        for size in (1, 2, 3, 4, 7, 10, 999, 2_000)
    ]
    groups += [[5.0] * 50, [0.0] * 300 + [1.0] * 300, []]
    rows = [
        (group_id, value)
        for group_id, values in enumerate(groups)
        for value in [None, *values]
    ]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "part int, value double")
    summary_df = summarise_with_median(
        df, ["part"], "value", {"size": F.count("value")}, accuracy
    )
    assert rows_of(summary_df) == [
        (group_id, len(values), statistics.median(values) if values else None)
        for group_id, values in enumerate(groups)
    ]


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(100)]
    edges += [("hub", f"spoke{i}") for i in range(60)]
    edges += [("", "é"), ("é", ""), ("é", "é")]
    edges_df = spark.createDataFrame(edges, "one string, other string")
    components_df = connected_components(edges_df)
    assert "Arrow" not in components_df._jdf.queryExecution().executedPlan().toString()
    labels = components_df.toPandas()
    min_nodes = labels.groupby("component")["node"].transform("min")
    nodes = {node for edge in edges for node in edge}
    assert dict(zip(labels["node"], min_nodes)) == brute_force.components_of(
        nodes, edges
    )


def test_clusters_are_independent_of_partitioning(spark):
    rng = Random(4)
    rows = [(row_id, rng.random(), rng.random() * 1e6, 7.0) for row_id in range(400)]
    df = spark.createDataFrame(rows, "id int, x double, y double, constant double")
    first, second = (
        rows_of(assign_clusters(input_df, "id", ["x", "y", "constant"], 5))
        for input_df in (df, df.repartition(3, "y"))
    )
    assert first == second
    assert {row[-1] for row in first} == set(range(5))


def test_rare_points_get_separate_clusters(spark):
    df = spark.range(40_000).withColumn("x", F.greatest(F.col("id"), F.lit(39_996.0)))
    assignments = rows_of(
        assign_clusters(df, "id", ["x"], 6).select("x", "cluster").distinct()
    )
    assert len(assignments) == len({cluster for _, cluster in assignments}) == 4


def test_single_outlier_in_large_input_gets_its_own_cluster(spark):
    points = pd.DataFrame(
        np.random.default_rng(6).normal(size=(70_000, 3)), columns=[*"xyz"]
    )
    points.loc[12_345, "z"] = 5e4
    df = spark.createDataFrame(pa.table(points.reset_index()))
    result = (
        assign_clusters(df, "index", [*"xyz"], 6)
        .toArrow()
        .to_pandas()
        .set_index("index")
    )
    labels = result.pop("cluster")
    z_scores = (result - result.mean()) / result.std()
    assert (labels == labels[12_345]).sum() == 1
    assert ((z_scores - z_scores.groupby(labels).transform("mean")) ** 2).mean(
        axis=None
    ) < 0.25


def test_kmeans_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        assign_clusters(
            spark.range(999).selectExpr("id", "id * id AS x"), "id", ["x"], 4
        )


@pytest.fixture(scope="module")
def vectors() -> pd.DataFrame:
    """Build unit vectors: random directions, a dense cluster (a third of all rows) and duplicates."""
    rng = np.random.default_rng(5)
    random_points = rng.normal(size=(1_200, 6))
    dense_cluster = 1 + rng.normal(scale=0.05, size=(700, 6))
    points = np.vstack(
        [random_points, dense_cluster, np.tile(random_points[0], (150, 1))]
    )
    return brute_force.normalize_rows(
        pd.DataFrame(points).rename(index="v{:04}".format)
    )


def make_vectors_df(spark, vectors: pd.DataFrame):
    rows = list(zip(vectors.index, vectors.to_numpy().tolist()))
    return spark.createDataFrame(rows, "id string, vector array<double>")


def test_similarity_edges_preserve_components_and_are_sparse(spark, vectors):
    df = make_vectors_df(spark, vectors)
    edges = similarity.find_similarity_edges(df, 0.95, block_values=1_800).collect()
    assert brute_force.components_of(vectors.index, edges) == brute_force.clusters_of(
        vectors, 0.95
    )
    assert len(edges) < 10 * len(vectors)


def test_similarity_search_compares_under_a_thousandth_of_pairs_at_scale(spark):
    rng = np.random.default_rng(7)
    num_vectors = 80_000
    market = rng.normal(size=120)
    sectors = rng.normal(size=(12, 120))
    points = rng.uniform(0, 1.2, (num_vectors, 1)) * market + 0.6 * rng.choice(
        sectors, num_vectors
    )
    points += rng.normal(size=points.shape)
    points[:500] = points[500:1_000] + rng.normal(scale=0.3, size=(500, 120))
    unit_vectors = from_matrix(points / np.linalg.norm(points, axis=1, keepdims=True))
    df = spark.createDataFrame(
        pa.table({"id": np.arange(num_vectors).astype(str), "vector": unit_vectors})
    )

    cosine_count = spark.sparkContext.accumulator(0)
    edges = similarity.find_similarity_edges(df, 0.85, cosines=cosine_count).collect()
    assert {tuple(sorted(map(int, edge))) for edge in edges} == {
        (n, n + 500) for n in range(500)
    }
    assert 500 <= cosine_count.value < num_vectors**2 / 2 / 1_000


def test_similarity_edges_span_strip_and_block_boundaries(spark, vectors, monkeypatch):
    monkeypatch.setattr(similarity, "STRIP_ROWS", 73)
    edges = similarity.find_similarity_edges(
        make_vectors_df(spark, vectors), 0.95, 1_800
    ).collect()
    assert brute_force.components_of(vectors.index, edges) == brute_force.clusters_of(
        vectors, 0.95
    )


def test_tile_search_peak_memory_is_below_tile_size(spark, monkeypatch):
    points = np.random.default_rng(8).normal(size=(40_000, 120))
    unit_vectors = from_matrix(points / np.linalg.norm(points, axis=1, keepdims=True))
    ids = np.arange(len(points)).astype(str)
    df = spark.createDataFrame(pa.table({"id": ids, "vector": unit_vectors}))
    original_search = similarity._TileSearch.links
    tiles_within_budget = spark.sparkContext.accumulator(0)

    def search_with_memory_tracing(self, tile):
        tracemalloc.start()
        edges = original_search(self, tile)
        tiles_within_budget.add(int(tracemalloc.get_traced_memory()[1] < tile.nbytes))
        tracemalloc.stop()
        return edges

    monkeypatch.setattr(similarity._TileSearch, "links", search_with_memory_tracing)
    assert similarity.find_similarity_edges(df, 0.85).collect() == []
    assert (
        tiles_within_budget.value
        == similarity.MIN_BLOCKS * (similarity.MIN_BLOCKS + 1) / 2
    )


@pytest.mark.parametrize("max_fan_out", [64, 6])
def test_nearest_neighbours_meet_recall_threshold(spark, vectors, max_fan_out):
    df = make_vectors_df(spark, vectors)
    matches = nearest_neighbours(df, 5, 0.97, 0.02, 1_800, max_fan_out).toPandas()
    assert len(matches) == 5 * len(vectors)
    assert brute_force.approximate_recall(vectors, matches, 0.02) >= 0.93


def test_nearest_neighbours_returns_all_other_vectors_when_fewer_than_k(spark, vectors):
    matches = nearest_neighbours(
        make_vectors_df(spark, vectors[:3]), 5, 0.97, 0.02
    ).toPandas()
    assert len(matches) == 6
    assert brute_force.approximate_recall(vectors[:3], matches, 1e-9) == 1
