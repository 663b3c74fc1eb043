"""Tests that block-max pruning returns the same top-k results as a full scan."""

import duckdb
import numpy as np

from coinstrata.definitions import load_sql
from coinstrata.llm import queries
from coinstrata.llm.block_search import BlockIndex, quantise, search_top_k
from tests.llm.samples import with_conflicting_columns


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(quantise(with_conflicting_columns(df)))


def test_top_k_handles_ties_across_shards_and_query_blocks(spark):
    matrix = np.random.default_rng(0).integers(-2, 3, (500, 4))
    vectors = make_vectors_df(spark, list(enumerate((matrix / 1_024).tolist())))
    actual = search_top_k(vectors.filter("vec_id % 10 = 0"), vectors, 7, 120, 16)

    expected = []
    for query_id in range(0, 500, 10):
        ranked = sorted(
            (-score, i)
            for i, score in enumerate(matrix @ matrix[query_id])
            if i != query_id
        )
        expected += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:7], 1)
        ]
    assert sorted(actual.collect()) == expected


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-500, 500, (20, 16))
    matrix = centroids.repeat(400, axis=0) + rng.integers(-9, 9, (8_000, 16))
    ids, scores, blocks_scanned = BlockIndex.build(np.arange(8_000), matrix).search(
        matrix[0], 0, 10
    )
    assert scores.tolist() == sorted(matrix[1:] @ matrix[0], reverse=True)[:10]
    assert 0 not in ids and blocks_scanned < 0.15 * 500


def test_handles_invalid_duplicate_ragged_and_overflowing_vectors(spark):
    invalid_embeddings = [None, [None, 1.0], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [(0, [1.0, -0.0001]), (1, [0.5])] * 2 + [(2, []), (None, [9.0])]
    rows += [
        (3, [2.0**40, 1 / 1_024, 5.0]),
        (4, [-1e30, 0.0]),
        *enumerate(invalid_embeddings, 5),
    ]
    vectors = make_vectors_df(spark, rows)
    assert sorted(
        search_top_k(vectors.filter("vec_id IN (0, 5)"), vectors).collect()
    ) == [
        (0, 1, 3, 2**60 - 1),
        (0, 2, 1, 2**19),
        (0, 3, 1, 2**19),
        (0, 4, 2, 0),
        (0, 5, 4, -(2**63)),
    ]


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(0, [1.0])])
    for query_df, corpus_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert search_top_k(query_df, corpus_df).collect() == []


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(load_sql("nearest_vectors")).fetchall()
    assert sorted(queries.nearest_vectors(spark, sample_dir).collect()) == sorted(
        expected
    )
