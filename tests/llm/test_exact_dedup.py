"""Tests that exact deduplication is correct regardless of Bloom filter false positives."""

from collections import Counter
from hashlib import sha256

import duckdb
import pytest

from coinstrata.definitions import load_sql
from coinstrata.llm import queries
from coinstrata.llm.exact_dedup import (
    ADDED_COLUMNS,
    mark_exact_duplicates,
    split_duplicate_candidates,
)
from tests.llm.samples import (
    make_documents_df,
    get_physical_plan,
    with_conflicting_columns,
)


def test_keeps_highest_doc_id_and_handles_edge_cases(spark):
    long_text = "x" * 3_000_000
    rows = [(1, "a"), (7, "a"), (None, "a"), (2, "A"), (3, "a "), (4, None), (5, "")]
    rows += [
        (6, "twin"),
        (6, "twin"),
        (8, long_text),
        (9, long_text),
        (10, long_text + "y"),
    ]
    marked_rows = mark_exact_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()

    assert Counter(
        (r.doc_id, r.keep_id, r.group_size, r.kept) for r in marked_rows
    ) == Counter(
        [
            (1, 7, 3, False),
            (7, 7, 3, True),
            (None, 7, 3, False),
            (2, 2, 1, True),
            (3, 3, 1, True),
        ]
        + [(4, 5, 2, False), (5, 5, 2, True), (6, 6, 2, True), (6, 6, 2, False)]
        + [(8, 9, 2, False), (9, 9, 2, True), (10, 10, 1, True)]
    )
    assert all(
        r.text_sha256 == sha256((r.text or "").encode()).hexdigest()
        for r in marked_rows
    )
    assert {(r["row"], r["hash"], r["a.b"]) for r in marked_rows} == {("extra",) * 3}


def test_empty_input_returns_no_rows(spark):
    marked_df = mark_exact_duplicates(make_documents_df(spark, []))
    assert (
        marked_df.columns == ["doc_id", "text", *ADDED_COLUMNS]
        and marked_df.count() == 0
    )


@pytest.fixture
def a_third_copies(spark):
    text_expr = "IF(id % 3 = 0, 'hot', CAST(id AS STRING)) AS text"
    return spark.range(60_000).selectExpr("id AS doc_id", text_expr)


def test_unique_rows_avoid_shuffle_and_python_udfs(a_third_copies):
    unique_df, candidates_df = split_duplicate_candidates(a_third_copies)
    assert 20_000 <= candidates_df.count() < 20_400
    assert "hashpartitioning" not in get_physical_plan(
        unique_df
    ) and "Python" not in get_physical_plan(unique_df)


@pytest.mark.parametrize("max_filter_bytes", [1, 1 << 20])
def test_result_is_independent_of_bloom_filter_size(a_third_copies, max_filter_bytes):
    marked_df = mark_exact_duplicates(a_third_copies, max_filter_bytes)
    counts = marked_df.groupBy("group_size", "kept").count().collect()
    assert set(counts) == {
        (1, True, 40_000),
        (20_000, True, 1),
        (20_000, False, 19_999),
    }


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(load_sql("exact_copies")).fetchall()
    assert sorted(queries.exact_copies(spark, sample_dir).collect()) == sorted(expected)
