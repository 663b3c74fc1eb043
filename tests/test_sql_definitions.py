"""Tests that every query expressible in SQL returns the same rows as its SQL definition."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from coinstrata.catalog import QUERIES
from coinstrata.definitions import has_sql
from tests.comparing import assert_same_rows, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
INPUT_FIXTURES = ["sample_dir", "dirty_dir", "empty_dir"]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected test. Queries run concurrently as small ones leave cores idle."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = [
        test for test in request.session.items if "results" in test.fixturenames
    ]
    cases = [test.callspec.params for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["inputs"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["inputs"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("inputs", INPUT_FIXTURES)
def test_query_matches_sql_definition(request, results, inputs, name):
    expected = run_sql(name, request.getfixturevalue(inputs))
    assert_same_rows(results[name, inputs].result(), expected)


@pytest.mark.parametrize(
    ("name", "definition"),
    [
        ("bronze_compact_files", "bronze_partition_contents"),
        ("stream_silver_append", "single_batch_silver"),
    ],
)
def test_deterministic_part_of_query_matches_sql_definition(
    spark, dirty_dir, name, definition
):
    expected = run_sql(definition, dirty_dir)
    assert_same_rows(
        QUERIES[name](spark, dirty_dir).select(*expected.column_names), expected
    )
