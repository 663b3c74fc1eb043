"""Tests that removing later occurrences of repeated line runs matches a brute-force reference."""

import random
import string
import unicodedata
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from coinstrata.llm import queries
from coinstrata.llm.line_dedup import MIN_CHARS, MIN_LINES, remove_repeated_lines
from tests.llm.samples import (
    make_documents_df,
    get_physical_plan,
    with_conflicting_columns,
)


def is_whitespace_or_punctuation(text):
    return all(
        char.isspace()
        or char in string.punctuation
        or unicodedata.category(char)[0] == "P"
        for char in text
    )


def brute_force_line_dedup(rows, min_lines=MIN_LINES, min_chars=MIN_CHARS):
    """Yield (doc_id, removed_runs, kept_text) per row, using a trie of all line runs seen so far."""
    trie = {}
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        removed_mask = [False] * len(lines)
        for start in range(len(lines)):
            node = trie
            for end, line in enumerate(lines[start:], start + 1):
                run = "".join(lines[start:end])
                meets_min_length = end - start >= min_lines or len(run) >= min_chars
                if line in node and (
                    meets_min_length or not is_whitespace_or_punctuation(run)
                ):
                    removed_mask[start:end] = [True] * (end - start)
                node = node.setdefault(line, {})
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(lines)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_text = "\n".join(
            line for line, is_removed in zip(lines, removed_mask) if not is_removed
        )
        yield doc_id, [(run[0], len(run)) for run in removed_runs], kept_text


def collect_results(result_df):
    return sorted(result_df.select("doc_id", "removed_runs", "kept_text").collect())


@pytest.mark.parametrize("lines", [["", "a", "bb", "ccc"], ["", "}", " —", "===", "a"]])
@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 99), (4, 7), (7, 11)])
def test_random_low_cardinality_lines_match_brute_force(
    spark, min_lines, min_chars, lines
):
    rng = random.Random(min_lines)
    rows = [
        (doc_id, "\n".join(rng.choices([*lines, f"u{doc_id}"], k=doc_id % 25)))
        for doc_id in rng.sample(range(1_000), 250)
    ]
    result_df = remove_repeated_lines(
        make_documents_df(spark, rows), min_lines, min_chars
    )
    assert collect_results(result_df) == list(
        brute_force_line_dedup(rows, min_lines, min_chars)
    )


def test_deduplicates_short_footer_and_preserves_formatting_lines(spark):
    # A synthetic 20-character footer.
    footer = "All rights reserved."
    bodies = [f"first {n}\n\nsecond {n}\n}}\nthird {n}" for n in range(50)]
    rows = [(n, f"字\n{body}\n--\n{footer}") for n, body in enumerate(bodies)]
    assert collect_results(remove_repeated_lines(make_documents_df(spark, rows))) == [
        (0, [], rows[0][1]),
        *[(n, [(0, 1), (6, 2)], bodies[n]) for n in range(1, 50)],
    ]


def test_handles_edge_cases_duplicate_rows_and_long_texts(spark):
    footer = "é" * MIN_CHARS
    long_text = "\n".join(map(str, range(30_000)))
    rows = [(None, footer), (1, f"}}\nown\n{footer}"), (2, "}\n"), (3, None), (4, "")]
    rows += [(5, long_text), (5, long_text), (6, f"before\n{long_text}\nafter")]
    result_df = remove_repeated_lines(
        with_conflicting_columns(make_documents_df(spark, rows))
    )

    assert result_df.orderBy("doc_id").select(
        "removed_runs", "kept_text", "line"
    ).collect() == [
        ([], footer, "extra"),
        ([(2, 1)], "}\nown", "extra"),
        ([], "}\n", "extra"),
        *[([], "", "extra")] * 2,
        *[([], long_text, "extra")] * 2,
        ([(1, 30_000)], "before\nafter", "extra"),
    ]
    assert "Python" not in get_physical_plan(result_df)


def test_periodic_and_nested_runs_match_brute_force(spark):
    lines = [f"line {number}" for number in range(20)]
    rows = [(1, "\n" * 30), (2, "a\nb\n" * 12), (3, "\n".join(lines[8:14]))]
    rows += [(4, "\n".join(lines)), (5, "\n".join([*lines[3:], "end", *lines[:5]]))]
    assert collect_results(
        remove_repeated_lines(make_documents_df(spark, rows))
    ) == list(brute_force_line_dedup(rows))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = list(brute_force_line_dedup(zip(table["doc_id"], table["text"])))
    assert collect_results(queries.repeated_lines(spark, sample_dir)) == expected
