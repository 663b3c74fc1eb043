"""Tests that sketch-based near-duplicate groups match brute-force connected components."""

import random
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq

from coinstrata.llm import near_dedup, queries
from coinstrata.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from tests.brute_force import components_of
from tests.llm.samples import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)


def brute_force_near_dedup(rows):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= 75 * len(shingles[a] | shingles[b])
    ]
    component_ids = components_of(shingles, edges)
    return sorted(
        (i, len(shingles[i]), component_ids[i], component_ids[i] == i) for i in shingles
    )


def test_chains_frequent_passages_and_borderline_groups_match_brute_force(spark):
    rng = random.Random(1)
    tokens = words(rng, 900)
    passage = generate_text(rng, 90)
    original = words(rng, 120)
    # Adjacent windows have a Jaccard similarity of exactly 0.75; other pairs are below the threshold.
    texts = [" ".join(tokens[start : start + 74]) for start in range(0, 400, 10)]
    texts += [" ".join(tokens[start : start + 74]) for start in range(500, 800, 11)]
    texts += [
        f"{generate_text(rng, rng.randrange(5, 60))} {passage}" for _ in range(150)
    ]
    for _ in range(150):
        replacements = dict(zip(rng.sample(range(120), 3), words(rng, 3)))
        texts.append(
            " ".join(replacements.get(i, word) for i, word in enumerate(original))
        )
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert sorted(
        group_near_duplicates(make_documents_df(spark, rows)).collect()
    ) == brute_force_near_dedup(rows)


def test_large_groups_verify_few_candidate_pairs_per_document(spark, monkeypatch):
    rng, pair_counts = random.Random(2), []
    original_confirmed = near_dedup._ComponentFinder.confirmed

    def count_and_confirm_pairs(finder, pairs_df, *tables):
        pair_counts.append(pairs_df.count())
        return original_confirmed(finder, pairs_df, *tables)

    monkeypatch.setattr(
        near_dedup._ComponentFinder, "confirmed", count_and_confirm_pairs
    )
    original = generate_text(rng, 150)
    passage = generate_text(rng, 80)
    texts = [f"{original} {generate_text(rng, 4)}" for _ in range(1_500)]
    texts += [f"{generate_text(rng, 20 + n % 40)} {passage}" for n in range(1_500)]
    result_df = group_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert result_df.filter("kept").count() == 1_501
    assert sum(pair_counts) < 3 * len(texts)


def test_handles_edge_cases_duplicate_rows_and_long_texts(spark):
    long_text = generate_text(random.Random(3), 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One two"),
        (5, "one\t TWO\n"),
        (None, "one two"),
    ]
    rows += [
        (6, "É"),
        (7, "é"),
        (7, "é"),
        (7, "a b c d e a b c d e"),
        (None, "one two"),
    ]
    rows += [(9, long_text), (8, f"{long_text} more")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))

    assert Counter(group_near_duplicates(docs_df).collect()) == Counter(
        [
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
            (4, 1, 4, True),
            (5, 1, 4, False),
        ]
        + [
            (None, 1, 4, False),
            (6, 1, 6, True),
            (7, 1, 7, True),
            (7, 1, 7, True),
            (7, 5, 7, True),
        ]
        + [(None, 1, None, True), (9, 149_996, 8, False), (8, 149_997, 8, True)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and deduplicated_df.count() == len(rows) - 3
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = brute_force_near_dedup(zip(table["doc_id"], table["text"]))
    assert sorted(queries.near_copies(spark, sample_dir).collect()) == expected
