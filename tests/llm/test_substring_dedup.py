"""Tests that suffix sorting by prefix-free parsing and substring deduplication match brute force."""

import random
from collections import Counter
from hashlib import sha256
from itertools import compress, groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coinstrata.llm import queries, substring_dedup
from coinstrata.llm.prefix_free import Parsing
from coinstrata.llm.substring_dedup import remove_duplicate_substrings
from tests.comparing import settings as session_settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)


def brute_force_substring_dedup(rows, min_bytes=200):
    """Yield the ID, original byte length, removed span count and remaining bytes of each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        t[i : i + min_bytes] for _, t in texts for i in range(len(t) - min_bytes + 1)
    )
    for doc_id, text in texts:
        keep_mask = bytearray([1]) * len(text)
        for start in range(len(text) - min_bytes + 1):
            if counts[text[start : start + min_bytes]] > 1:
                keep_mask[start : start + min_bytes] = bytes(min_bytes)
        num_spans = sum(not is_kept for is_kept, _ in groupby(keep_mask))
        yield doc_id, len(text), num_spans, bytes(compress(text, keep_mask))


def assert_matches_brute_force(spark, rows, min_bytes=200, **options):
    result = remove_duplicate_substrings(
        with_conflicting_columns(make_documents_df(spark, rows)), min_bytes, **options
    ).collect()
    lengths = [
        len(r.kept_bytes) + sum(span.length for span in r.removed_spans) for r in result
    ]
    actual = [
        (r.doc_id, n, len(r.removed_spans), r.kept_bytes)
        for r, n in zip(result, lengths)
    ]
    assert Counter(actual) == Counter(brute_force_substring_dedup(rows, min_bytes))
    assert all(row["key"] == row["spans"] == "extra" for row in result)
    return result


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abracadabra\0\0"]), min_size=1
    ),
    st.sampled_from([2, 5, 32]),
)
def test_prefix_free_parsing_produces_suffix_array(parts, period):
    text = b"".join(parts) * 3
    suffix_array = Parsing.of(np.frombuffer(text, np.uint8), period).sort_suffixes(
        np.arange(len(text))
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_repetitive_text_has_a_small_dictionary():
    text = generate_text(random.Random(0), 100).encode() * 100
    assert Parsing.of(np.frombuffer(text, np.uint8)).dictionary.nbytes < len(text) / 20


def test_handles_boundaries_overlaps_and_edge_cases(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, split_text = (
        generate_text(rng, 60).replace("é", "e")[:n] for n in (200, 199, 300)
    )
    duplicate_text = generate_text(rng, 50)
    long_text = generate_text(rng, 50_000)
    texts = [
        f"<{at_threshold}>",
        at_threshold,
        f"({below_threshold})",
        f"[{below_threshold}]",
        split_text,
        split_text[:150],
        split_text[150:],
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "xyz" * 400,
        long_text,
        long_text[120_000:130_000],
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (None, duplicate_text),
        (None, duplicate_text),
        (0, generate_text(rng, 80)),
    ]
    assert_matches_brute_force(spark, rows)


@pytest.mark.parametrize(("size", "shard_size"), [(200, 2_048), (200, 5), (21, 50)])
def test_near_duplicates_and_frequent_passage_match_brute_force(
    spark, size, shard_size
):
    rng = random.Random(2)
    passage = generate_text(rng, 150)
    spans = [sorted(rng.sample(range(len(passage)), 2)) for _ in range(300)]
    texts = [
        generate_text(rng, 9) + passage[a:b] + generate_text(rng, 9)
        for a, b in spans[:200]
    ]
    base_text = generate_text(rng, 150)
    texts += [
        base_text[:a] + "#" + base_text[a:b] + "?" + base_text[b:]
        for a, b in spans[200:]
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), size, shard_size=shard_size
    )


def test_detects_duplicate_rows_across_batches_without_shard_skew(spark, monkeypatch):
    original_repeats_in_shard = substring_dedup._repeats_in_shard

    def find_repeats_with_size_limit(shard, min_bytes):
        if len(shard) > 50:
            raise MemoryError
        return original_repeats_in_shard(shard, min_bytes)

    monkeypatch.setattr(
        substring_dedup, "_repeats_in_shard", find_repeats_with_size_limit
    )
    rng = random.Random(4)
    rows = [(None, generate_text(rng, 50))] * 100 + [(1, generate_text(rng, 50))] * 2
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        assert_matches_brute_force(spark, [*rows, (2, generate_text(rng, 50))])


def test_splitting_multibyte_character_leaves_valid_text(spark):
    shared = generate_text(random.Random(3), 50)
    result = assert_matches_brute_force(
        spark, [(1, f"a{shared}é!"), (2, f"b{shared}è?")]
    )
    assert sorted((row.kept_bytes, row.kept_text) for row in result) == [
        (b"a\xa9!", "a!"),
        (b"b\xa8?", "b?"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_query_digests_match_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(kept_bytes),
            num_spans,
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, num_bytes, num_spans, kept_bytes in brute_force_substring_dedup(
            zip(table["doc_id"], table["text"])
        )
    ]
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_downstream_filter_does_not_evaluate_udf_twice(spark):
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, [(1, "text")])
    ).filter("kept_text != ''")
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
