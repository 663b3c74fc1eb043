"""Tests that packing preserves the reference token IDs and uses a near-minimal sequence count."""

import random
import weakref
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coinstrata.llm import queries
from coinstrata.llm.linear_grouping import best_fit, plan_bins, round_up
from coinstrata.llm.packing import assemble_sequences, tokenise_and_chunk, pack
from coinstrata.llm.word_tokens import TextTokenizer
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)

TOKENIZER_PATH = get_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(
    scope="module", params=[TOKENIZER_PATH, get_tokenizer_path("byte_bpe_50k.json")]
)
def tokenizers(request):
    return TextTokenizer(Path(request.param).read_text()), Tokenizer.from_file(
        request.param
    )


def expected_pieces(rows, capacity):
    reference_tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def sequence_lengths(packed_rows):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text("aJsStÉéß×÷'., \n\x1c\x85̸̌<1"), min_size=1, max_size=4
    )
)
def test_token_ids_match_reference_tokenizer(tokenizers, texts):
    tokenizer, reference_tokenizer = tokenizers
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer(pa.array(texts, pa.string())).to_pylist() == expected


def test_lengths_are_rounded_up_within_groups_of_equal_cardinality():
    rounded = round_up({9: 1, 8: 3, 6: 1, 5: 1}, groups=3)
    assert {size: list(length_counts) for size, length_counts in rounded.items()} == {
        9: [(9, 1), (8, 1)],
        8: [(8, 2)],
        6: [(6, 1), (5, 1)],
    }


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**11)),
    st.sampled_from([(3, 0.1), (512, 0.1), (512, 1 / 3)]),
)
def test_bin_plan_assigns_each_item_exactly_once(histogram, grouping):
    assigned_counts = Counter()
    for bins in plan_bins(histogram, 60, *grouping):
        assert (
            0
            <= bins.free
            == 60 - sum(length * count for length, count in bins.contents)
            < 60
        )
        for length, count in bins.contents:
            assigned_counts[length] += count * bins.count
    assert assigned_counts == histogram


def test_bin_plan_uses_fewer_bins_on_best_fit_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1_200}
    assert sum(bins.count for bins in best_fit([], histogram, 100)) == 1_100
    assert sum(bins.count for bins in plan_bins(histogram, 100, large_share=0.2)) == 900


def test_packs_edge_cases_duplicate_rows_and_long_texts(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twin"),
        (None, "twin"),
        (20, "a " * 63),
        (21, "a " * 64),
    ]
    rows.append((22, generate_text(random.Random(1), 50_000)))
    chunks_df = tokenise_and_chunk(
        with_conflicting_columns(make_documents_df(spark, rows)), TOKENIZER_PATH, 64
    )
    packed_df = pack(chunks_df.selectExpr("*", "'x' AS number", "'x' AS offset"), 64)
    actual = packed_df.orderBy("sequence_id", "offset").collect()

    assert Counter(row[:5] for row in actual) == Counter(expected_pieces(rows, 64))
    assert max(sequence_lengths(actual)) == 64 and {row.number for row in actual} == {
        "x"
    }
    sequences = assemble_sequences(packed_df).orderBy("sequence_id").collect()
    assert b"".join(row.ids for row in sequences) == b"".join(row.ids for row in actual)


def test_handles_empty_input_and_rejects_oversized_items(spark):
    assert (
        pack(tokenise_and_chunk(make_documents_df(spark, []), TOKENIZER_PATH)).collect()
        == []
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_bins({9: 1}, 8)


def test_query_packing_is_near_optimal(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = expected_pieces(zip(table["doc_id"], table["text"]), 4_096)
    actual = queries.packed_pieces(spark, sample_dir).collect()

    assert sorted(row[:5] for row in actual) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    lengths = sequence_lengths(actual)
    assert max(lengths) <= 4_096 and len(lengths) <= sum(lengths) / 4_096 + 2


def test_tokenizer_is_freed_immediately_when_unreferenced():
    tokenizer_ref = weakref.ref(
        TextTokenizer(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))
    )
    assert tokenizer_ref() is None
