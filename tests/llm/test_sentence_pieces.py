"""Tests that the backtracking encoder and the decoder match the SentencePiece library."""

import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from coinstrata.llm import queries
from coinstrata.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    PieceModel,
    decode,
    encode,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" \u2581aet-=\n*é"), min_size=1, max_size=5))
def test_encoding_matches_sentencepiece(library, encoder, texts):
    assert encoder(pa.array(texts, pa.string())).to_pylist() == library.encode(texts)


def test_backtracking_handles_concatenated_pieces_and_merge_ties(
    library, model, encoder
):
    rng, pieces = random.Random(1), list(model.ids)
    texts = ["".join(rng.choices(pieces, k=6)) for _ in range(3_000)]
    texts += [f"a{char * length}b" for char in " -=a" for length in range(80)]
    assert encoder(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decoding_matches_sentencepiece(library, model):
    rng = random.Random(2)
    edge_case_ids = [
        0,
        1,
        2,
        259,
        264,
        28_705,
        *(3 + byte for byte in " é€🙂\u2581".encode()),
    ]
    id_lists = [rng.choices(edge_case_ids, k=rng.randrange(7)) for _ in range(3_000)]
    id_lists += [rng.choices(range(32_000), k=20) for _ in range(300)]
    decoded = PieceDecoder(model)(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(ids) for ids in id_lists]


def test_handles_edge_cases_duplicate_rows_and_long_texts(spark, library, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        generate_text(random.Random(3), 200_000),
        "ab" * 20_000,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    rows = decode(encode(docs_df, model), model).collect()

    assert [row.ids for row in rows] == library.encode([text or "" for text in texts])
    assert all(
        row.decoded == library.decode(row.ids) and row["row"] == "extra" for row in rows
    )


def test_handles_null_ids_and_empty_input(spark, model):
    ids_df = spark.createDataFrame([(None,), ([264, None, 264],)], "ids array<int>")
    assert [row.decoded for row in decode(ids_df, model).collect()] == ["", "a a"]
    assert decode(encode(make_documents_df(spark, []), model), model).collect() == []


def test_query_digests_match_sentencepiece(spark, sample_dir, library):
    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = library.encode(doc["text"] or "")
        texts = [",".join(map(str, ids)), library.decode(ids)]
        expected.append(
            (doc["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert sorted(queries.piece_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )
