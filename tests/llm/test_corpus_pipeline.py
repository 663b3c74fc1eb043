"""Tests that each corpus pipeline stage removes only the content it targets."""

import random

import pytest

import corpus_pipeline
from coinstrata.llm.corpus import stored
from tests.llm.samples import (
    make_documents_df,
    generate_text,
    generate_toxic_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write synthetic documents and labels, and return their directory and the texts by ID."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: generate_toxic_text(rng, 120) if n < 60 else generate_text(rng, 120)
        for n in range(260)
    }
    passage = generate_text(rng, 60)
    texts |= {300: texts[100], 301: f"{texts[101]} tail", 302: None, 303: " "}
    texts |= {304: f"{generate_text(rng, 90)}:{passage}", 305: passage}
    texts |= {306: generate_text(rng, 40_000), None: generate_text(rng, 50)}
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*texts.items(), (102, texts[102])])
    )
    docs_df = docs_df.selectExpr("*", "BIGINT(length(text)) AS n_chars")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, int(n < 60)) for n in range(260) if n % 7]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir), texts


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, corpus):
    data_dir, texts = corpus
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    schema, remaining_ids = docs_df.schema, set(texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(60), [100], [301], [305]]
    ):
        docs_df = stored(stage(spark, docs_df, data_dir))
        remaining_ids -= set(removed_ids)
        assert docs_df.schema == schema
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == remaining_ids

    expected = {**texts, 304: texts[304].partition(":")[0] + ":"}
    for row in docs_df.collect():
        assert (row.text, row.kept, row.score) == (
            expected[row.doc_id],
            "extra",
            "extra",
        )
        assert row.n_chars == (row.text and len(row.text))
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    assert packed_df.filter("piece = 0").count() == len(remaining_ids)


def test_empty_corpus_returns_no_sequences(spark, corpus, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{corpus[0]}/{table}").limit(0).write.parquet(
            str(tmp_path / table)
        )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed_df.columns and packed_df.count() == 0
