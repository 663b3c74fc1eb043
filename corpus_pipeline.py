"""Pipeline that turns raw documents into packed training sequences.

It removes toxic documents, then exact and near duplicates, then remaining duplicate substrings. The
result is tokenised and packed. Each stage is materialised as Parquet and read back by the next, so
losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.llm import exact_dedup, near_dedup, packing, substring_dedup, toxicity
from coinstrata.llm.corpus import read_table, stored
from coinstrata.llm.queries import (
    PACKING_TOKENIZER,
    resolve_tokenizer_path,
    read_training_labels,
)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ID and text, nesting non-text columns in ``document`` to avoid name collisions."""
    non_text_columns = docs.drop("text").columns
    quoted_columns = ["`" + name.replace("`", "``") + "`" for name in non_text_columns]
    return docs.select("doc_id", "text", F.struct(*quoted_columns).alias("document"))


def _unwrap_documents(wrapped: DataFrame, docs: DataFrame) -> DataFrame:
    return wrapped.select("document.*", "text").to(docs.schema.toNullable())


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents predicted non-toxic by a classifier trained on the labels table.

    Texts that are null or have no words are kept. If no document is labelled, all are kept.
    """
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    return _unwrap_documents(
        toxicity.score_toxicity(_wrap_documents(docs), model).filter("predicted = 0"),
        docs,
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest ID. Null and empty texts are treated as equal."""
    return _unwrap_documents(
        exact_dedup.mark_exact_duplicates(_wrap_documents(docs)).filter("kept"), docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster. Texts without words are all kept."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings, recompute ``n_chars`` and drop documents that become empty.

    Texts without duplicate substrings, including null and empty ones, are unchanged.
    """
    has_removed_spans = F.size("removed_spans") > 0
    result = substring_dedup.remove_duplicate_substrings(_wrap_documents(docs))
    result = result.filter(~has_removed_spans | (F.col("kept_text") != ""))
    result = result.withColumn(
        "text", F.when(has_removed_spans, F.col("kept_text")).otherwise(F.col("text"))
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(has_removed_spans, F.length("text")).otherwise(
            F.col("document.n_chars")
        )
        result = result.withColumn(
            "document", F.col("document").withField("n_chars", n_chars)
        )
    return _unwrap_documents(result, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ``ids`` and positions in the packed sequences.

    A null or empty text yields one chunk holding only the EOS token.
    ``packing.assemble_sequences`` concatenates each sequence's token IDs.
    """
    chunks = packing.tokenise_and_chunk(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")))


# Every stage accepts null IDs, duplicate IDs and empty input, and reads texts without truncation.
# All but the last preserve the input columns, regardless of their names.
STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
