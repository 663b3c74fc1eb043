"""Predefined corpus queries that run each operator on a full table, with digests replacing texts."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.llm import (
    block_search,
    exact_dedup,
    line_dedup,
    near_dedup,
    packing,
    quality,
    sentence_pieces,
    substring_dedup,
    toxicity,
)
from coinstrata.llm.corpus import read_table, text_or_empty

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"

# Maps each label to (number of folds, index of the fold held out from training).
HELD_OUT_FOLDS = {"toxic": (5, 0), "quality": (3, 1)}


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out(label_col: str) -> Column:
    num_folds, held_out_fold = HELD_OUT_FOLDS[label_col]
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(
        held_out_fold
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``), excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(label_col))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    return exact_dedup.mark_exact_duplicates(_read_texts(spark, sf_dir)).drop("text")


def piece_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = sentence_pieces.PieceModel.load(
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    encoded = sentence_pieces.encode(_read_texts(spark, sf_dir), model)
    return sentence_pieces.decode(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts and a digest of the remaining bytes."""
    num_bytes = F.octet_length(text_or_empty()).cast("long")
    return substring_dedup.remove_duplicate_substrings(
        _read_texts(spark, sf_dir)
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = _read_texts(spark, sf_dir)
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", _is_held_out("toxic").alias("held_out"), "score", "predicted"
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove later occurrences of duplicate lines and report each document's removed runs."""
    num_removed = F.aggregate(
        "removed_runs.length", F.lit(0).cast("long"), lambda total, n: total + n
    )
    return line_dedup.remove_repeated_lines(_read_texts(spark, sf_dir)).select(
        "doc_id",
        F.size(F.split(text_or_empty(), "\n")).cast("long").alias("n_lines"),
        num_removed.alias("n_removed"),
        *line_dedup.ADDED_COLUMNS,
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its checksum."""
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.tokenise_and_chunk(_read_texts(spark, sf_dir), path)
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = _read_texts(spark, sf_dir)
    forest = quality.fit_quality(docs, read_training_labels(spark, sf_dir, "quality"))
    scored = quality.score_quality(docs, forest)
    return scored.select(
        "doc_id", _is_held_out("quality").alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 embeddings by inner product for each ``vec_id`` divisible by 100."""
    vectors = block_search.quantise(read_table(spark, sf_dir, "embeddings"))
    return block_search.search_top_k(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_dedup.group_near_duplicates(_read_texts(spark, sf_dir))
