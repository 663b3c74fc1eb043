"""Shared classifier helpers: bounded training samples and scoring with a broadcast model."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.llm.corpus import apply_text_udf, text_or_empty

THRESHOLD = 0.5


def get_valid_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per labelled ``doc_id`` in ``docs``. Conflicts resolve to 1."""
    valid = labels.select("doc_id", "label").filter(F.col("label").isin(0, 1))
    deduplicated = valid.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    return deduplicated.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample deterministically by taking the rows with the smallest ``doc_id`` hashes."""
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto each sampled label, taking the maximum text for duplicate ids."""
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def with_scores(
    docs: DataFrame, score_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Add each text's ``score`` and ``predicted`` (1 if the score is >= ``THRESHOLD``, else 0)."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(score_fn)
    )

    def load_scorer() -> Callable[[pa.Array], pa.Array]:
        scorer = cloudpickle.loads(broadcast_model.value)
        return lambda texts: pa.array(scorer(texts), pa.float64())

    scored = docs.withColumn("score", apply_text_udf(load_scorer, "double"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
