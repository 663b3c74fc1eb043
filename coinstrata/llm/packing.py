"""Pack tokenised documents into training sequences, splitting only those that exceed the capacity.

Only the histogram of chunk lengths is collected, and ``linear_grouping`` plans the bins from it.
The plan assigns a slot to the n-th chunk of each length, so chunks are ranked and joined to it.
"""

import zlib
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.llm.corpus import stored, text_or_empty
from coinstrata.llm.linear_grouping import BinGroup, plan_bins
from coinstrata.llm.text_arrays import (
    binary_array,
    iter_slices,
    lengths_to_offsets,
    positions_within_runs,
)
from coinstrata.llm.word_tokens import TextTokenizer
from coinstrata.operators.ordering import rank_within_group

SEQUENCE_LENGTH = 4_096
END_ID = 1

ADDED_COLUMNS = ("sequence_id", "offset")

# Larger text slices contain more repeats of each word.
_SLICE_BYTES = 8 << 20
_SLOT_SCHEMA = (
    "length long, first long, last long, times long, sequence long, offset long"
)


def _pieces(
    doc_ids: pa.Array, token_ids: pa.Array, capacity: int, end_id: int
) -> pa.RecordBatch:
    token_counts = token_ids.value_lengths().to_numpy().astype(np.int64)
    terminated_ids = np.insert(
        token_ids.flatten().to_numpy(), token_counts.cumsum(), end_id
    ).astype("<u4")
    chunk_counts = token_counts // capacity + 1
    doc_idx = np.repeat(np.arange(len(token_counts)), chunk_counts)
    chunk_idx = positions_within_runs(chunk_counts)
    lengths = np.minimum(token_counts[doc_idx] + 1 - chunk_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * capacity,
            "length": lengths,
            "ids": binary_array(terminated_ids, lengths_to_offsets(lengths)).cast(
                pa.binary()
            ),
        }
    )


def tokenise_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split into chunks of up to ``capacity`` ids.

    Returns ``doc_id``, the zero-based chunk index ``piece``, its ``start`` in the document, its
    ``length`` and its ``ids`` as little-endian 32-bit integers. A null or empty text yields only
    ``end_id``. Every row is treated as a document, even if its id is null or duplicated. Other
    columns are ignored, and empty input gives no chunks.
    """
    compressed_tokenizer = zlib.compress(Path(tokenizer_path).read_bytes())

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = TextTokenizer(zlib.decompress(compressed_tokenizer).decode())
        for batch in batches:
            token_ids = pa.concat_arrays(
                list(map(tokenize, iter_slices(batch["text"], _SLICE_BYTES)))
            )
            yield _pieces(batch["doc_id"], token_ids, capacity, end_id)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(chunk_batches, schema)


def _generate_slots(plan: list[BinGroup]) -> Iterator[tuple[int, ...]]:
    """Yield the plan's slot assignments as rows of ``_SLOT_SCHEMA``.

    Chunks of a given length ranked ``first`` to ``last`` are placed back to back at ``offset``,
    ``times`` per sequence, in consecutive sequences starting at ``sequence``.
    """
    assigned_counts, sequence_id = Counter(), 0
    for bin_group in plan:
        offset = 0
        for length, chunks_per_bin in bin_group.contents:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += chunks_per_bin * bin_group.count
            yield length, first_rank, assigned_counts[
                length
            ], chunks_per_bin, sequence_id, offset
            offset += chunks_per_bin * length
        sequence_id += bin_group.count


def pack(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both gapless from 0.

    ``chunks`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other lengths
    raise ``ValueError``. Chunks of equal length are assigned in id order, and duplicate rows each
    get their own slot. Input columns named in ``ADDED_COLUMNS`` are replaced, and all others pass
    through. Empty input gives an empty result.
    """
    row = F.struct("*").alias("row")
    indexed_chunks = stored(
        chunks.drop(*ADDED_COLUMNS).select(
            row, F.monotonically_increasing_id().alias("number")
        )
    )
    lengths = indexed_chunks.select("number", "row.doc_id", "row.piece", "row.length")
    plan = plan_bins(dict(lengths.groupBy("length").count().collect()), capacity)
    # Safe to broadcast: the plan has a few sequence layouts per length, regardless of chunk count.
    slots = F.broadcast(
        chunks.sparkSession.createDataFrame(list(_generate_slots(plan)), _SLOT_SCHEMA)
    )

    ranked = rank_within_group(lengths, "length", ["doc_id", "piece", "number"])
    matched_slots = ranked.join(slots, "length").filter(
        "position BETWEEN first AND last"
    )
    assignments = matched_slots.selectExpr(
        "number",
        "sequence + (position - first) DIV times AS sequence_id",
        "offset + (position - first) % times * length AS offset",
    )
    return indexed_chunks.join(assignments, "number").select("row.*", *ADDED_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``ids`` and chunk ``lengths`` in offset order."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        chunks["length"].alias("lengths"),
    )
