"""Exact substring deduplication using suffix arrays built from a prefix-free parse.

A suffix array over the whole corpus would be many times its size and would mostly index unique
text. Instead, windows of ``min_bytes`` are first sharded so that equal windows are co-located:

1. A rolling hash selects *anchors*, substrings determined only by a window's own bytes.
   Consecutive windows that share an anchor form a *segment*.
2. Segments are sorted by fingerprint to drop those with a unique anchor and to deduplicate
   identical ones. This step shuffles no text.
3. An anchor's remaining segments are similar but not identical. They go to the same shard, where
   ``prefix_free`` sorts the suffixes of the highly repetitive text. A window is a duplicate if it
   equals its neighbour in suffix order.

A hot anchor, one with more distinct segments than fit in a shard, is split by re-anchoring those
segments more densely. At maximum density an anchor is a whole window, so any group can be split.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.columns import with_optimiser_barrier
from coinstrata.llm.corpus import (
    Materialiser,
    row_key,
    stored,
    text_or_empty,
    working_tables,
)
from coinstrata.llm.prefix_free import WINDOW, Parsing, rolling_hashes
from coinstrata.llm.text_arrays import (
    flatten_bytes,
    hash_spans,
    positions_within_runs,
    run_starts,
)
from coinstrata.operators.joins import broadcast_if_small, lookup_join

MIN_BYTES = 200
SEGMENTS_PER_SHARD = 2_048

ADDED_COLUMNS = ("removed_spans", "kept_bytes", "kept_text")

# Anchors are computed in blocks of this size to bound memory use regardless of text length.
_BLOCK_BYTES = 1 << 17
_ANCHOR_DENSITY_FACTOR = 8
_WINDOW_BATCH_SIZE = 4_096


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_anchor_positions(data: np.ndarray, gap: int) -> np.ndarray:
    """Return positions where the minimum of the next ``gap + 1`` rolling hashes is first or last.

    Any ``gap`` consecutive positions contain at least one anchor.
    """
    hashes = rolling_hashes(data)
    minima = _sliding_minimum(hashes, gap + 1)
    return np.flatnonzero((minima == hashes[:-gap]) | (minima == hashes[gap:]))


def _segment_block(
    block: np.ndarray, offsets: np.ndarray, min_bytes: int, gap: int
) -> dict:
    """Split a block into segments. Text ``row`` spans ``offsets[row]`` to ``offsets[row + 1]``.

    Segments already seen in the block are resolved locally: consecutive ones are merged into one
    span with null fingerprints. This keeps the row count low even for periodic text, which has an
    anchor at every byte.
    """
    anchors = _find_anchor_positions(block, gap)
    row = np.searchsorted(offsets, anchors, "right") - 1
    starts = np.maximum(np.append(0, anchors + 1)[:-1], offsets[row])
    ends = np.minimum(anchors + min_bytes, np.minimum(offsets[row + 1], len(block)))
    is_valid = ends - starts >= min_bytes
    anchors = anchors[is_valid]
    row = row[is_valid]
    starts = starts[is_valid]
    ends = ends[is_valid]

    content_hashes = hash_spans(block, starts, ends).view(np.int64)
    distinct = np.unique_all(content_hashes)
    is_first_occurrence = np.isin(np.arange(len(content_hashes)), distinct.indices)
    first_idx = np.flatnonzero(
        is_first_occurrence | run_starts(is_first_occurrence, row)
    )
    anchors = anchors[first_idx]
    is_resolved = ~is_first_occurrence[first_idx]
    anchor_hashes = hash_spans(block, anchors, anchors + min_bytes - gap + 1).view(
        np.int64
    )
    return {
        "anchor": pa.array(anchor_hashes, mask=is_resolved),
        "content": pa.array(content_hashes[first_idx], mask=is_resolved),
        "row": row[first_idx],
        "start": starts[first_idx] - offsets[row[first_idx]],
        "length": (np.maximum.reduceat(ends, first_idx) - starts[first_idx]).astype(
            np.int32
        ),
        "copied": distinct.counts[distinct.inverse_indices[first_idx]] > 1,
    }


def _segment_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int, gap: int
) -> Iterator[pa.RecordBatch]:
    """Yield the segments of batches with ``key``, ``start`` and ``bytes`` columns."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["bytes"])
        for block_start in range(0, len(data) - min_bytes + 1, _BLOCK_BYTES):
            block = data[block_start : block_start + _BLOCK_BYTES + min_bytes - 1]
            segments = _segment_block(block, offsets - block_start, min_bytes, gap)
            row = segments.pop("row")
            start = (batch["start"].to_numpy()[row] + segments["start"]).astype(
                np.int32
            )
            yield pa.record_batch(
                segments | {"start": start, "key": batch["key"].take(row)}
            )


def _filter_candidate_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Filter sorted segments to exact duplicates (``copied``) and candidates (``to_compare``).

    The first and last anchors of a batch may span batch boundaries, so they are always compared.
    """
    for batch in batches:
        anchors, contents = (
            batch[name].fill_null(0).to_numpy() for name in ("anchor", "content")
        )
        is_first = run_starts(anchors, contents)
        anchor_ids = np.cumsum(run_starts(anchors)) - 1
        content_ids = np.cumsum(is_first) - 1
        has_variants = np.bincount(anchor_ids, is_first) > 1
        has_variants[[0, -1]] = True
        is_duplicate = (np.bincount(content_ids) > 1)[content_ids] | np.array(
            batch["copied"]
        )
        to_compare = (
            is_first & has_variants[anchor_ids] & np.array(batch["anchor"].is_valid())
        )
        spans = {name: batch[name] for name in ("anchor", "start", "length")}
        columns = spans | {
            "copied": is_duplicate,
            "key": batch["key"],
            "to_compare": to_compare,
        }
        yield pa.record_batch(columns).filter(is_duplicate | to_compare)


def _equals_next(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Return whether each window equals the next. Copies are batched because windows overlap."""
    windows = sliding_window_view(data, size)
    matches = []
    for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
        batch = windows[starts[batch_start : batch_start + _WINDOW_BATCH_SIZE + 1]]
        matches.append((batch[1:] == batch[:-1]).all(axis=1))
    return np.concatenate(matches)


def _repeats_in_shard(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return a shard's runs of duplicate windows, found by comparing neighbours in suffix order."""
    data, offsets = flatten_bytes(shard["bytes"])
    counts = np.diff(offsets) - min_bytes + 1
    row = np.repeat(np.arange(len(counts)), counts)
    local_pos = positions_within_runs(counts)
    positions = offsets[row] + local_pos
    order = Parsing.of(data).sort_suffixes(positions)
    match_idx = np.flatnonzero(_equals_next(data, positions[order], min_bytes))
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[match_idx]] = is_duplicate[order[match_idx + 1]] = True

    dup_idx = np.flatnonzero(is_duplicate)
    runs = np.flatnonzero(
        run_starts(row[dup_idx], local_pos[dup_idx] - np.arange(len(dup_idx)))
    )
    first = dup_idx[runs]
    return pa.table(
        {
            "key": shard["key"].take(row[first]),
            "start": (shard["start"].to_numpy()[row[first]] + local_pos[first]).astype(
                "i4"
            ),
            "length": (np.diff(runs, append=len(dup_idx)) + min_bytes - 1).astype("i4"),
        }
    )


def _fetch_segment_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["bytes"])
        row = batch["wanted"].value_parent_indices().to_numpy()
        segments = batch["wanted"].flatten()
        anchor, start, length = segments.flatten()
        spans = zip((offsets[row] + start.to_numpy()).tolist(), length.to_pylist())
        slices = pa.array(
            [data[pos : pos + size].tobytes() for pos, size in spans], pa.binary()
        )
        yield pa.record_batch(
            {
                "anchor": anchor,
                "start": start,
                "key": batch["key"].take(row),
                "bytes": slices,
            }
        )


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch each segment's bytes. Spark's ``substring`` would copy the whole text per segment."""
    lookup = segments.groupBy("key").agg(
        F.collect_set(F.struct("anchor", "start", "length")).alias("wanted")
    )
    schema = f"anchor long, start int, {texts.schema.toDDL()}"
    fetched = lookup_join(texts, lookup, ["key"], "inner").mapInArrow(
        _fetch_segment_bytes, schema
    )
    # Duplicate rows share a key and would skew a shard. Two copies are enough to detect a match.
    copies = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(2))))
    return (
        fetched.groupBy(fetched.columns)
        .count()
        .withColumn("count", copies)
        .drop("count")
    )


def _find_candidate_segments(pending: DataFrame, min_bytes: int, gap: int) -> DataFrame:
    """Find candidates. Range partitioning, unlike grouping, spreads a hot anchor across tasks."""
    key_type = pending.schema["key"].dataType.simpleString()
    span_schema = f"start int, length int, copied boolean, key {key_type}"
    segment_fn = partial(_segment_batches, min_bytes=min_bytes, gap=gap)
    return (
        pending.mapInArrow(segment_fn, f"anchor long, content long, {span_schema}")
        .repartitionByRange("anchor", "content", F.xxhash64("key", "start"))
        .sortWithinPartitions("anchor", "content")
        .mapInArrow(
            _filter_candidate_segments,
            f"anchor long, {span_schema}, to_compare boolean",
        )
    )


def _compare_in_shards(
    segments: DataFrame, num_shards: int, min_bytes: int
) -> DataFrame:
    span_schema = segments.select(
        "key", "start", F.length("bytes").alias("length")
    ).schema
    return (
        segments.select(
            F.pmod("anchor", F.lit(num_shards)).alias("shard"), "key", "start", "bytes"
        )
        .groupBy("shard")
        .applyInArrow(lambda shard: _repeats_in_shard(shard, min_bytes), span_schema)
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, shard_size: int, store: Materialiser
) -> Iterator[DataFrame]:
    """Yield DataFrames of spans (``key``, ``start``, ``length``) exactly covering duplicates."""
    pending = texts.withColumn("start", F.lit(0))
    gap = (min_bytes - WINDOW + 1) // 2
    while True:
        candidates = store(_find_candidate_segments(pending, min_bytes, gap))
        yield candidates.filter("copied").select("key", "start", "length")

        unresolved = candidates.filter("to_compare")
        anchor_counts = unresolved.groupBy("anchor").count()
        skewed = store(
            anchor_counts.filter((F.col("count") > shard_size) & F.lit(gap > 1))
        )
        num_skewed_anchors = skewed.count()
        skewed = broadcast_if_small(skewed, num_skewed_anchors)

        unskewed = _with_segment_bytes(
            unresolved.join(skewed, "anchor", "left_anti"), texts
        )
        yield store(
            _compare_in_shards(
                unskewed, unresolved.count() // shard_size + 1, min_bytes
            )
        )
        if not num_skewed_anchors:
            return
        pending = store(
            _with_segment_bytes(unresolved.join(skewed, "anchor", "left_semi"), texts)
        )
        gap = max(gap // _ANCHOR_DENSITY_FACTOR, 1)


def _merge_spans(offsets: np.ndarray, span_lists: pa.Array) -> pa.Array:
    """Merge each text's unordered, possibly overlapping spans into sorted, disjoint spans."""
    row = span_lists.value_parent_indices().to_numpy()
    spans = span_lists.flatten()
    # Use global offsets with a one-byte gap between texts so spans never merge across texts.
    base_offsets = offsets + np.arange(len(offsets))
    starts = base_offsets[row] + spans.field("start").to_numpy()
    starts, ends = np.sort(starts), np.sort(starts + spans.field("length").to_numpy())
    first_idx = np.flatnonzero(starts > np.append(-1, ends)[:-1])
    starts = starts[first_idx]
    ends = np.maximum.reduceat(ends, first_idx)
    columns = np.array([starts - base_offsets[row[first_idx]], ends - starts], np.int32)
    merged_spans = pa.StructArray.from_arrays(list(columns), ["start", "length"])
    return pa.ListArray.from_arrays(np.searchsorted(starts, base_offsets), merged_spans)


def _get_retained_slices(text: bytes, runs: list[dict]) -> list[bytes]:
    slice_starts = [0, *(run["start"] + run["length"] for run in runs)]
    slice_ends = [*(run["start"] for run in runs), len(text)]
    return [text[start:end] for start, end in zip(slice_starts, slice_ends)]


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text`` and return a struct with the ``ADDED_COLUMNS`` fields."""

    @F.arrow_udf(
        "removed_spans array<struct<start: int, length: int>>, kept_bytes binary, kept_text string"
    )
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        runs = _merge_spans(flatten_bytes(texts)[1], span_lists)
        slices = list(map(_get_retained_slices, texts.to_pylist(), runs.to_pylist()))
        decoded = [
            "".join(part.decode(errors="ignore") for part in parts) for parts in slices
        ]
        cols = [
            runs,
            pa.array(map(b"".join, slices), pa.binary()),
            pa.array(decoded, pa.string()),
        ]
        return pa.StructArray.from_arrays(cols, ADDED_COLUMNS)

    return remove_spans_udf(text, spans)


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_size: int = SEGMENTS_PER_SHARD
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first. Matches may overlap or occur within one text,
    but never span texts. Adds ``removed_spans`` (maximal removed spans, as zero-based ``start`` and
    ``length``), ``kept_bytes``, and ``kept_text``, which also drops partially removed characters.

    Null text is treated as empty, and texts are never truncated. Ids may be null or duplicated;
    duplicate rows match each other. Existing columns with the output names are replaced; all others
    pass through. Empty input gives empty output. ``shard_size`` does not affect the result.
    """
    if min_bytes <= WINDOW:
        raise ValueError(f"min_bytes must be above {WINDOW}")
    texts = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
    )
    with working_tables(docs.sparkSession) as store:
        matches = reduce(
            DataFrame.union, _find_repeated_spans(texts, min_bytes, shard_size, store)
        )
        span_set = F.collect_set(F.struct("start", "length"))
        spans = stored(matches.groupBy("key").agg(span_set.alias("spans")))

    keyed = docs.drop(*ADDED_COLUMNS).select(
        row_key().alias("key"), F.struct("*").alias("row")
    )
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    # Otherwise a downstream filter would re-evaluate the UDF in a second Python worker per task.
    deduplicated = with_optimiser_barrier(_remove_spans(text, F.col("spans")))
    return (
        keyed.join(spans, "key", "left")
        .withColumn("cut", deduplicated)
        .select("row.*", "cut.*")
    )
