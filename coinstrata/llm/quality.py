"""Document quality classifier using gradient-boosted trees on features of the full text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coinstrata.functions.arrays import to_contiguous_array
from coinstrata.llm import labelled, text_arrays
from coinstrata.llm.boosting import Booster, Forest
from coinstrata.llm.corpus import apply_text_udf
from coinstrata.llm.text_arrays import Words, run_starts, splitmix64

MAX_TRAINING_ROWS = 30_000


def _reduce_per_text(
    values: np.ndarray, bounds: np.ndarray, reducer: np.ufunc = np.add
) -> np.ndarray:
    """Reduce the values between consecutive bounds, returning 0 for empty segments."""
    reduced = reducer.reduceat(np.append(values, False), bounds[:-1], dtype=np.int64)
    return np.where(np.diff(bounds) > 0, reduced, 0)


def _mean_per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return _reduce_per_text(values, bounds) / np.maximum(np.diff(bounds), 1)


def _repetition_ratios(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate item ratio and the relative frequency of its top item."""
    counts = np.diff(bounds)
    text_idx = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    is_run_start = run_starts(np.sort(text_idx << 40 | hashes >> 24))
    run_offsets = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_offsets, append=len(is_run_start))
    top_counts = _reduce_per_text(
        run_lengths, np.searchsorted(run_offsets, bounds), np.maximum
    )
    return _mean_per_text(~is_run_start, bounds), top_counts / np.maximum(counts, 1)


def compute_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute finite, language-agnostic character, word and line features for each text."""
    data, offsets = text_arrays.flatten_bytes(texts)
    is_space = text_arrays.is_whitespace(data)
    is_digit = text_arrays.is_digit(data)
    is_letter = text_arrays.is_letter(data) | (data > 127)
    is_period = data == ord(".")
    is_comma = data == ord(",")
    is_symbol = ~(is_space | is_digit | is_letter | is_period | is_comma)
    words, lines = (
        Words.find(data, offsets, mask) for mask in (~is_space, data != ord("\n"))
    )
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    prev_hashes = np.append(np.uint64(0), hashes)
    prev_hashes[words.bounds] = 0
    dup_word_ratio, top_word_ratio = _repetition_ratios(hashes, words.bounds)
    dup_bigram_ratio, top_bigram_ratio = _repetition_ratios(
        splitmix64(prev_hashes[:-1]) + hashes, words.bounds
    )
    return {
        "bytes": np.diff(offsets),
        "words": words.counts(),
        "lines": lines.counts(),
        "letter_share": _mean_per_text(is_letter, offsets),
        "capital_share": _mean_per_text(text_arrays.is_upper(data), offsets),
        "digit_share": _mean_per_text(is_digit, offsets),
        "blank_share": _mean_per_text(is_space, offsets),
        "stop_share": _mean_per_text(is_period, offsets),
        "comma_share": _mean_per_text(is_comma, offsets),
        "symbol_share": _mean_per_text(is_symbol, offsets),
        "mean_word_length": _mean_per_text(word_lengths, words.bounds),
        "longest_word": _reduce_per_text(word_lengths, words.bounds, np.maximum),
        "short_word_share": _mean_per_text(word_lengths <= 3, words.bounds),
        "non_word_share": _mean_per_text(~is_letter[words.starts], words.bounds),
        "stutter_share": _mean_per_text(hashes == prev_hashes[:-1], words.bounds),
        "repeated_word_share": dup_word_ratio,
        "commonest_word_share": top_word_ratio,
        "repeated_pair_share": dup_bigram_ratio,
        "commonest_pair_share": top_bigram_ratio,
        "mean_line_length": _mean_per_text(lines.ends - lines.starts, lines.bounds),
        "short_line_share": _mean_per_text(
            lines.ends - lines.starts < 30, lines.bounds
        ),
        "stopped_line_share": _mean_per_text(is_period[lines.ends - 1], lines.bounds),
        "bulleted_line_share": _mean_per_text(is_symbol[lines.starts], lines.bounds),
        "repeated_line_share": _repetition_ratios(lines.hashes(), lines.bounds)[0],
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.stack(list(compute_text_features(texts).values()), axis=1)


def _build_feature_lists(texts: pa.Array) -> pa.Array:
    return pa.array(list(_build_feature_matrix(texts)), pa.list_(pa.float64()))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    booster: Booster = Booster(),
) -> Forest:
    """Train on at most ``max_rows`` documents with a ``label`` in ``labels`` (1 is high quality).

    Features are computed on the executors, so texts are never collected. Labels with a null id or a
    value other than 0 or 1 are ignored; conflicts resolve to 1. Without labels, every score is 0.5.
    """
    sampled_labels = labelled.sample_labels(
        labelled.get_valid_labels(docs, labels), max_rows
    )
    training_docs = labelled.with_texts(sampled_labels, docs)
    features = apply_text_udf(lambda: _build_feature_lists, "array<double>").alias(
        "figures"
    )
    table = (
        training_docs.select("doc_id", "label", features).toArrow().sort_by("doc_id")
    )
    num_features = len(compute_text_features(pa.array([""])))
    feature_matrix = (
        to_contiguous_array(table["figures"])
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return booster.fit(feature_matrix, table["label"].to_numpy())


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add ``score``, the probability that the full text is high quality, and ``predicted``.

    Null texts are scored as empty, with all features 0. Identical texts get the same score, and
    empty input gives an empty result. Existing output columns are replaced; others pass through.
    """
    return labelled.with_scores(
        docs, lambda texts: forest.probabilities(_build_feature_matrix(texts))
    )
