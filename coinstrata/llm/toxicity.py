"""Toxicity scoring with a recurrent network applied to overlapping windows of each text.

Each word is represented by its embedding concatenated with the sum of its character n-gram
embeddings, so a known insult is recognised in unseen inflections and inside other words. A text's
score is the maximum over its windows. Labels are document-level only, so training alternates
between selecting each document's highest-scoring window and fitting the network to those windows.
"""

import pickle
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.arrays import to_contiguous_array
from coinstrata.llm import labelled, text_arrays
from coinstrata.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from coinstrata.llm.text_arrays import (
    Words,
    mask_low_bytes,
    lengths_to_offsets,
    positions_within_runs,
    splitmix64,
)

MAX_ROWS_PER_CLASS = 2_000
MAX_BYTES_PER_CLASS = 5 << 20

WINDOW_WORDS = 64
STRIDE_WORDS = 48

# Lengths, in bytes, of the character n-grams extracted from each word.
_GRAM_BYTES = (3, 4, 5, 6, 7, 8)
# Longer words (e.g. in scripts without spaces) are split into chunks so that the embedding sum does
# not dilute an insult. Chunks overlap enough for every n-gram to be fully contained in one of them.
_WORD_BYTES = 24
_WORD_STRIDE = _WORD_BYTES - max(_GRAM_BYTES) + 1

_EMBEDDING_SIZE = 6
_UNITS = 12
_FREQUENT_FEATURES = 4_096
# A feature's significance weight ramps from 0 to 1 over this range of log-likelihood ratios.
_SIGNIFICANCE_RANGE = (9.0, 20.0)
# A text gives a feature one vote per distinct word containing it, capped so no one text dominates.
_VOTES_PER_TEXT = 3
# Expected fraction of non-toxic texts mislabelled as toxic. Used to avoid overfitting to them.
_LABEL_NOISE_RATE = 0.02

_EPOCHS = 4
_STEPS_PER_EPOCH = 80
_TRAINING_BATCH_SIZE = 64
_SCORING_BATCH_SIZE = 256
_COUNTING_BATCH_SIZE = 256
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.1


def _is_word_separator(character: str) -> bool:
    category = unicodedata.category(character)
    return (
        category[0] in "PZ" or category == "Cc" or character == "\N{ZERO WIDTH SPACE}"
    )


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Flag ASCII alphanumerics and all non-ASCII except spaces, punctuation and control codes."""
    mask = text_arrays.is_letter(data) | text_arrays.is_digit(data)
    lead_idx = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
    codes, uniques = pd.factorize(
        mask_low_bytes(text_arrays.uint64_windows(data)[lead_idx], sizes)
    )
    characters = (code.to_bytes(4, "little").decode()[0] for code in uniques.tolist())
    mask[data > 127] = ~np.fromiter(map(_is_word_separator, characters), bool)[
        codes
    ].repeat(sizes)
    return mask


def _split_into_windows(
    starts: np.ndarray, sizes: np.ndarray, width: int, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split spans into overlapping windows; return their starts, lengths and per-span offsets."""
    last_start = np.maximum(sizes - width, 0)
    num_windows = (sizes > 0) - (-last_start // stride)
    shifts = np.minimum(
        positions_within_runs(num_windows) * stride, last_start.repeat(num_windows)
    )
    lengths = np.minimum(sizes, width).repeat(num_windows)
    return starts.repeat(num_windows) + shifts, lengths, lengths_to_offsets(num_windows)


@dataclass(frozen=True)
class _Lists:
    """A ragged array in which list ``i`` is ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.arange(len(self.bounds) - 1).repeat(np.diff(self.bounds))

    def take(self, indices: np.ndarray) -> "_Lists":
        """Return the lists at ``indices``; -1 selects the last list."""
        starts = self.bounds[:-1][indices]
        sizes = self.bounds[1:][indices] - starts
        return _Lists(
            self.values[starts.repeat(sizes) + positions_within_runs(sizes)],
            lengths_to_offsets(sizes),
        )


@dataclass(frozen=True)
class _Windows:
    """A batch of texts split into overlapping windows of words.

    ``words`` is dictionary-encoded: it indexes into ``hashes`` and ``spellings``, which have one
    entry per distinct word. Text ``i`` contains windows ``bounds[i]`` to ``bounds[i + 1]``.
    """

    hashes: np.ndarray
    spellings: _Lists
    words: np.ndarray
    word_counts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Windows":
        data, offsets = text_arrays.flatten_bytes(pc.utf8_lower(texts))
        tokens = Words.find(data, offsets, _word_byte_mask(data))
        sizes = tokens.ends - tokens.starts
        starts, sizes, bounds = _split_into_windows(
            tokens.starts, sizes, _WORD_BYTES, _WORD_STRIDE
        )
        chunks = Words(data, starts, starts + sizes, bounds[tokens.bounds])
        word_ids, hashes = pd.factorize(chunks.hashes())
        occurrence_idx = np.empty(len(hashes), np.int64)
        occurrence_idx[word_ids] = np.arange(len(word_ids))
        start = starts[occurrence_idx]
        size = sizes[occurrence_idx]
        spellings = _Lists(
            data[start.repeat(size) + positions_within_runs(size)],
            lengths_to_offsets(size),
        )

        word_counts = chunks.counts()
        windows = _split_into_windows(
            chunks.bounds[:-1], word_counts, WINDOW_WORDS, STRIDE_WORDS
        )
        return cls(hashes, spellings, word_ids, word_counts, *windows)

    def grams(self) -> Iterator[_Lists]:
        """Yield the distinct words' n-gram hashes for each n. Shorter words are hashed whole."""
        byte_windows = text_arrays.uint64_windows(self.spellings.values)
        starts = self.spellings.bounds[:-1]
        sizes = np.diff(self.spellings.bounds)
        for n in _GRAM_BYTES:
            counts = np.maximum(sizes - n + 1, 1)
            ngrams = byte_windows[starts.repeat(counts) + positions_within_runs(counts)]
            ngrams = mask_low_bytes(ngrams, np.minimum(sizes, n).repeat(counts))
            yield _Lists(splitmix64(ngrams) + n, lengths_to_offsets(counts))

    def grid(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' word ids as (step, window), padded with -1, and a validity mask."""
        steps = np.arange(WINDOW_WORDS)[:, None]
        mask = steps < self.lengths[indices]
        word_ids = self.words.take(self.starts[indices] + steps, mode="clip")
        return np.where(mask, word_ids, -1), mask

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window for each text that has words."""
        counts = np.diff(self.bounds)
        order = np.lexsort((scores, np.arange(len(counts)).repeat(counts)))
        return order[self.bounds[1:][counts > 0] - 1]


@dataclass(frozen=True)
class ToxicityModel:
    """Vocabulary, embeddings and network weights. The last embedding is for unknown features."""

    vocabulary: pd.Index
    embeddings: np.ndarray
    weights: Weights

    def rows_of(self, windows: _Windows) -> tuple[np.ndarray, _Lists]:
        """Return embedding indices of each distinct word and its known n-grams; padding is last."""
        rows, word_ids = [], []
        for ngrams in windows.grams():
            vocab_idx = self.vocabulary.get_indexer(ngrams.values)
            rows.append(vocab_idx[vocab_idx >= 0])
            word_ids.append(ngrams.owners()[vocab_idx >= 0])
        rows = np.concatenate(rows)
        word_ids = np.concatenate(word_ids)
        bounds = lengths_to_offsets(
            np.bincount(word_ids, minlength=len(windows.hashes) + 1)
        )
        word_rows = np.append(self.vocabulary.get_indexer(windows.hashes), -1)
        return word_rows, _Lists(rows[word_ids.argsort(kind="stable")], bounds)

    def embed(self, words: np.ndarray, ngrams: _Lists) -> np.ndarray:
        """Concatenate each word's embedding with the sum of its n-gram embeddings."""
        parents = ngrams.owners()
        sums = [
            np.bincount(parents, dim[ngrams.values], len(words))
            for dim in self.embeddings.T
        ]
        return np.hstack(
            [self.embeddings[words], np.stack(sums, axis=1).astype(np.float32)]
        )

    def window_logits(self, windows: _Windows) -> np.ndarray:
        """Return the toxicity logit of every window."""
        inputs = self.embed(*self.rows_of(windows))
        logits = np.empty(len(windows.starts))
        for start in range(0, len(logits), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            word_ids, mask = windows.grid(batch)
            logits[batch] = ForwardPass(
                self.weights, inputs.take(word_ids, axis=0).mT, mask
            ).logits
        return logits

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        windows = _Windows.of(texts)
        scores = np.zeros(len(texts))
        logits = self.window_logits(windows)
        scores[windows.word_counts > 0] = sigmoid(logits[windows.worst(logits)])
        return scores


def _select_features(features: pd.DataFrame) -> pd.DataFrame:
    features = features.sort_values("texts", ascending=False, kind="stable")
    return features[
        (np.arange(len(features)) < _FREQUENT_FEATURES) | (features["evidence"] > 0)
    ]


def _compute_feature_evidence(windows: _Windows, labels: np.ndarray) -> pd.Series:
    """Return the significance-weighted log-odds lift of each frequent or significant feature.

    Significance is based on capped per-text counts (votes), so a stem is detected even if only a
    few toxic texts use it, each in several forms. The lift is that of one word with the feature.
    """
    num_distinct = len(windows.hashes)
    pair_keys = (
        np.arange(len(labels)).repeat(windows.word_counts) * num_distinct
        + windows.words
    )
    text_ids, word_ids = np.divmod(pd.unique(pair_keys), num_distinct)
    batch_bounds = [
        *np.searchsorted(text_ids, range(0, len(labels), _COUNTING_BATCH_SIZE)),
        len(text_ids),
    ]

    def count_features(codes: _Lists, num_features: int) -> np.ndarray:
        """Return each feature's word and vote counts by class."""
        word_counts, vote_counts = totals = np.zeros((2, 2, num_features), np.int64)
        for start, end in pairwise(batch_bounds):
            batch = codes.take(word_ids[start:end])
            keys, counts = np.unique_counts(
                text_ids[start:end][batch.owners()] * num_features + batch.values
            )
            text_idx, feature_idx = np.divmod(keys, num_features)
            flat_idx = (labels[text_idx] == 1) * num_features + feature_idx
            np.add.at(word_counts.ravel(), flat_idx, counts)
            np.add.at(
                vote_counts.ravel(), flat_idx, np.minimum(counts, _VOTES_PER_TEXT)
            )
        return totals

    def get_class_stats(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        clean, toxic = counts
        return toxic, clean, (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)

    tables = []
    for hashes in chain(
        [_Lists(windows.hashes, np.arange(num_distinct + 1))], windows.grams()
    ):
        codes, features = pd.factorize(hashes.values)
        word_counts, vote_counts = count_features(
            _Lists(codes, hashes.bounds), len(features)
        )
        toxic, clean, prior = get_class_stats(word_counts)
        lift = np.log((toxic / prior + 2) / (clean / (1 - prior) + 2))
        toxic, clean, prior = get_class_stats(vote_counts)
        toxic_rate = (toxic + 0.1 * prior) / (toxic + clean + 0.1)
        llr = toxic * np.log(toxic_rate / prior) + clean * np.log(
            (1 - toxic_rate) / (1 - prior)
        )
        evidence = np.maximum(lift, 0) * np.interp(llr, _SIGNIFICANCE_RANGE, (0, 1))
        table = pd.DataFrame({"texts": toxic + clean, "evidence": evidence}, features)
        tables.append(_select_features(table))
    table = _select_features(pd.concat(tables))
    return table["evidence"][~table.index.duplicated()]


def _initialize_model(
    windows: _Windows, labels: np.ndarray, rng: np.random.Generator
) -> ToxicityModel:
    """Create a model that predicts the base rate of toxic labels for every text.

    An insult is one word in dozens, so gradient descent alone would be slow to find it. The first
    dimension of each embedding is therefore initialised from the feature's per-class counts.
    """
    evidence = _compute_feature_evidence(windows, labels)
    embeddings = rng.normal(0, 0.01, (len(evidence) + 1, _EMBEDDING_SIZE)).astype(
        np.float32
    )
    embeddings[:-1, 0], embeddings[-1] = (evidence / 4) ** 2, 0
    weights = init_weights(2 * _EMBEDDING_SIZE, _UNITS, rng)
    weights["output"][:] = 0
    weights["output_bias"][:] = np.log(
        (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)
    )
    return ToxicityModel(evidence.index, embeddings, weights)


def _compute_loss_gradient(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of the mean log loss, allowing for texts mislabelled as toxic."""
    probs = sigmoid(logits)
    toxic_posterior = labels * probs / (probs + _LABEL_NOISE_RATE * (1 - probs))
    return (probs - toxic_posterior) / len(labels)


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Train a model on in-memory texts."""
    rng = np.random.default_rng(seed)
    windows = _Windows.of(texts)
    model = _initialize_model(windows, labels, rng)
    labels = labels[windows.word_counts > 0].astype(np.float32)
    if not len(labels):
        return model

    (word_rows, ngram_rows), optimiser = model.rows_of(windows), Adam(model.weights)
    word_evidence = model.embed(word_rows, ngram_rows)[:, ::_EMBEDDING_SIZE].sum(axis=1)
    evidence = np.append(0, word_evidence[windows.words]).cumsum()
    top_idx = windows.worst(
        evidence[windows.starts + windows.lengths] - evidence[windows.starts]
    )
    for step, lr_scale in enumerate(
        np.linspace(1, 0.1, _EPOCHS * _STEPS_PER_EPOCH).tolist()
    ):
        if step and step % _STEPS_PER_EPOCH == 0:
            top_idx = windows.worst(model.window_logits(windows))
        batch = rng.integers(len(labels), size=_TRAINING_BATCH_SIZE)
        word_ids, mask = windows.grid(top_idx[batch])
        batch_rows = word_rows[word_ids.ravel()]
        ngrams = ngram_rows.take(word_ids.ravel())
        inputs = model.embed(batch_rows, ngrams).reshape(*word_ids.shape, -1)
        forward = ForwardPass(model.weights, inputs.mT, mask, training=True)
        weight_grads, input_grads = forward.gradients(
            _compute_loss_gradient(forward.logits, labels[batch])
        )
        optimiser.step(weight_grads, lr_scale * _LEARNING_RATE)
        updates = (
            lr_scale
            * _EMBEDDING_LEARNING_RATE
            * input_grads.mT.reshape(word_ids.size, -1)
        )
        word_updates, ngram_updates = np.split(updates, 2, axis=-1)
        np.subtract.at(
            model.embeddings, batch_rows[batch_rows >= 0], word_updates[batch_rows >= 0]
        )
        np.subtract.at(model.embeddings, ngrams.values, ngram_updates[ngrams.owners()])
    return model


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Randomly sample whole labelled texts, up to ``max_rows`` and ``max_bytes`` per class."""
    valid_labels = labelled.get_valid_labels(docs, labels)
    text_bytes = F.octet_length("text")
    clean, toxic = (
        labelled.sample_labels(valid_labels.where(F.col("label") == n), max_rows)
        for n in (0, 1)
    )
    sample = labelled.with_texts(clean.union(toxic), docs).where(
        text_bytes <= max_bytes
    )
    cum_bytes = F.sum(text_bytes).over(
        Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    return (
        sample.withColumn("so_far", cum_bytes)
        .where(F.col("so_far") <= max_bytes)
        .drop("so_far")
    )


def _train_and_serialize(sample: pa.Table) -> pa.Table:
    sample = sample.sort_by("doc_id")
    model = train(to_contiguous_array(sample["text"]), sample["label"].to_numpy())
    return pa.table({"model": [pickle.dumps(vars(model))]})


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = MAX_ROWS_PER_CLASS,
    max_bytes_per_class: int = MAX_BYTES_PER_CLASS,
) -> ToxicityModel:
    """Fit a model on a random sample of the documents with a ``label`` in ``labels`` (1 = toxic).

    Each class contributes at most ``max_rows_per_class`` whole texts, totalling at most
    ``max_bytes_per_class``. Training runs in a single task, so only the model is collected to the
    driver. Labels with a null id or a value other than 0 or 1 are ignored, and conflicting labels
    resolve to 1. With no labels, no text is predicted toxic.
    """
    sample = sample_training_data(docs, labels, max_rows_per_class, max_bytes_per_class)
    if (
        model_rows := sample.groupBy()
        .applyInArrow(_train_and_serialize, "model binary")
        .collect()
    ):
        return ToxicityModel(**pickle.loads(model_rows[0].model))
    return train(pa.array([], pa.string()), np.zeros(0))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the maximum toxicity probability over the text's windows, and ``predicted``.

    Every window is scored, regardless of text length. Null texts and texts with no words score 0.
    Rows are processed independently, so duplicates are preserved and empty input gives empty
    output. Existing columns with the output names are replaced; all others pass through.
    """
    return labelled.with_scores(docs, model.scores)
