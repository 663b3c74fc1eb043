"""Encode text with a ``tokenizers`` definition, with a fast path for lowercase end-of-word BPE.

Such a tokenizer encodes each word independently, so the words in a batch are deduplicated and the
alphabetic ones are encoded with vectorised NumPy merges. Everything else falls back to the library.
"""

import json
from array import array
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from coinstrata.llm import text_arrays
from coinstrata.llm.text_arrays import (
    binary_array,
    flatten_bytes,
    encode_by_word,
    lengths_to_offsets,
)

WORD_CACHE_SIZE = 200_000

# The normalizer and pre-tokenizer configuration for which the fast path is exact.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]{1,32}$"


def _build_byte_alphabet() -> list[str]:
    """Return the byte-level BPE alphabet: printable bytes as is, the rest mapped from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _packed_ids(tokenizer: Tokenizer, word: str) -> bytes:
    return bytes(array("i", _encode_text(tokenizer, word)))


class _BpeMerger:
    """Vectorised BPE that merges the lowest-ranked pair of every word in each iteration."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self._inner, self._final = (
            np.array(
                [vocabulary[symbol + end] for symbol in _build_byte_alphabet()],
                np.int32,
            )
            for end in ("", suffix)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return merge ranks. Unmergeable pairs, e.g. across a word boundary, get the maximum."""
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def __call__(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        ids = self._inner[data]
        ids[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        ranks = self._ranks(ids, np.roll(ids, -1))
        while True:
            keys = ranks.astype(np.uint64) << 32 | np.arange(len(ids), dtype=np.uint64)
            min_keys = np.minimum.reduceat(keys, offsets[:-1])
            can_merge = min_keys >> 32 < len(self._merged)
            if not can_merge.any():
                return binary_array(ids, offsets)
            indices = min_keys[can_merge].astype(np.uint32).astype(np.int64)
            ids[indices] = self._merged[ranks[indices]]
            ids = np.delete(ids, indices + 1)
            ranks = np.delete(ranks, indices + 1)
            offsets = offsets - lengths_to_offsets(can_merge)
            indices = indices - np.arange(len(indices))
            changed = np.concatenate([indices - 1, indices])
            ranks[changed] = self._ranks(
                ids[changed], ids.take(changed + 1, mode="wrap")
            )


class TextTokenizer:
    """Batch tokenizer that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The cache must not reference self: the cycle would outlive the task in a reused worker.
        self._packed_ids = lru_cache(WORD_CACHE_SIZE)(
            partial(_packed_ids, self._tokenizer)
        )
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        use_fast_path = (
            (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
            and config["model"].get("end_of_word_suffix")
            and not any(token["normalized"] for token in config["added_tokens"])
        )
        self._merge = _BpeMerger(config["model"]) if use_fast_path else None

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        # Added tokens are matched before normalisation, so texts containing one skip the fast path.
        if self._merge and not any(map(data.tobytes().__contains__, self._added)):
            return self._by_words(data, offsets)
        if self._merge and (mid := len(texts) // 2):
            return pa.concat_arrays([self(texts[:mid]), self(texts[mid:])])
        ids = [_encode_text(self._tokenizer, text) for text in texts.to_pylist()]
        return pa.array(ids, pa.list_(pa.int32()))

    def _by_words(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode by word, splitting at whitespace and where an ASCII non-letter follows a letter."""
        is_letter = text_arrays.is_letter(data)
        is_space = text_arrays.is_whitespace(data)
        is_ascii_non_letter = ~is_letter & (data < 128)
        # Every character from U+00C0 to U+00FF is a letter, except the symbols × and ÷.
        is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
        is_word_start = np.ones(len(data), bool)
        is_word_start[1:] = is_space[:-1] | (is_letter[:-1] & is_ascii_non_letter[1:])
        offsets = offsets - np.searchsorted(np.flatnonzero(is_space), offsets)
        return encode_by_word(
            data[~is_space], is_word_start[~is_space], offsets, self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.large_string())
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        fast_ids = self._merge(pc.utf8_lower(words.filter(is_plain)))
        fallback_ids = pa.array(
            map(self._packed_ids, words.filter(~is_plain).to_pylist()), fast_ids.type
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(fast_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([fast_ids, fallback_ids]).take(indices)
