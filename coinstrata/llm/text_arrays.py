"""Vectorised helpers for splitting and hashing words in texts stored as one flat byte array."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from coinstrata.functions.arrays import to_contiguous_array

# Approximate bytes of text a task processes at a time. Bounds the size of temporary arrays.
SLICE_BYTES = 1 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of ``texts``, which must have no nulls."""
    texts = to_contiguous_array(texts).cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of ``values`` split at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``target_bytes`` bytes without splitting any text."""
    _, offsets = flatten_bytes(texts)
    split_points = np.flatnonzero(np.diff(offsets[:-1] // target_bytes)) + 1
    for start, end in pairwise([0, *split_points, len(texts)]):
        yield texts[start:end]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row where any key differs from the previous row."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mask_low_bytes(values: np.ndarray, num_bytes: np.ndarray) -> np.ndarray:
    """Keep the lowest ``num_bytes`` bytes of each value; eight or more keeps the whole value."""
    return values & _LOW_BYTE_MASKS[np.minimum(num_bytes, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span's bytes. Spans must be non-empty."""
    num_chunks = (ends - starts + 7) >> 3
    idx = positions_within_runs(num_chunks)
    chunks = uint64_windows(data)[np.repeat(starts, num_chunks) + 8 * idx]
    offsets = lengths_to_offsets(num_chunks)
    last_idx = offsets[1:] - 1
    chunks[last_idx] = mask_low_bytes(
        chunks[last_idx], ends - starts - 8 * (num_chunks - 1)
    )
    sums = np.add.reduceat(
        splitmix64(chunks + idx.view(np.uint64) * _GOLDEN_RATIO), offsets[:-1]
    )
    return sums + (ends - starts).astype(np.uint64) * _GOLDEN_RATIO


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def is_upper(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII uppercase letters."""
    return data - np.uint8(ord("A")) < 26


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters."""
    return (data | np.uint8(32)) - np.uint8(ord("a")) < 26


def is_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII digits."""
    return data - np.uint8(ord("0")) < 10


def lowercase_ascii(data: np.ndarray, upper_mask: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII uppercase letters selected by ``upper_mask``."""
    return data | (upper_mask.view(np.uint8) * np.uint8(32))


@dataclass(frozen=True)
class Words:
    """Byte spans of words. Text ``i`` contains words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def find(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Find the maximal runs of bytes selected by ``word_mask``, split at text boundaries."""
        before = np.append(False, word_mask)
        after = np.append(word_mask, False)
        joined = before & after
        joined[offsets] = False
        starts = np.flatnonzero(after & ~joined)
        return cls(
            data,
            starts,
            np.flatnonzero(before & ~joined),
            np.searchsorted(starts, offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)


def encode_by_word(
    data: np.ndarray,
    is_start: np.ndarray,
    offsets: np.ndarray,
    encode: Callable[[pa.Array], pa.Array],
) -> pa.Array:
    """Return each text's token ids by encoding each distinct word once and concatenating the ids.

    ``is_start`` is a mask of the bytes that start a word within a text. ``encode`` maps words to
    their token ids, packed as 32-bit integers.
    """
    is_start = np.append(is_start, True)
    is_start[offsets] = True
    word_offsets = np.flatnonzero(is_start)
    words = binary_array(data, word_offsets).dictionary_encode()
    ids, id_offsets = flatten_bytes(encode(words.dictionary).take(words.indices))
    text_offsets = id_offsets[np.searchsorted(word_offsets, offsets)] // 4
    return pa.ListArray.from_arrays(text_offsets, ids.view(np.int32))
