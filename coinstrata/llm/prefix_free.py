"""Suffix sorting by prefix-free parsing (Boucher et al., 2019), for one shard of text.

The text is split into phrases wherever the rolling hash of a short window is a trigger. It is then
encoded as a dictionary of distinct phrases and a parse, the sequence of their ranks. Both are small
for repetitive text. No phrase suffix longer than the window is a prefix of another, so text
suffixes can be ordered by their phrase suffixes, with ties broken by the suffixes of the parse that
follow them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coinstrata.llm.text_arrays import (
    binary_array,
    uint64_windows,
    flatten_bytes,
    lengths_to_offsets,
    positions_within_runs,
    run_starts,
)

WINDOW = 8
# On average, one in this many windows triggers a phrase boundary.
TRIGGER_PERIOD = 32


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of the window at each position, zero-padding past the end."""
    hashes = uint64_windows(data)[:-1] + np.uint64(1)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes >>= 32
    return hashes.astype(np.uint32)


def suffix_ranks(keys: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """Rank all suffixes of several strings by prefix doubling; equal suffixes share a rank.

    ``keys[i]`` is the sort key of the first ``width`` symbols of suffix ``i``, which ends at
    ``ends[i]``. A rank is a suffix array index. Each step sorts only the suffixes still tied.
    """
    ranks = np.empty(len(keys), np.int64)
    slots = tied = np.arange(len(keys))
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = run_starts(keys[order])
        ranks[tied] = np.maximum.accumulate(np.where(is_run_start, slots, 0))
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True)) & (
            tied + width <= ends[tied]
        )
        tied, slots = tied[still_tied], slots[still_tied]
        next_ranks = np.where(
            tied + width < ends[tied], ranks.take(tied + width, mode="clip") + 1, 0
        )
        keys = ranks[tied] << 32 | next_ranks
        width *= 2
    return ranks


@dataclass(frozen=True)
class Parsing:
    """A text's sorted phrase ``dictionary`` and ``parse``. Phrases overlap by one window."""

    dictionary: pa.Array
    parse: np.ndarray
    phrase_starts: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, period: int = TRIGGER_PERIOD) -> "Parsing":
        """Parse a non-empty text."""
        triggers = np.flatnonzero(rolling_hashes(data)[: 1 - WINDOW] < 2**32 // period)
        starts = np.append(0, triggers)
        lengths = np.append(triggers + WINDOW, len(data)) - starts
        phrase_bytes = data[np.repeat(starts, lengths) + positions_within_runs(lengths)]
        phrases = binary_array(
            phrase_bytes, lengths_to_offsets(lengths)
        ).dictionary_encode()
        order = pc.sort_indices(phrases.dictionary).to_numpy()
        parse = np.argsort(order)[phrases.indices.to_numpy()]
        return cls(phrases.dictionary.take(order), parse, starts)

    def sort_suffixes(self, positions: np.ndarray) -> np.ndarray:
        """Return the indices that sort ``positions`` by the text suffixes starting at them.

        Dictionary suffixes are ranked only for phrases that contain one of the positions.
        """
        phrase_idx = np.searchsorted(self.phrase_starts, positions, "right") - 1
        is_needed = (
            np.bincount(self.parse[phrase_idx], minlength=len(self.dictionary)) > 0
        )
        phrase_bytes, offsets = flatten_bytes(self.dictionary.filter(is_needed))
        ends = np.repeat(offsets[1:], np.diff(offsets))
        # Each key packs up to seven phrase bytes, with the number of valid bytes in its last byte.
        key_lengths = np.minimum(ends - np.arange(len(phrase_bytes)), 7).astype(
            np.uint64
        )
        padding_bits = 64 - 8 * key_lengths
        keys = (
            uint64_windows(phrase_bytes)[:-1].copy().byteswap()
            >> padding_bits
            << padding_bits
            | key_lengths
        )
        dictionary_ranks = suffix_ranks(keys, ends, 7)
        parse_ranks = suffix_ranks(
            self.parse, np.full(len(self.parse), len(self.parse)), 1
        )

        entry_idx = np.cumsum(is_needed)[self.parse[phrase_idx]] - 1
        dictionary_positions = (
            offsets[entry_idx] + positions - self.phrase_starts[phrase_idx]
        )
        next_ranks = np.append(parse_ranks + 1, 0)[phrase_idx + 1]
        return np.argsort(dictionary_ranks[dictionary_positions] << 32 | next_ranks)
