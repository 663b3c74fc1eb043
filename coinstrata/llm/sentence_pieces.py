"""SentencePiece BPE encoding by backtracking, and decoding.

A sequence of pieces is what merging would give if, and only if, each two neighbours stay as they
are when their text is merged afresh. So a word can be encoded from left to right: take the longest
piece that matches, check it against the piece before, and go back where nothing fits. A bitfield
remembers the positions that failed, which keeps the work linear in the length of the word.
"""

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from coinstrata.llm.corpus import apply_text_udf
from coinstrata.llm.text_arrays import flatten_bytes, encode_by_word

# Together these caches take about 100 MB of a task. They save time and never change a result.
WORD_CACHE_SIZE = 500_000
PAIR_CACHE_SIZE = 200_000

# What a model writes in place of a space.
_SPACE_MARK = "\u2581"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a BPE model with byte fallback, with spaces written as spaces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    control_ids: list[int]
    surfaces: list[bytes]

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Read a model file. It must add a leading space and otherwise leave texts as they are."""
        model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = "  A\ufb01\t "
        unchanged = model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
        if not unchanged or not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{path} normalises its texts or has no byte fallback")

        pieces = [
            model.id_to_piece(i).replace(_SPACE_MARK, " ") for i in range(len(model))
        ]
        control_ids = [i for i in range(len(model)) if model.is_control(i)]
        special = {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        special |= {
            i: model.decode([i]).encode() for i in [*control_ids, model.unk_id()]
        }
        ids = {piece: i for i, piece in enumerate(pieces) if i not in special}
        scores = {piece: model.get_score(i) for piece, i in ids.items()}
        surfaces = [special.get(i, piece.encode()) for i, piece in enumerate(pieces)]
        return cls(ids, scores, byte_ids, control_ids, surfaces)


class PieceEncoder:
    """Encodes the texts of one task."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._known: dict[bytes, bytes] = {}
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._survive_merging)
        # Pieces are matched backwards, so that the matches that begin together come out together.
        self._automaton = ahocorasick.Automaton()
        for piece in model.ids:
            self._automaton.add_word(piece[::-1], piece)
        self._automaton.make_automaton()
        # No merge crosses between two characters whose adjoining bytes adjoin in no piece.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for left, right in {
            pair for piece in model.ids for pair in pairwise(piece.encode())
        }:
            self._separable[left, right] = False

    def __call__(self, texts: pa.Array) -> pa.Array:
        spaced = pc.utf8_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        data, offsets = flatten_bytes(pc.if_else(pc.equal(texts, ""), texts, spaced))
        cuts = np.ones(len(data), bool)
        cuts[1:] = self._separable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return encode_by_word(data, cuts, offsets, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        known = self._known
        if len(known) > WORD_CACHE_SIZE:
            known.clear()
        words = words.to_numpy(zero_copy_only=False).tolist()
        packed = [
            known.get(one) or known.setdefault(one, self._packed_ids(one))
            for one in words
        ]
        return pa.array(packed, pa.large_binary())

    def _survive_merging(self, left: str, right: str) -> bool:
        """Whether merging the characters of two pieces, best score first, gives them back."""
        score = self._model.scores.get
        parts = list(left + right)
        while len(parts) > 1:
            scores = [score(first + second, -inf) for first, second in pairwise(parts)]
            if (best := max(scores)) == -inf:
                break
            place = scores.index(best)
            parts[place] += parts.pop(place + 1)
        return parts == ([left, right] if left else [right])

    def _pieces(self, word: str) -> list[str]:
        size = len(word)
        longest_first = [[] for _ in word]
        for from_end, piece in self._automaton.iter(word[::-1]):
            longest_first[~from_end].append(piece)

        compatible = self._compatible
        failed = bytearray(size // 8 + 1)
        chosen, position = [""], 0
        while position < size:
            # A character outside the vocabulary stands for itself.
            for piece in longest_first[position] or word[position]:
                end = position + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and compatible(
                    chosen[-1], piece
                ):
                    chosen.append(piece)
                    position = end
                    break
            else:
                failed[position >> 3] |= 1 << (position & 7)
                position -= len(chosen.pop())
        return chosen[1:]

    def _packed_ids(self, word: bytes) -> bytes:
        known, ids = self._model.ids, array("i")
        for piece in self._pieces(word.decode(errors="replace")):
            if piece in known:
                ids.append(known[piece])
            else:
                ids.extend(self._model.byte_ids[byte] for byte in piece.encode())
        return ids.tobytes()


class PieceDecoder:
    """Decodes the lists of ids of one task."""

    def __init__(self, model: PieceModel) -> None:
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._is_control = np.isin(np.arange(len(model.surfaces)), model.control_ids)
        self._begin_with_space = {
            i for piece, i in model.ids.items() if piece[0] == " "
        }

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        texts = [self._text(ids.values.drop_null().to_numpy()) for ids in id_lists]
        return pa.array(texts, pa.string())

    def _text(self, ids: np.ndarray) -> str:
        control = self._is_control[ids]
        if control.all():
            return ""
        runs = [ids]
        if control.any():
            # A control id prints nothing, but no character continues across it.
            runs = [list(run) for _, run in groupby(ids, self._is_control.__getitem__)]
        text = "".join(map(self._surface, runs))
        return text[1:] if ids[control.argmin()] in self._begin_with_space else text

    def _surface(self, ids: np.ndarray) -> str:
        raw = flatten_bytes(self._surfaces.take(ids))[0].tobytes()
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return _INVALID_BYTE_PATTERN.sub(
                "\ufffd", raw.decode(errors="surrogateescape")
            )


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids``: the whole ``text`` encoded as SentencePiece does, without begin or end ids.

    A null or empty text has no ids. Rows are independent, so repeated rows stay repeated and an
    empty table stays empty. An input column ``ids`` is replaced; all others pass through.
    """
    return docs.withColumn(
        "ids", apply_text_udf(lambda: PieceEncoder(model), "array<int>")
    )


def decode(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``: the text of ``ids``, as SentencePiece decodes it.

    A null list gives the empty text, a null id is skipped, and each byte that is no part of a
    character becomes U+FFFD. An id outside the vocabulary is an error. An input column ``decoded``
    is replaced; all others pass through.
    """

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(PieceDecoder(model), batches)

    return rows.withColumn(
        "decoded", decoded(F.coalesce("ids", F.array().cast("array<int>")))
    )
