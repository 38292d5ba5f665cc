"""Exact, fast token ids for whole columns of text.

Pre-tokenisers split text before they merge anything, and never join a visible
character with the blank or line feed after it, nor a letter with the full stop or
other mark after it. Text can therefore be cut at each such place and
every distinct piece encoded once; the ids of a text are those of its pieces in
order. Corpus text repeats most of its pieces, which makes this several times
faster than encoding each text, with the same ids. For a tokenizer that ignores case,
pieces that differ in case only count as one.
"""

from __future__ import annotations

import functools
import os
from array import array

import numpy as np
import pyarrow as pa

from .textbytes import byte_set, column_bytes, ragged

#: Pieces whose ids a worker keeps between batches (about 200 bytes each).
KEPT_PIECES = 500_000
WORDS_AT_ONCE = 200

_BREAK = byte_set((10, 10), (32, 32))
_VISIBLE = byte_set((0x21, 0x7E))
#: First bytes of two-byte characters from U+00C0 on, none of which is a space.
_TWO_BYTE_LEAD = byte_set((0xC3, 0xDF))
_LETTER = byte_set((65, 90), (97, 122))
_MARK = byte_set(*((ord(c), ord(c)) for c in '.,;:!?")*#$%&'))
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, loaded once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.lru_cache(maxsize=2)
def column_encoder(path: str) -> "ColumnEncoder":
    """The worker's encoder for a tokenizer file, with what it has kept so far."""
    return ColumnEncoder(path)


class ColumnEncoder:
    """Encodes text columns piece by piece, keeping the ids of pieces seen."""

    def __init__(self, path: str, kept: int = KEPT_PIECES):
        self.tokenizer = load_tokenizer(path)
        self.kept = kept
        self.ids: dict[bytes, bytes] = {}
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str(_CAPITALS) == _CAPITALS.lower()
        first_bytes = {t.content.encode()[0] for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.opens_special = byte_set(*((b, b) for b in first_bytes))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column without nulls, and the rows' offsets into them."""
        data, offsets = column_bytes(column)
        cuts = _cuts(data, offsets)
        if self.ignores_case:
            data = self._in_lower_case(data, cuts)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1,
                                       [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        flat, lengths = self._piece_ids(pieces.dictionary.to_pylist())
        order = pieces.indices.to_numpy()
        starts = np.concatenate(([0], np.cumsum(lengths)))[:-1]
        sizes = lengths[order]
        ids = flat[ragged(starts[order], sizes)]
        totals = np.concatenate(([0], np.cumsum(sizes)))
        return ids, totals[np.searchsorted(cuts, offsets)]

    def _in_lower_case(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """A-Z as a-z, but for letters that an accent may follow, and pieces that may hold a special string."""
        capital = (data >= 65) & (data <= 90)
        capital[:-1] &= data[1:] < 0x80
        special = np.flatnonzero(self.opens_special[data])
        if len(special):
            piece = np.unique(np.searchsorted(cuts, special, side="right")) - 1
            edges = np.zeros(len(data) + 1, dtype=np.int8)
            edges[cuts[piece]] += 1
            edges[cuts[piece + 1]] -= 1
            capital &= np.cumsum(edges[:-1], dtype=np.int8) == 0
        return data + capital * np.uint8(32)

    def _piece_ids(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        coded = list(map(self.ids.get, pieces))
        fresh = [i for i, ids in enumerate(coded) if ids is None]
        for i, ids in zip(fresh, self._encoded([pieces[i] for i in fresh])):
            coded[i] = ids
        for i in fresh[:max(self.kept - len(self.ids), 0)]:
            self.ids[pieces[i]] = coded[i]
        lengths = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded)) // 4
        return np.frombuffer(b"".join(coded), dtype=np.uint32), lengths

    def _encoded(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece. Plain words are encoded many at a time, as a call costs more than a word."""
        coded: list[bytes | None] = [None] * len(pieces)
        texts = [p.decode("utf-8", "replace") for p in pieces]
        words = [i for i, t in enumerate(texts) if t[:1] == " " and t[1:].isalpha()]
        runs = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        for run, found in zip(runs, self.tokenizer.encode_batch(["".join([texts[i] for i in run]) for run in runs], add_special_tokens=False)):
            starts = np.flatnonzero(np.diff(np.array(found.word_ids, dtype=np.int64), prepend=-1))
            if len(starts) == len(run):  # otherwise the tokenizer sees other words, and each piece is encoded alone
                ids = array("I", found.ids).tobytes()
                for i, start, end in zip(run, (4 * starts).tolist(), [*(4 * starts[1:]).tolist(), len(ids)]):
                    coded[i] = ids[start:end]
        alone = [i for i, ids in enumerate(coded) if ids is None]
        found = self.tokenizer.encode_batch_fast([texts[i] for i in alone], add_special_tokens=False)
        for i, encoding in zip(alone, found):
            coded[i] = array("I", encoding.ids).tobytes()
        return coded


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Row edges, and places where a blank or line feed follows a visible character, or a mark a letter."""
    cut = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 1:
        visible = _VISIBLE[data]
        visible[1:] |= (data[1:] >= 0x80) & _TWO_BYTE_LEAD[data[:-1]]
        cut[1:-1] = (_BREAK[data[1:]] & visible[:-1]) | (_MARK[data[1:]] & _LETTER[data[:-1]])
    cut[offsets] = True
    return np.flatnonzero(cut).astype(np.int64)
