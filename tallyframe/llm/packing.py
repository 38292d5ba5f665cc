"""Packing documents into training sequences with related documents side by side.

Documents that share rare words are brought together, and each stretch of them gets an
inverted index that ranks by BM25. A document that opens a sequence is the query: its
best unused neighbours fill the rest of the sequence, and the one that doesn't fit is
cut and opens the next. Every sequence is full, so nothing is padded; what is left at
the end of a task is cut into sequences whose lengths are powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import id_and_text, type_of
from .encoding import column_encoder
from .textbytes import ragged, text_slices

WINDOW = 4096
K1, B = 1.2, 0.75
#: Letters from which a word counts as telling when documents are brought together.
TELLING = 9


class Index:
    """An inverted index over a stretch of documents, with BM25 weights."""

    def __init__(self, documents: list[np.ndarray]):
        lengths = np.array([len(d) for d in documents])
        pair = np.repeat(np.arange(len(documents)), lengths) + np.concatenate(documents).astype(np.int64) * len(documents)
        pair, counts = np.unique(pair, return_counts=True)
        terms, self.documents = np.divmod(pair, len(documents))
        self.holding = np.bincount(terms)  # documents with each term
        self.starts = np.cumsum(self.holding) - self.holding
        rarity = np.log1p((len(documents) - self.holding + 0.5) / (self.holding + 0.5))
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        self.weights = rarity[terms] * counts * (K1 + 1) / (counts + norm[self.documents])
        self.size = len(documents)

    def ranked(self, query: np.ndarray) -> np.ndarray:
        """All documents, the most related to the query's terms first."""
        asked = np.zeros(len(self.holding), dtype=bool)
        asked[query[query < len(asked)]] = True
        terms = np.flatnonzero(asked & (self.holding > 0))
        places = ragged(self.starts[terms], self.holding[terms])
        scores = np.bincount(self.documents[places], self.weights[places], self.size)
        return np.argsort(-scores, kind="stable")

    def without(self, used: np.ndarray) -> None:
        """Leave out documents that are used up, so that ranking takes less time; their scores become 0."""
        left = ~used[self.documents]
        terms = np.repeat(np.arange(len(self.holding)), self.holding)[left]
        self.documents, self.weights = self.documents[left], self.weights[left]
        self.holding = np.bincount(terms, minlength=len(self.holding))
        self.starts = np.cumsum(self.holding) - self.holding


class Packer:
    """Fills one sequence after another; holds the pieces of the open one."""

    def __init__(self, first_sequence: int, window: int):
        self.sequence, self.window = first_sequence, window
        self.open: list[tuple] = []  # (doc_id, ids, start, end)
        self.filled = 0
        self.query: np.ndarray | None = None

    def _close(self) -> list[tuple]:
        out, at = [], 0
        for doc_id, ids, start, end in self.open:
            out.append((doc_id, start, end - start, ids[start:end].astype("<u4").tobytes(), len(ids), self.sequence, at))
            at += end - start
        self.open, self.filled, self.query = [], 0, None
        self.sequence += 1
        return out

    def add(self, doc_id, ids: np.ndarray, start: int = 0, window: int | None = None) -> Iterator[tuple]:
        """Append a document, closing every sequence that it fills."""
        window = window or self.window
        while start < len(ids):
            end = min(len(ids), start + window - self.filled)
            if not self.open:
                self.query = ids
            self.open.append((doc_id, ids, start, end))
            self.filled += end - start
            start = end
            if self.filled == window:
                yield from self._close()

    def pack(self, doc_ids: list, documents: list[np.ndarray]) -> Iterator[tuple]:
        """Pack a stretch of documents, each sequence around the one that opens it."""
        index = Index(documents)
        unused = np.ones(len(documents), dtype=bool)
        following, indexed = 0, len(documents)
        while left := np.count_nonzero(unused):
            if left < 0.7 * indexed:
                index.without(~unused)
                indexed = left
            if self.query is None:
                while not unused[following]:
                    following += 1
                unused[following] = False
                yield from self.add(doc_ids[following], documents[following])
                continue
            sequence = self.sequence
            for i in index.ranked(self.query):
                if unused[i]:
                    unused[i] = False
                    yield from self.add(doc_ids[i], documents[i])
                    if self.sequence != sequence:
                        break

    def finish(self) -> Iterator[tuple]:
        """Cut what is left into sequences of descending powers of two."""
        rest, left = self.open, self.filled
        self.open, self.filled = [], 0
        for doc_id, ids, start, end in rest:
            while start < end:
                size = 1 << (left.bit_length() - 1)
                take = min(end - start, size - self.filled)
                self.open.append((doc_id, ids, start, start + take))
                self.filled += take
                start += take
                if self.filled == size:
                    left -= size
                    yield from self._close()


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    ``ids`` are little-endian unsigned 32-bit integers. Each document's ids, ``end_id``
    last, lie in exactly one piece each. Null and empty texts are just an end. Repeated
    rows are packed as documents of their own. ``window`` is a power of two.
    """
    rows = id_and_text(docs, id_col, text_col)
    telling = F.filter(F.split("text", " "), lambda w: F.length(w) >= TELLING)
    near = rows.withColumn("near", F.array_min(F.transform(telling, lambda w: F.xxhash64(w)))).withColumn("tie", F.xxhash64("text"))
    dealt = near.repartitionByRange("near", "tie").sortWithinPartitions("near", "tie", "doc_id").select("doc_id", "text")
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [rows.schema["doc_id"].dataType.simpleString(), "bigint", "bigint", "binary", "bigint", "bigint", "bigint"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = column_encoder(tokenizer_path)
        packer = Packer(TaskContext.get().partitionId() << 40, window)

        def batch(pieces: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*pieces) if pieces else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)

        id_type = None
        for part in text_slices(batches):
            id_type = part.column("doc_id").type
            ids, bounds = encoder.encode(part.column("text"))
            ids = np.insert(ids, bounds[1:], end_id)
            documents = np.split(ids, (bounds[1:] + np.arange(1, len(bounds)))[:-1])
            yield batch(list(packer.pack(part.column("doc_id").to_pylist(), documents)), id_type)
        if id_type is not None:
            yield batch(list(packer.finish()), id_type)

    return dealt.mapInArrow(pack, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))
