"""Vectorised handling of the text bytes inside an Arrow batch.

Spark tasks receive texts as Arrow columns. These helpers look at a whole
column as one byte array, so splitting and hashing words costs a few numpy
passes instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_HASH_SPAN = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = np.array(values, dtype=np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random 64-bit value per byte; in the folded table A-Z hash like a-z.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for bytes within the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: All bytes except blank, tab, line feed, vertical tab, form feed and carriage return.
NOT_BLANK = ~byte_set((9, 13), (32, 32))
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALNUM = byte_set((48, 57), (65, 90), (97, 122), (128, 255))


def text_slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES,
                column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``limit`` text bytes (one row at least)."""
    for batch in batches:
        offsets = column_bytes(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes behind a text column without nulls, and the rows' offsets into them."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``inside`` bytes, and each row's first word.

    ``bounds[i]:bounds[i + 1]`` are the words of row ``i``; no word spans two rows.
    """
    hit = inside[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.zeros(len(data), dtype=bool)
    before[1:] = hit[:-1]
    starts = np.flatnonzero(hit & (~before | edge[:-1]))
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = hit[1:]
    ends = np.flatnonzero(hit & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    inverse = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
    out = []
    for base in (_FACTOR, inverse):
        steps = np.full(n + 1, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


_POWERS = _powers(_HASH_SPAN)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of each span's bytes; equal bytes hash alike in every task.

    A running sum of coded bytes gives every span as a difference of two sums.
    Spans are taken in stretches of about a megabyte, which bounds the memory.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(int(np.searchsorted(ends, base + _HASH_SPAN, side="right")), first + 1)
        length = int(ends[last - 1] - base)
        powers, inverses = _POWERS if length <= _HASH_SPAN else _powers(length)
        sums = np.zeros(length + 1, dtype=np.uint64)
        np.cumsum(codes[data[base:base + length]] * powers[:length], out=sums[1:])
        s, e = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[e] - sums[s]) * inverses[s] + (e - s).astype(np.uint64)
        first = last
    return mix(out)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + lengths[i] - 1`` of all i, one after another."""
    total = int(lengths.sum())
    shift = starts - np.concatenate(([0], np.cumsum(lengths)[:-1])) if len(lengths) else starts
    return np.repeat(shift, lengths) + np.arange(total)
