"""Fill-in-middle training texts, rearranged in place.

A text is cut at two places into prefix, middle and suffix. Sentinels go in front of
each part, then two neighbouring blocks change places, so that a model sees both sides
before it writes the middle. Blocks change places by three reversals inside one
buffer, and the same exchange run backwards gives the text again, byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import type_of
from .textbytes import byte_set, column_bytes, text_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
WIDTH = 3
PLAIN, PSM, SPM = "plain", "psm", "spm"
_LETTERS = byte_set((65, 90), (97, 122))


def _exchange(buffer: bytearray, start: int, border: int, end: int) -> None:
    """Let the blocks before and after ``border`` change places, by reversing each and then both together."""
    view = np.frombuffer(buffer, dtype=np.uint8)
    for low, high in ((start, border), (border, end), (start, end)):
        view[low:high] = view[low:high][::-1].copy()


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text cut at bytes ``first`` and ``second``: prefix, suffix, middle (psm) or suffix, prefix, middle (spm)."""
    buffer = bytearray(text)
    for place, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[place:place] = sentinel
    start = first + WIDTH if form == PSM else 0
    _exchange(buffer, start, second + 2 * WIDTH, len(buffer))
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given."""
    if form == PLAIN:
        return output
    buffer, end = bytearray(output), len(output)
    if form == PSM:
        middle = buffer.index(SUFFIX, WIDTH)
        border = buffer.index(MIDDLE, middle + WIDTH)
        _exchange(buffer, middle, border, end)
        suffix = middle + end - border
    else:
        border = buffer.index(PREFIX, WIDTH)
        middle = buffer.index(MIDDLE, border + WIDTH) - border
        _exchange(buffer, 0, border, end)
        suffix = end - border
    for place in (suffix, middle, 0):
        del buffer[place:place + WIDTH]
    return bytes(buffer)


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where units begin (runs of ASCII letters, and every other character), and where characters do."""
    characters = (data & 0xC0) != 0x80
    letters = _LETTERS[data]
    inner = np.zeros(len(data) + 1, dtype=bool)
    inner[1:-1] = letters[1:] & letters[:-1]
    inner[offsets] = False
    return np.flatnonzero(characters & ~inner[:-1]), characters


def _rearranged(batch: pa.RecordBatch, plain_share: int, spm_share: int) -> pa.RecordBatch:
    data, offsets = column_bytes(batch.column("text"))
    starts, characters = _units(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    chars_before = np.concatenate(([0], np.cumsum(characters)))
    draws = [batch.column(f"h{i}").to_numpy(zero_copy_only=False) for i in range(1, 5)]
    rows = []
    for row, (h1, h2, h3, h4) in enumerate(zip(*draws)):
        begin, end = int(offsets[row]), int(offsets[row + 1])
        units = starts[bounds[row]:bounds[row + 1]]
        n, text = len(units), data[begin:end].tobytes()
        if not text or h3 % 100 >= 100 - plain_share or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
            rows.append((n, PLAIN, None, None, text))
            continue
        first, second = (int(units[c]) if c < n else end for c in sorted((h1 % (n + 1), h2 % (n + 1))))
        form = SPM if h4 % 100 < spm_share else PSM
        rows.append((n, form, int(chars_before[first] - chars_before[begin]), int(chars_before[second] - chars_before[first]),
                     rearrange(text, first - begin, second - begin, form)))
    n, form, prefix, middle, output = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
         pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
        ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_share: int = 10, spm_share: int = 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every whole text.

    A text has ``n`` units, runs of ASCII letters and all other single characters, and is cut between
    units. Places and form are drawn from a hash of seed and id, so a repeated row gives the same
    output again, and rows without an id share their draws. ``plain_share`` per cent of the texts stay as they are,
    as do empty texts and those that hold a sentinel; null counts as empty. ``spm_share`` per
    cent of the rest put the suffix first. Lengths are in characters, null for texts left plain.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint").alias(f"h{i + 1}") for i in range(4)]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *draws)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield _rearranged(batch, plain_share, spm_share)

    return rows.mapInArrow(run, f"doc_id {type_of(rows, 'doc_id')}, n bigint, form string, prefix_chars bigint, "
                                "middle_chars bigint, output string")


def _restored(output: pd.Series, form: pd.Series) -> pd.Series:
    return pd.Series([restore(text.encode(), how).decode() for text, how in zip(output, form)], dtype=object)


def restored_text(output: Column, form: Column) -> Column:
    """The original text of outputs of ``fill_in_middle``."""
    return F.pandas_udf(_restored, "string")(output, form)
