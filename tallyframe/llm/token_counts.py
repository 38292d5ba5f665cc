"""Token counts of whole documents, huge ones included.

A document of ordinary length is encoded in one go. A huge one is cut into
overlapping chunks that different tasks encode. Neighbouring chunks are spliced
at the first place in their overlap where both have a token boundary that is
proven stable: a visible character followed by a blank or line feed, or a letter next to a digit,
which no tokenizer with a pre-tokenising split ever joins. The tokens left of
that place come from the first chunk and those right of it from the second. If
an overlap holds no such place, the document is tried again with chunks and
overlaps four times as wide; at last one chunk holds it all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import ensure_checkpoint_dir

from .common import id_and_text, type_of
from .encoding import column_encoder, load_tokenizer
from .textbytes import text_slices

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
WIDEN = 4

_STABLE = re.compile(r"(?<=[!-~])(?=[ \n])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """One row (doc_id, n_bytes, n_tokens) per input row.

    Counts equal those of the tokenizer on the whole text, without added tokens.
    Null and empty texts count 0. Repeated rows each get their row; a null id stays null.
    """
    rows = id_and_text(docs, id_col, text_col)
    out = f"doc_id {type_of(rows, 'doc_id')}, n_bytes bigint, n_tokens bigint"

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = column_encoder(tokenizer_path)
        for part in text_slices(batches):
            bounds = encoder.encode(part.column("text"))[1]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), pa.array(np.diff(bounds))],
                                             ["doc_id", "n_bytes", "n_tokens"])

    sized = rows.withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    short = sized.where(F.char_length("text") <= chunk_chars).mapInArrow(whole, out)
    long = sized.where(F.char_length("text") > chunk_chars).withColumn("text_key", F.sha2("text", 256))
    totals = _count_by_chunks(long.select("text_key", "text"), tokenizer_path, chunk_chars, overlap_chars)
    return short.unionByName(long.drop("text").join(totals, "text_key", "left").select("doc_id", "n_bytes", "n_tokens"))


def _count_by_chunks(texts: DataFrame, tokenizer_path: str, chunk: int, overlap: int) -> DataFrame:
    """(text_key, n_tokens) of every distinct text."""
    ensure_checkpoint_dir(texts.sparkSession)
    done = None
    while True:
        tried = _splice(texts, tokenizer_path, chunk, overlap).checkpoint()
        counted = tried.where(~F.col("failed")).select("text_key", "n_tokens")
        done = counted if done is None else done.unionByName(counted)
        failed = tried.where("failed").select("text_key")
        if failed.isEmpty():
            return done
        texts = texts.join(failed, "text_key", "left_semi")
        chunk, overlap = chunk * WIDEN, overlap * WIDEN


def _splice(texts: DataFrame, tokenizer_path: str, chunk: int, overlap: int) -> DataFrame:
    """(text_key, n_tokens, failed) after one try at the given widths."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, text in zip(frame["text_key"], frame["text"]):
                starts = range(0, max(len(text) - overlap, 1), chunk)
                yield pd.DataFrame({"text_key": key, "chunk": range(len(starts)), "n_chunks": len(starts),
                                    "piece": [text[s:s + chunk + overlap] for s in starts[:-1]] + [text[starts[-1]:]]})

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_path)
        for frame in frames:
            found = []
            for key, at, n_chunks, piece in zip(frame["text_key"], frame["chunk"], frame["n_chunks"], frame["piece"]):
                tokens = tokenizer.encode(piece, add_special_tokens=False).offsets
                last = at == n_chunks - 1
                found.append((key, at, last, len(tokens), None if last else _boundaries(piece, tokens, chunk, overlap, True),
                              None))
                if at:
                    found.append((key, at - 1, False, 0, None, _boundaries(piece, tokens, 0, overlap, False)))
            yield pd.DataFrame(found, columns=["text_key", "seam", "last", "n", "after", "before"])

    chunks = (texts.mapInPandas(cut, "text_key string, chunk bigint, n_chunks bigint, piece string")
              .dropDuplicates(["text_key", "chunk"]))  # deals the chunks out to tasks; equal texts count once
    sides = chunks.mapInPandas(encode, "text_key string, seam bigint, last boolean, n bigint, "
                                       "after map<bigint,bigint>, before map<bigint,bigint>")
    seams = sides.groupBy("text_key", "seam").agg(
        F.sum("n").alias("n"), F.bool_or("last").alias("last"),
        F.first("after", ignorenulls=True).alias("after"), F.first("before", ignorenulls=True).alias("before"))
    at = F.array_min(F.array_intersect(F.map_keys("after"), F.map_keys("before")))
    seams = seams.withColumn("at", at).select(
        "text_key", (~F.col("last") & F.col("at").isNull()).alias("failed"),
        (F.col("n") - F.when(F.col("last"), 0).otherwise(F.col("after")[F.col("at")] + F.col("before")[F.col("at")]))
        .alias("n"))
    return seams.groupBy("text_key").agg(F.sum("n").alias("n_tokens"), F.bool_or("failed").alias("failed"))


def _boundaries(piece: str, tokens: list[tuple[int, int]], start: int, overlap: int, after: bool) -> dict[int, int]:
    """Stable token boundaries within an overlap: place in it -> tokens after (or before) that place."""
    places = np.array([m.start() for m in _STABLE.finditer(piece, start, start + overlap)], dtype=np.int64)
    spans = np.array(tokens, dtype=np.int64).reshape(-1, 2)
    before = np.searchsorted(spans[:, 1], places, side="right")
    clean = (before == np.searchsorted(spans[:, 0], places, side="left")) & (places > start)
    dropped = len(tokens) - before if after else before
    return dict(zip((places - start)[clean].tolist(), dropped[clean].tolist()))
