"""Token ids in files that give any token without decoding a block.

Ids are stored as directly addressable codes. Level 0 holds the lowest eight bits
of every id; ids that need more continue in level 1, and so on. A bitmap per level
marks which ids continue, and a rank directory counts the marks before each block
of 512, so the place of id i in the next level is one look-up and one short count.

Files are Parquet, written by Spark's own committer, so lost tasks leave nothing
behind. A row is a segment: the ids of consecutive documents, in ascending order
of document id, with the documents' ends.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import id_and_text, type_of
from .encoding import column_encoder
from .textbytes import text_slices

WIDTH = 8
BLOCK = 512
_MARKS = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)


class AddressableIds:
    """A sequence of ids read in place from its stored bytes."""

    def __init__(self, stored: bytes):
        (n_levels,) = struct.unpack_from("<I", stored)
        sizes = struct.unpack_from(f"<{n_levels}Q", stored, 4)
        at = 4 + 8 * n_levels
        self.levels = []
        for size in sizes:
            parts = []
            for count, kind in ((size, np.uint8), (-(-size // 8), np.uint8), (-(-size // BLOCK), np.dtype("<u4"))):
                parts.append(np.frombuffer(stored, dtype=kind, count=count, offset=at))
                at += parts[-1].nbytes
            self.levels.append(parts)

    @staticmethod
    def store(ids: np.ndarray) -> bytes:
        """The stored bytes of a sequence of unsigned 32-bit ids."""
        rest, sizes, parts = ids.astype(np.uint32), [], []
        while len(rest) or not sizes:
            more = rest >> WIDTH
            marks = np.packbits(more > 0, bitorder="little")
            counts = np.add.reduceat(_MARKS[marks].astype(np.uint32), np.arange(0, len(marks), BLOCK // 8)) \
                if len(marks) else np.zeros(0, np.uint32)
            ranks = (np.cumsum(counts) - counts).astype("<u4")
            sizes.append(len(rest))
            parts += [rest.astype(np.uint8).tobytes(), marks.tobytes(), ranks.tobytes()]
            rest = more[more > 0]
        return struct.pack(f"<I{len(sizes)}Q", len(sizes), *sizes) + b"".join(parts)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """The id at place ``i``, found without decoding any other."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (chunks, marks, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << (WIDTH * level)
            byte, bit = divmod(i, 8)
            if not marks[byte] >> bit & 1:
                break
            block = i // BLOCK
            i = (int(ranks[block]) + int(_MARKS[marks[block * BLOCK // 8:byte]].sum())
                 + bin(int(marks[byte]) & ((1 << bit) - 1)).count("1"))
        return value

    def all(self) -> np.ndarray:
        """All ids at once."""
        values = np.zeros(0, dtype=np.uint32)
        for chunks, marks, _ in reversed(self.levels):
            here = chunks.astype(np.uint32)
            here[np.unpackbits(marks, count=len(chunks), bitorder="little").astype(bool)] |= values << np.uint32(WIDTH)
            values = here
        return values


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts, each followed by ``end_id``, into a new folder of token files.

    Documents are in ascending order of id, null ids first; rows that share an id
    are ordered by a hash of their text. A null or empty text holds just the end id.
    """
    rows = id_and_text(docs, id_col, text_col).withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = column_encoder(tokenizer_path)
        part, before = TaskContext.get().partitionId(), 0
        for rows in text_slices(batches):
            ids, bounds = encoder.encode(rows.column("text"))
            ids = np.insert(ids, bounds[1:], end_id)
            ends = bounds[1:] + np.arange(1, len(bounds))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([before]), pa.array([len(ids)]),
                 pa.ListArray.from_arrays([0, rows.num_rows], rows.column("doc_id")),
                 pa.ListArray.from_arrays([0, rows.num_rows], pa.array(ends)),
                 pa.array([AddressableIds.store(ids)], pa.binary())],
                ["part", "before", "n_tokens", "doc_ids", "ends", "codes"])
            before += len(ids)

    schema = (f"part bigint, before bigint, n_tokens bigint, doc_ids array<{type_of(rows, 'doc_id')}>, "
              "ends array<bigint>, codes binary")
    ordered.mapInArrow(segments, schema).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The segments, with ``start``: the number of ids in all documents before."""
    segments = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # a row per file, however large the files
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return segments.join(offsets, "part").select(
        (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "doc_ids", "ends", "codes")


def document_ids(segments: DataFrame) -> DataFrame:
    """One row per document: doc_id, start, n_tokens and ``ids``, little-endian unsigned 32-bit integers."""
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ends = batch.column("ends")[i].values.to_numpy()
                starts = np.concatenate(([0], ends[:-1]))
                ids = AddressableIds(batch.column("codes")[i].as_py()).all().astype("<u4")
                edges = np.concatenate(([0], ends)) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, pa.array(batch.column("start")[i].as_py() + starts),
                     pa.array(ends - starts),
                     pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(edges.astype(np.int32)),
                                                                    pa.py_buffer(ids)])],
                    ["doc_id", "start", "n_tokens", "ids"])

    return segments.mapInArrow(decode, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")
