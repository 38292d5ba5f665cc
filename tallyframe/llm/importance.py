"""Choosing documents that resemble a target collection.

Words and pairs of neighbouring words are counted in hashed buckets, once over all documents
and once over the target texts. A bucket's gain says how much commoner it is in the
target; a document weighs the mean gain of its features, and a random term turns
the highest weights into a draw without replacement.

Language has a short head and a long tail. The checksum states of the frequent words, and
the buckets of all pairs of them, are computed once and sent to every task; only features
with a rarer word have their checksum taken where they occur. Both ways give the same bucket.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import ensure_checkpoint_dir

from .common import id_and_text, type_of
from .textbytes import ALNUM, column_bytes, text_slices, word_spans

BUCKETS = 10_000
#: Frequent words whose states are sent to the tasks; the table of their pairs takes 2 bytes a pair.
HEAD_WORDS = 1024
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


@dataclass
class Words:
    """The words of a run of texts: the distinct ones, which one stands where, and each text's first."""

    distinct: list[bytes]
    order: np.ndarray
    bounds: np.ndarray


def words_of(column: pa.Array) -> Words:
    """Lower-cased runs of ASCII letters, digits and characters beyond ASCII."""
    data, offsets = column_bytes(column)
    data = _FOLD[data]
    starts, ends, bounds = word_spans(data, offsets, ALNUM)
    if not len(starts):
        return Words([], np.zeros(0, dtype=np.int64), bounds)
    # Alternate words and what lies between them, so that one pass finds the distinct words.
    edges = np.concatenate((np.column_stack((starts, ends)).ravel(), [len(data)])).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
    coded = pieces.take(pa.array(np.arange(0, len(edges) - 1, 2))).dictionary_encode()
    return Words(coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64), bounds)


class Head:
    """The frequent words with their checksum states, and the buckets of all pairs of them."""

    def __init__(self, words: list[bytes], buckets: int = BUCKETS):
        self.buckets = buckets
        self.states = {w: (i, zlib.crc32(w), zlib.crc32(w + b" ")) for i, w in enumerate(words)}
        opened = [zlib.crc32(w + b" ") for w in words]
        pairs = np.fromiter((zlib.crc32(b, a) % buckets for a in opened for b in words), dtype=np.uint32, count=len(words) ** 2)
        self.pairs = pairs.astype(np.min_scalar_type(buckets - 1)).reshape(len(words), len(words))

    def features(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bucket of every word, that of every word with its successor, and which words have one."""
        found = [self.states.get(w) or (-1, zlib.crc32(w), zlib.crc32(w + b" ")) for w in words.distinct]
        place, own, opened = np.array(found, dtype=np.int64).reshape(-1, 3).T
        order = words.order
        follows = np.ones(len(order), dtype=bool)
        # The last word of each text has no successor.
        last = words.bounds[1:][words.bounds[1:] > words.bounds[:-1]] - 1
        follows[last] = False
        left, right = order[:-1], order[1:]
        pairs = np.zeros(len(order), dtype=np.int64)
        head = follows[:-1] & (place[left] >= 0) & (place[right] >= 0)
        pairs[:-1][head] = self.pairs[place[left[head]], place[right[head]]]
        tail = np.flatnonzero(follows[:-1] & ~head)
        direct = map(zlib.crc32, map(words.distinct.__getitem__, right[tail].tolist()), opened[left[tail]].tolist())
        pairs[tail] = np.fromiter(direct, dtype=np.int64, count=len(tail)) % self.buckets
        return own[order] % self.buckets, pairs, follows


def frequent_words(texts: DataFrame, n: int = HEAD_WORDS) -> list[bytes]:
    """The ``n`` commonest words of the column ``text``, among those with at least one in 4n of all words.

    Such a word is as common in at least one slice of the texts, so each slice reports
    only its own common words, at most 4n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common: Counter = Counter()
        for batch in text_slices(batches):
            words = words_of(batch.column("text"))
            counts = np.bincount(words.order, minlength=len(words.distinct))
            for i in np.flatnonzero(counts * 4 * n >= len(words.order)) if len(words.order) else ():
                common[words.distinct[i]] += int(counts[i])
        yield pa.RecordBatch.from_arrays([pa.array(list(common), pa.binary()), pa.array(list(common.values()), pa.int64())], ["word", "n"])

    counts = texts.mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(r["word"]) for r in counts.orderBy(F.col("n").desc(), "word").limit(n).collect()]


def bucket_totals(texts: DataFrame, head: Head) -> np.ndarray:
    """How many features of all texts fall into each bucket; a task sends one row a bucket."""
    shared, buckets = texts.sparkSession.sparkContext.broadcast(head), head.buckets

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in text_slices(batches):
            words = words_of(batch.column("text"))
            own, pairs, follows = shared.value.features(words)
            totals += np.bincount(own, minlength=buckets) + np.bincount(pairs[follows], minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    totals = np.zeros(buckets, dtype=np.int64)
    for row in texts.mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much commoner each bucket is in the target, rounded down."""
    all_source, all_target, buckets = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def _weigh(docs: DataFrame, head: Head, gain: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((head, gain))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, gain = shared.value
        for batch in text_slices(batches):
            words = words_of(batch.column("text"))
            own, pairs, follows = head.features(words)
            sums = np.concatenate(([0], np.cumsum(gain[own] + np.where(follows, gain[pairs], 0))))
            n_words = np.diff(words.bounds)
            n_features = np.maximum(2 * n_words - 1, 0)
            weight = (sums[words.bounds[1:]] - sums[words.bounds[:-1]]) // np.maximum(n_features, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), pa.array(n_features), pa.array(weight)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(run, f"doc_id {type_of(docs, 'doc_id')}, n_words bigint, n_features bigint, weight bigint")


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
                      buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank``: all documents, and the order in which some are drawn.

    Of the documents with at least ``min_words`` words, ``percent`` per cent with the highest scores
    are drawn and carry a rank from 1; equal scores rank by id, null ids last. The score is the weight plus random noise from
    a hash of seed and id, so the same documents give the same draw. Null and empty texts have no
    features and weigh 0; repeated rows are drawn each for itself. ``target`` needs the column ``text``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = id_and_text(docs, id_col, text_col)
    aims = target.select(F.coalesce("text", F.lit("")).alias("text"))
    head = Head(frequent_words(texts.select("text")), buckets)
    gain = gains(bucket_totals(texts.select("text"), head), bucket_totals(aims, head))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = _weigh(texts, head, gain).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw))))
    return _ranked(scored, F.col("n_words") >= min_words, percent)


def _ranked(scored: DataFrame, eligible, percent: int) -> DataFrame:
    """Adds the rank. All rows are sorted across tasks once; a row's place is its place in
    its task behind the sizes of the tasks before, so no task sees them all."""
    ordered = (scored.withColumn("eligible", eligible)
                     .orderBy(F.col("eligible").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last())
                     .withColumn("at", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("at", 33)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("eligible").alias("eligible")).orderBy("part").collect()
    quota = percent * sum(r["eligible"] for r in sizes) // 100
    before = np.concatenate(([0], np.cumsum([r["n"] for r in sizes]))).tolist()
    offsets = ordered.sparkSession.createDataFrame([(r["part"], b) for r, b in zip(sizes, before)], "part bigint, before bigint")
    place = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    return (ordered.withColumn("part", part).join(offsets, "part")
                   .select("doc_id", "n_words", "n_features", "weight", "score", F.when(place <= quota, place).alias("rank")))
