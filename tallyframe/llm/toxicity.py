"""Toxicity scores from subword embeddings.

A text is the average of the embeddings of its words and of their character n-grams,
and a linear softmax reads the class off that average; embeddings and softmax are
trained together. A misspelt insult the training never saw still shares most of its
n-grams with the insult, and so its vectors.

Embeddings live in a fixed number of hashed rows. In the average, a row counts by how
differently often the two classes hold it, so that everyday words don't drown the rest.
No row is left out for being rare: an insult of a few toxic documents tells them apart.
After training, a row's effect on the decision is one number; only those are sent to
the executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.session import ensure_checkpoint_dir

from .textbytes import ALNUM, FOLDED_CODES, column_bytes, mix, span_hashes, text_slices, word_spans

NGRAMS = (3, 4, 5)
BUCKETS = 1 << 17
#: Most labelled documents to learn from.
SAMPLE_ROWS = 6000
#: Documents added to each feature, shared out like the classes, so that rare ones don't look telling by chance.
SMOOTH = 30
FALSE_ALARM = 5
#: Text scored at a time; its n-grams take about a hundred times as much memory.
SCORED_BYTES = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and embedding row of every word and every n-gram of a word, edges marked, A-Z as a-z."""
    data, offsets = column_bytes(column)
    starts, ends, bounds = word_spans(data, offsets, ALNUM)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    found = [(row, span_hashes(data, starts, ends, FOLDED_CODES))]
    # Words one after another with a blank before each; a window may touch blanks with its ends only.
    lengths = ends - starts + 1
    places = np.concatenate(([0], np.cumsum(lengths)))
    letters = np.zeros(int(places[-1]) + 1, dtype=np.uint64)
    inner = np.ones(len(letters), dtype=bool)
    inner[places] = False
    span = np.repeat(starts - places[:-1] - 1, lengths) + np.arange(int(places[-1]))
    letters[:-1] = np.where(inner[:-1], FOLDED_CODES[data[np.clip(span, 0, max(len(data) - 1, 0))]] if len(data) else 0, 0)
    owner = np.repeat(row, lengths)
    for n in NGRAMS:
        count = len(letters) - n + 1
        if count <= 0:
            continue
        hashes, whole = np.full(count, n, dtype=np.uint64), np.ones(count, dtype=bool)
        for i in range(n):
            hashes = hashes * _STEP + letters[i:i + count]
            if 0 < i < n - 1:
                whole &= inner[i:i + count]
        found.append((owner[:count][whole[:len(owner)]], mix(hashes[whole])))
    return np.concatenate([r for r, _ in found]), (np.concatenate([h for _, h in found]) % np.uint64(BUCKETS)).astype(np.int64)


#: A document as a model sees it: its embedding rows and how often each occurs.
Counts = tuple[np.ndarray, np.ndarray]


def feature_counts(text: str) -> Counts:
    bucket, counts = np.unique(features(pa.array([text], pa.string()))[1], return_counts=True)
    return bucket.astype(np.int32), counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _packed(counted: Counts) -> tuple[bytes, bytes]:
    """Both arrays compressed, the sorted rows as steps from one to the next, for the way to the driver."""
    bucket, counts = counted
    return zlib.compress(np.diff(bucket, prepend=np.int32(0)).tobytes(), 1), zlib.compress(counts.astype(np.uint32).tobytes(), 1)


def _unpacked(bucket: bytes, counts: bytes) -> Counts:
    steps, numbers = np.frombuffer(zlib.decompress(bucket), np.int32), np.frombuffer(zlib.decompress(counts), np.uint32)
    return np.cumsum(steps, dtype=np.int32), numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


@dataclass
class ToxicityModel:
    """``effects[b]`` is what embedding row b adds to the decision, ``weights[b]`` its share in the average."""
    effects: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        """The probability of the toxic class per text; an empty text gets that of a neutral average."""
        out = []
        batch = pa.RecordBatch.from_arrays([pa.array(texts.fillna(""), pa.string())], ["text"])
        for part in text_slices(iter([batch]), SCORED_BYTES):
            row, bucket = features(part.column("text"))
            weight = self.weights[bucket]
            total = np.bincount(row, weight, part.num_rows)
            out.append(np.bincount(row, weight * self.effects[bucket], part.num_rows) / np.maximum(total, 1e-9))
        logit = np.concatenate(out) + self.bias if out else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


    def logits(self, documents: list[Counts]) -> np.ndarray:
        """The decision on counted documents, before it becomes a probability."""
        found = []
        for bucket, counts in documents:
            weight = self.weights[bucket] * counts
            found.append((weight * self.effects[bucket]).sum() / max(weight.sum(), 1e-9))
        return np.clip(np.array(found) + self.bias, -30, 30)


def telling(holding: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The weight of each feature: how differently often the classes hold it, less one standard error.

    ``holding`` counts each class's documents with a feature, ``sizes`` all of them.
    """
    sizes = np.maximum(sizes, 1)
    added = (SMOOTH * sizes / sizes.sum())[:, None]
    held = holding + added
    difference = np.abs(np.log(held[1] / added[1]) - np.log(held[0] / added[0]))
    return np.maximum(difference - np.sqrt((1 / held).sum(0)), 0) ** 2


def fit(documents: list[Counts], toxic: np.ndarray, dims: int = 8, epochs: int = 30, batch: int = 64, rate: float = 0.1,
        scale: float = 30.0, seed: int = 1) -> ToxicityModel:
    """Train embeddings and softmax jointly by mini-batches with AdaGrad steps.

    ``scale`` multiplies averages before the softmax: a handful of telling words
    in hundreds moves an average little.
    """
    toxic = np.asarray(toxic, dtype=int)
    holding = np.zeros((2, BUCKETS))  # per class, how many documents hold a row
    for (bucket, _), label in zip(documents, toxic):
        holding[label, bucket] += 1
    seen = holding.sum(0)
    weights = telling(holding, np.bincount(toxic, minlength=2))
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (BUCKETS, dims))
    layer, bias = rng.normal(0, 0.5, (dims, 2)), np.zeros(2)
    table_steps, layer_steps, bias_steps = np.full(BUCKETS, 1e-6), np.full((dims, 2), 1e-6), np.full(2, 1e-6)
    answers = np.eye(2)[toxic]
    for _ in range(epochs if documents else 0):
        order = rng.permutation(len(documents))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            bucket = np.concatenate([documents[i][0] for i in chosen])
            share = np.concatenate([documents[i][1] * weights[documents[i][0]] / max((documents[i][1] * weights[documents[i][0]]).sum(), 1e-9)
                                    for i in chosen]) * scale
            row = np.repeat(np.arange(len(chosen)), [len(documents[i][0]) for i in chosen])
            rows = table[bucket]
            average = np.stack([np.bincount(row, share * rows[:, d], len(chosen)) for d in range(dims)], 1)
            logits = average @ layer + bias
            guess = np.exp(logits - logits.max(1, keepdims=True))
            error = (guess / guess.sum(1, keepdims=True) - answers[chosen]) / len(chosen)
            layer_slope, bias_slope, back = average.T @ error, error.sum(0), error @ layer.T
            used, where = np.unique(bucket, return_inverse=True)
            slope = np.stack([np.bincount(where, share * back[row, d], len(used)) for d in range(dims)], 1)
            table_steps[used] += (slope ** 2).mean(1)
            layer_steps += layer_slope ** 2
            bias_steps += bias_slope ** 2
            table[used] -= rate * slope / np.sqrt(table_steps[used])[:, None]
            layer -= rate * layer_slope / np.sqrt(layer_steps)
            bias -= rate * bias_slope / np.sqrt(bias_steps)
    table[seen == 0] = 0  # rows nobody trained say nothing
    return ToxicityModel((scale * table @ (layer[:, 1] - layer[:, 0])).astype(np.float32), weights.astype(np.float32),
                         float(bias[1] - bias[0]))


def _sample(docs: DataFrame, labels: DataFrame, sample_rows: int) -> tuple[list[Counts], np.ndarray]:
    """Up to ``sample_rows`` labelled documents, counted in the tasks that read them, with their labels.

    The choice is made on ids, hashes of texts and labels alone; whole texts are only read for what it chose."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where(F.col("label").isin(0, 1))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("draw")).where("text is not null")
    chosen = (texts.select("doc_id", "draw").join(known, "doc_id").distinct()
                   .orderBy("draw", "label", "doc_id").limit(sample_rows).checkpoint())
    wanted = texts.join(F.broadcast(chosen), ["doc_id", "draw"]).groupBy("doc_id", "draw", "label").agg(F.first("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            packed = [_packed(feature_counts(text)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("draw"), batch.column("label"), *(pa.array([p[i] for p in packed], pa.binary()) for i in (0, 1))],
                ["draw", "label", "bucket", "counts"])

    found = wanted.mapInArrow(run, "draw bigint, label int, bucket binary, counts binary").toArrow().sort_by(
        [("draw", "ascending"), ("label", "ascending")])
    documents = [_unpacked(b.as_buffer(), c.as_buffer()) for b, c in zip(found.column("bucket"), found.column("counts"))]
    return documents, found.column("label").to_numpy()


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most ``sample_rows`` documents (``doc_id, text``) with a label (``doc_id, toxic``), drawn by a hash of their text.

    Documents without a text, or with a label other than 0 and 1, are left out; repeated rows count once.
    Without any labelled document all scores are one half.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    documents, toxic = _sample(docs, labels, sample_rows)
    for_bias = np.arange(len(documents)) % 5 == 4
    model = fit([d for d, held in zip(documents, for_bias) if not held], toxic[~for_bias], epochs=4)
    return calibrated(model, [d for d, held in zip(documents, for_bias) if held], toxic[for_bias])


def calibrated(model: ToxicityModel, documents: list[Counts], toxic: np.ndarray) -> ToxicityModel:
    """Move the bias to where documents the model hasn't seen are told apart best.

    A clean text taken for toxic counts as ``FALSE_ALARM`` missed ones, because
    rejected documents are lost.
    """
    if not toxic.any() or toxic.all():
        return model
    logits = model.logits(documents)
    order = np.argsort(-logits)
    gain = np.cumsum(np.where(toxic[order] == 1, 1, -FALSE_ALARM))
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return model
    following = logits[order[min(best + 1, len(order) - 1)]]
    return ToxicityModel(model.effects, model.weights, model.bias - (logits[order[best]] + following) / 2)


def toxicity(text: Column, model: ToxicityModel, spark) -> Column:
    """The score of a text column, from 0 to 1; a null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts))

    return score(text)
