"""The language of every word, and of every text, by a linear-chain conditional random field.

Each word has features (beginnings, endings, character n-grams, membership in the lexicon of
a language) that speak for or against each language, and learned transitions say how readily one
language follows another. Forward and backward sums over the chain give each word's probabilities
in the light of all others, so one foreign name doesn't turn a sentence and a real switch does.

All texts of a batch form one chain with a fresh start at each text. The chain is cut into
equal stretches that numpy follows side by side, which is exact and costs no loop over words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import id_and_text, type_of
from .textbytes import byte_set, column_bytes, text_slices, word_spans

#: Bounds of the training sample: texts in all, stretches taken from each, and words in a stretch.
SAMPLE_TEXTS = 2400
STRETCHES = 6
STRETCH_WORDS = 12
#: Hashed features, words in the lexicon of each language, and training steps.
FEATURES = 1 << 16
LEXICON_WORDS = 300
STEPS = 60
#: Words whose scores a worker keeps between batches.
KEPT_WORDS = 400_000
UNDETERMINED = "und"
_LETTERS = byte_set((65, 90), (97, 122), (128, 255))


def _words(column: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words (runs of letters), which one stands where, and each text's first."""
    data, offsets = column_bytes(column)
    starts, ends, bounds = word_spans(data, offsets, _LETTERS)
    if not len(starts):
        return [], np.zeros(0, dtype=np.int64), bounds
    edges = np.concatenate((np.column_stack((starts, ends)).ravel(), [len(data)])).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
    coded = pieces.take(pa.array(np.arange(0, len(edges) - 1, 2))).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64), bounds


def word_features(word: str, lexicon: dict[str, list[int]]) -> list[int]:
    """Hashed features of a lower-cased word; those of the lexicons come first in the table."""
    edged = f"<{word}>"
    parts = [f"^{word[:3]}", f"${word[-3:]}", f"${word[-4:]}"]
    parts += [edged[i:i + n] for n in (2, 3) for i in range(len(edged) - n + 1)]
    own = lexicon.get(word, [])
    return own * 3 + [zlib.crc32(p.encode()) % FEATURES for p in parts]


@dataclass
class LanguageModel:
    """Languages, their lexicons, a weight per feature and language, and transition scores."""

    languages: list[str]
    lexicon: dict[str, list[int]]
    weights: np.ndarray
    transitions: np.ndarray
    _kept: dict[bytes, np.ndarray] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "_kept": {}}

    def scores(self, words: list[bytes]) -> np.ndarray:
        """Each distinct word's score for each language."""
        fresh = [w for w in words if w not in self._kept]
        if len(self._kept) + len(fresh) > KEPT_WORDS:
            self._kept.clear()
            fresh = words
        if fresh:
            flat, sizes = _feature_table([w.decode("utf-8", "replace").lower() for w in fresh], self.lexicon)
            sums = np.add.reduceat(self.weights[flat], np.concatenate(([0], np.cumsum(sizes)[:-1])), axis=0)
            self._kept.update(zip(fresh, sums / np.sqrt(sizes)[:, None]))
        return np.array([self._kept[w] for w in words]).reshape(len(words), len(self.languages))


def _feature_table(words: list[str], lexicon: dict[str, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    listed = [word_features(w, lexicon) for w in words]
    sizes = np.fromiter(map(len, listed), dtype=np.int64, count=len(listed))
    return np.fromiter((f for features in listed for f in features), dtype=np.int64, count=int(sizes.sum())), sizes


def _scaled(values: np.ndarray) -> np.ndarray:
    return values / values.max(axis=tuple(range(1, values.ndim)), keepdims=True)


def chain_messages(scores: np.ndarray, fresh: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward sums, backward sums and word factors of a chain that starts anew where ``fresh`` is true.

    Every stretch is first condensed to a small matrix from the language before it to the one at
    its end; following those gives the sums at each border, from which all stretches go on at once."""
    n, k = scores.shape
    length = max(int(np.sqrt(n)), 1)
    stretches = -(-n // length)
    factor = np.ones((stretches * length, k))
    factor[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    starts = np.ones(stretches * length, dtype=bool)
    starts[:n] = fresh
    factor, starts = factor.reshape(stretches, length, k), starts.reshape(stretches, length)
    step = np.exp(transitions)

    whole = np.broadcast_to(np.eye(k), (stretches, k, k))
    for t in range(length):
        moved = np.where(starts[:, t, None, None], whole.sum(axis=2, keepdims=True), whole @ step)
        whole = _scaled(moved * factor[:, t, None, :])
    ahead, behind = np.ones((stretches, k)), np.ones((stretches, k))
    for s in range(1, stretches):
        row = ahead[s - 1] @ whole[s - 1]
        ahead[s] = row / row.max()
        column = whole[stretches - s] @ behind[stretches - s]
        behind[stretches - s - 1] = column / column.max()
    forward, backward = np.empty_like(factor), np.empty_like(factor)
    for t in range(length):
        moved = np.where(starts[:, t, None], ahead.sum(axis=1, keepdims=True), ahead @ step)
        ahead = forward[:, t] = _scaled(moved * factor[:, t])
    for t in reversed(range(length)):
        backward[:, t] = behind
        seen = factor[:, t] * behind
        behind = _scaled(np.where(starts[:, t, None], seen.sum(axis=1, keepdims=True), seen @ step.T))
    return tuple(x.reshape(-1, k)[:n] for x in (forward, backward, factor))


def word_probabilities(scores: np.ndarray, fresh: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """How likely each word of the chain is in each language, given all words of its text."""
    forward, backward, _ = chain_messages(scores, fresh, transitions)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def _sample(docs: DataFrame) -> list:
    """Short stretches of words with their language, spread over whole texts; all languages get equal shares."""
    narrow = docs.select("lang", "text").where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in narrow.groupBy("lang").count().collect()}
    if not counts:
        return []
    wanted = max(SAMPLE_TEXTS // len(counts), 1)
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) * F.lit(2.0 ** -53)
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, wanted / n)])
    chosen = narrow.where(draw < share[F.col("lang")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            distinct, order, bounds = _words(batch.column("text"))
            found = []
            for lang, start, end in zip(batch.column("lang").to_pylist(), bounds[:-1], bounds[1:]):
                places = np.unique(np.linspace(start, max(end - STRETCH_WORDS, start), STRETCHES).astype(int) // STRETCH_WORDS * STRETCH_WORDS)
                for place in np.maximum(places, start) if end > start else ():
                    found.append((lang, b" ".join(distinct[i] for i in order[place:min(place + STRETCH_WORDS, end)])))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found]), pa.array([f[1] for f in found], pa.binary())], ["lang", "words"])

    return chosen.mapInArrow(run, "lang string, words binary").collect()


def train(docs: DataFrame, seed: int = 0) -> LanguageModel | None:
    """A model of the languages in ``docs`` (columns ``text`` and ``lang``); None if no text has one.

    It learns from about ``SAMPLE_TEXTS`` texts, ``STRETCHES`` short stretches of each. Texts hold one
    language nearly throughout, so the stretches are shuffled into one chain: where two languages
    meet there, the transitions between them are learned."""
    rows = sorted(_sample(docs), key=lambda r: (r["lang"], bytes(r["words"])))
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    k = len(languages)
    shuffled = [rows[i] for i in np.random.default_rng(seed).permutation(len(rows))]
    words = [w.lower() for r in shuffled for w in bytes(r["words"]).decode("utf-8", "replace").split(" ")]
    truth = np.repeat([languages.index(r["lang"]) for r in shuffled], [bytes(r["words"]).count(b" ") + 1 for r in shuffled])
    lexicon: dict[str, list[int]] = {}
    for i in range(k):
        for word, _ in Counter(w for w, t in zip(words, truth) if t == i).most_common(LEXICON_WORDS):
            lexicon.setdefault(word, []).append(FEATURES + i)
    distinct = sorted(set(words))
    place = {w: i for i, w in enumerate(distinct)}
    order = np.array([place[w] for w in words])
    flat, sizes = _feature_table(distinct, lexicon)
    owner, value = np.repeat(np.arange(len(distinct)), sizes), np.repeat(1 / np.sqrt(sizes), sizes)
    weights, transitions = _fit(flat, owner, value, order, truth, k, FEATURES + k)
    return LanguageModel(languages, lexicon, weights.astype(np.float32), transitions)


def _fit(flat, owner, value, order, truth, k: int, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and transitions that make the known languages likely, by gradient steps of adapted size (Adam)."""
    fresh = np.zeros(len(order), dtype=bool)
    fresh[0] = True
    known = np.eye(k)[truth]
    moves = np.zeros((k, k))
    np.add.at(moves, (truth[:-1], truth[1:]), 1)
    found = [np.zeros((n_features, k)), np.zeros((k, k))]
    mean, square = [np.zeros_like(f) for f in found], [np.zeros_like(f) for f in found]
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    for step in range(1, STEPS + 1):
        weights, transitions = found
        scores = np.add.reduceat(weights[flat] * value[:, None], starts, axis=0)[order]
        forward, backward, factor = chain_messages(scores, fresh, transitions)
        both = forward * backward
        error = known - both / both.sum(axis=1, keepdims=True)
        by_word = np.column_stack([np.bincount(order, error[:, i], len(starts)) for i in range(k)])
        by_feature = np.column_stack([np.bincount(flat, by_word[owner, i] * value, n_features) for i in range(k)])
        seen = factor[1:] * backward[1:]
        likely = ((forward[:-1] @ np.exp(transitions)) * seen).sum(axis=1, keepdims=True)
        expected = np.exp(transitions) * (forward[:-1].T @ (seen / likely))
        slopes = [by_feature / len(order) - 1e-6 * weights, (moves - expected) / len(order) - 1e-6 * transitions]
        for f, m, s, slope in zip(found, mean, square, slopes):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope * slope - s)
            f += 0.2 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return found[0], found[1]


def _labelled(batch: pa.RecordBatch, model: LanguageModel) -> pa.RecordBatch:
    distinct, order, bounds = _words(batch.column("text"))
    k, n = len(model.languages), len(order)
    fresh = np.zeros(n + 1, dtype=bool)
    fresh[bounds] = True
    likely = word_probabilities(model.scores(distinct)[order], fresh[:-1], model.transitions) if n else np.zeros((0, k))
    sums = np.concatenate((np.zeros((1, k)), np.cumsum(likely, axis=0)))
    totals = sums[bounds[1:]] - sums[bounds[:-1]]
    best = totals.argmax(axis=1)
    score = np.clip(totals[np.arange(len(best)), best] / np.maximum(np.diff(bounds), 1), 0, 1)
    # Runs of neighbouring words in one language, within each text.
    label = likely.argmax(axis=1)
    begins = np.flatnonzero(fresh[:-1] | (np.diff(label, prepend=-1) != 0))
    lengths = np.diff(begins, append=n)
    per_text = np.searchsorted(begins, bounds)
    text_start = np.repeat(bounds[:-1], np.diff(per_text))
    names = pa.array(model.languages, pa.string())
    runs = pa.StructArray.from_arrays([names.take(pa.array(label[begins])), pa.array(begins - text_start, pa.int64()), pa.array(lengths, pa.int64())],
                                      ["lang", "first_word", "n_words"])
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), names.take(pa.array(best)), pa.array(score, pa.float64()), pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), runs)],
        ["doc_id", "lang_pred", "score", "runs"])


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, runs``: each whole text's main language, and where it changes.

    ``lang_pred`` is the language most of the words are likely in and ``score`` their mean probability.
    ``runs`` lists stretches of words in one language (``lang, first_word, n_words``, words counted from 0).
    Null and empty texts, and those without a letter, are ``und`` with score 0 and no runs, as is every text
    when there is no model. Repeated rows are labelled alike.
    """
    runs = "array<struct<lang:string,first_word:bigint,n_words:bigint>>"
    texts = id_and_text(docs, id_col, text_col)
    has_letter: Column = F.col("text").rlike(r"\p{L}")
    if model is None:
        return texts.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.array().cast(runs).alias("runs"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    # Texts without a letter go through empty, so that they have no words either.
    lettered = texts.withColumn("text", F.when(has_letter, F.col("text")).otherwise(""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield _labelled(batch, shared.value)

    found = lettered.mapInArrow(run, f"doc_id {type_of(texts, 'doc_id')}, lang_pred string, score double, runs {runs}")
    worded = F.size("runs") > 0
    return found.select("doc_id", F.when(worded, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(worded, F.col("score")).otherwise(0.0).alias("score"), "runs")
