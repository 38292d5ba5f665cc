"""Scoring text with an n-gram model whose orders are mixed by deleted interpolation.

The model mixes three estimates: the share of a word among those that followed the word
before it, its share of all words, and the mass of words never seen. A tenth of the
training texts is set aside; expectation-maximisation finds the weights that make it
likeliest under counts of the rest, one weight for each bucket of context frequency.
The final counts cover all training texts.

All pairs of words are counted. Frequent words and pairs go to every executor: at most a
million can each make up a millionth of the corpus. All other pairs meet in buckets, as
sorted and compressed arrays that name the texts they stand in, so that one pass counts
a pair and scores it everywhere. A rare word's pairs share a bucket, which thereby knows
its count; only where the word before is rare is its count joined on afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.session import ensure_checkpoint_dir

from .common import type_of
from .textbytes import FOLDED_CODES, NOT_BLANK, column_bytes, mix, span_hashes, text_slices, word_spans

COMMON_SHARE = 2.0 ** -20
#: Steps to a doubling by which held-out pairs are sorted when the weights are learnt.
RATIO_STEPS = 16
END = np.uint64(0)
#: Tokens for which a bucket of pairs is planned.
BUCKET_TOKENS = 1 << 20
#: Marks the code of a rare word, which is its hash; a frequent word's is its place among them.
RARE = np.uint64(1 << 63)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PAIRS = {"word": np.uint64, "before": np.uint64, "text": np.uint32, "n": np.uint32, "counted": np.uint32}
_PAIR_SCHEMA = "bucket bigint, size bigint, first bigint, " + ", ".join(f"{name} binary" for name in _PAIRS)
_PAIR_TYPES = {"bucket": pa.int64(), "size": pa.int64(), "first": pa.int64()} | dict.fromkeys(_PAIRS, pa.binary())


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every token: runs without white space, A-Z as a-z, then one end per row."""
    data, offsets = column_bytes(column)
    starts, ends, bounds = word_spans(data, offsets, NOT_BLANK)
    words = np.insert(span_hashes(data, starts, ends, FOLDED_CODES), bounds[1:], END)
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds) + 1), words


def words_before(row: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The word before each token; a text starts after an end."""
    before = np.roll(words, 1)
    before[np.flatnonzero(np.diff(row, prepend=-1))] = END
    return before


@dataclass
class Words:
    """Frequent words by ascending hash, with their counts; the last entry stands for no word."""
    keys: np.ndarray
    n: np.ndarray
    kept: np.ndarray

    @classmethod
    def of(cls, table: DataFrame) -> Words:
        """From rows of word, n and kept."""
        keys, n, kept = (c.to_numpy().astype(np.int64) for c in table.select("word", "n", "kept").toArrow().columns)
        order = np.argsort(keys.view(np.uint64))
        return cls(np.append(keys.view(np.uint64)[order], ~np.uint64(0)), np.append(n[order], 0), np.append(kept[order], 0))

    def codes(self, words: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, words)
        return np.where(self.keys[at] == words, at.astype(np.uint64), words | RARE)


def look_up(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Counts of frequent words, 0 for rare ones."""
    return table[np.where(codes < RARE, codes, np.uint64(len(table) - 1)).astype(np.int64)]


def run_sums(same: list[np.ndarray], values: np.ndarray) -> np.ndarray:
    """For each entry, the sum of ``values`` over the run of entries alike in all of ``same``."""
    starts = run_starts(same)
    return np.repeat(np.add.reduceat(values, starts), np.diff(starts, append=len(values))) if len(values) else values


def run_starts(same: list[np.ndarray]) -> np.ndarray:
    new = np.zeros(len(same[0]), dtype=bool)
    new[:1] = True
    for values in same:
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def filled(columns: dict, types: dict[str, pa.DataType]) -> pa.Table:
    """A table with all columns of ``types``; those that aren't given are null."""
    size = len(next(iter(columns.values())))
    return pa.table({name: pa.array(columns[name]).cast(kind) if name in columns else pa.nulls(size, kind) for name, kind in types.items()})


_ZSTD = pa.Codec("zstd", compression_level=3)


def packed(values: np.ndarray) -> bytes:
    """Compressed; of 32-bit numbers all first bytes come first, then all second ones, as their high bytes are alike."""
    if values.itemsize == 4:
        values = values.view(np.uint8).reshape(-1, 4).T
    return _ZSTD.compress(values.tobytes(), asbytes=True)


def unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    values = _ZSTD.decompress(data, size * np.dtype(kind).itemsize, asbytes=True)
    if np.dtype(kind).itemsize == 4:
        values = np.frombuffer(values, np.uint8).reshape(4, size).T.tobytes()
    return np.frombuffer(values, kind)


def deal_pairs(before: np.ndarray, word: np.ndarray, text: np.ndarray, counted: np.ndarray, buckets: int, first: int = 0) -> dict[str, list]:
    """One row per bucket with its pairs of codes, how often each text has them, and how many of those count.

    The pairs that end in one rare word share a bucket; other pairs are spread by both words.
    """
    bucket = np.where(word < RARE, mix(before * _STEP + word), word) % np.uint64(buckets)
    order = np.lexsort((text, before, word, bucket))
    bucket, word, before, text = (x[order] for x in (bucket, word, before, text))
    rows = {name: [] for name in _PAIR_TYPES}
    starts = run_starts([bucket, word, before, text])
    if not len(starts):
        return rows
    n, counted = np.diff(starts, append=len(order)), np.add.reduceat(counted[order].astype(np.int64), starts)
    bucket, word, before, text = (x[starts] for x in (bucket, word, before, text))
    cuts = [*run_starts([bucket]), len(bucket)]
    for a, z in zip(cuts, cuts[1:]):
        # Sorted codes differ little from one to the next.
        columns = {"word": np.diff(word[a:z], prepend=np.uint64(0)), "before": before[a:z], "text": text[a:z], "n": n[a:z], "counted": counted[a:z]}
        compressed = (packed(columns[name].astype(kind)) for name, kind in _PAIRS.items())
        for values, value in zip(rows.values(), (int(bucket[a]), int(z - a), first, *compressed)):
            values.append(value)
    return rows


def gather_pairs(table: pa.Table) -> tuple[np.ndarray, ...]:
    """All pairs of one bucket by word and word before: word, before, text, n and counted."""
    found = {name: [np.zeros(0, dtype=kind)] for name, kind in _PAIRS.items()}
    found["text"] = [np.zeros(0, dtype=np.int64)]
    for row in table.select(["size", "first", *_PAIRS]).to_pylist():
        for name, kind in _PAIRS.items():
            values = unpacked(row[name], row["size"], kind)
            found[name].append(np.cumsum(values, dtype=kind) if name == "word" else values + np.int64(row["first"]) if name == "text" else values)
    word, before, text, n, counted = (np.concatenate(parts) for parts in found.values())
    order = np.lexsort((before, word))
    return word[order], before[order], text[order], n[order].astype(np.int64), counted[order].astype(np.int64)


def interpolate(bucket: np.ndarray, ratio: np.ndarray, tokens_aside: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The pairs' weight for each bucket of contexts, learnt on the tokens set aside.

    ``ratio`` tells how many times likelier the word before makes a token. The best
    weights depend on nothing else, so tokens of like ratio are counted together.
    """
    weight = np.full(64, 0.5)
    for _ in range(rounds):
        mine = weight[bucket] * ratio
        share = mine / (mine + 1 - weight[bucket])
        weight = (np.bincount(bucket, tokens_aside * share, 64) + 0.5) / (np.bincount(bucket, tokens_aside, 64) + 1)
    return weight


def context_bucket(count: np.ndarray) -> np.ndarray:
    """Contexts of similar frequency, by powers of two."""
    return np.log2(count + 1).astype(int)


def _bucket(count: Column) -> Column:
    return F.floor(F.log2(count + F.lit(1))).cast("int")


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    ``learn`` tells which rows the model learns from. ``score`` is the log10 probability
    of the text, all words that training lacks counting as one; ``base_score`` is that of
    a unigram model with half a count added. Null and empty texts hold just their end.
    Without any training text every token is unseen.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    training = rows.where("learn").select("text", (F.pmod(F.xxhash64("text"), F.lit(10)) == 0).alias("aside"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 16 << 20):
            row, words = tokens(part.column("text"))
            aside = part.column("aside").to_numpy(zero_copy_only=False)[row]
            found, where = np.unique(words, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.bincount(where, minlength=len(found))),
                                              pa.array(np.bincount(where, ~aside, len(found)).astype(np.int64))], ["word", "n", "kept"])

    counts = (training.mapInArrow(count, "word bigint, n bigint, kept bigint").groupBy("word")
              .agg(F.sum("n").alias("n"), F.sum("kept").alias("kept")).checkpoint())
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words"),
                       F.coalesce(F.sum("kept"), F.lit(0)).alias("kept"),
                       F.coalesce(F.sum(F.when(F.col("kept") == 0, F.col("n"))), F.lit(0)).alias("unseen")).first()
    n, kept, aside_tokens = total["n"], total["kept"], total["n"] - total["kept"]
    new = (total["unseen"] + 0.5) / (aside_tokens + 1)
    buckets = n // BUCKET_TOKENS + 1
    context = docs.sparkSession.sparkContext
    common = context.broadcast(Words.of(counts.where(F.col("n") >= n * COMMON_SHARE)))
    rare = counts.where(F.col("n") < n * COMMON_SHARE).withColumn("key", F.col("word").bitwiseOR(F.lit(-2 ** 63)))

    # Per-token arrays of a slice are large; each function here lets go of its own before the pairs are sorted.
    def coded_pairs(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Code of the word before, code of the word, and row of every token."""
        row, words = tokens(part.column("text"))
        before = common.value.codes(words_before(row, words))
        return before, common.value.codes(words), row.astype(np.uint32)

    def pairs_to_learn(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        before, word, row = coded_pairs(part)
        return before, word, np.zeros(len(row), np.uint8), ~part.column("aside").to_numpy(zero_copy_only=False)[row]

    def training_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 16 << 20):
            yield from filled(deal_pairs(*pairs_to_learn(part), buckets), _PAIR_TYPES).to_batches()

    def weigh(table: pa.Table) -> pa.Table:
        """The bucket's frequent pairs with their counts, and all its pairs found in texts set aside."""
        word, before, _, times, counted = gather_pairs(table)
        word_kept = np.where(word < RARE, look_up(common.value.kept, word), run_sums([word], counted))
        starts = run_starts([word, before])
        times, counted = (run_sums([word, before], x)[starts] for x in (times, counted))
        word, before, word_kept = word[starts], before[starts], word_kept[starts]
        often, aside = np.flatnonzero(times >= n * COMMON_SHARE), np.flatnonzero(times > counted)
        by_word = np.where(word_kept > 0, word_kept * ((1 - new) / max(kept, 1)), new)
        context_kept = pa.array(look_up(common.value.kept, before)[aside], mask=before[aside] >= RARE)
        return pa.table({
            "often": pa.array(np.repeat([True, False], [len(often), len(aside)])),
            "key": np.concatenate([before[often] << np.uint64(32) | word[often], before[aside]]).view(np.int64),
            "n": np.concatenate([times[often], (times - counted)[aside]]),
            "context_kept": pa.concat_arrays([pa.nulls(len(often), pa.int64()), context_kept]),
            "likelier": np.concatenate([np.zeros(len(often)), (counted / by_word)[aside]])})

    weighed = (training.mapInArrow(training_pairs, _PAIR_SCHEMA).groupBy("bucket")
               .applyInArrow(weigh, "often boolean, key bigint, n bigint, context_kept bigint, likelier double").checkpoint())
    aside = weighed.where("not often").drop("often")
    aside = aside.where("context_kept is not null").unionByName(
        aside.where("context_kept is null").drop("context_kept").join(rare.select("key", F.col("kept").alias("context_kept")), "key"))
    ratio = F.col("likelier") / F.col("context_kept")
    steps = (aside.where("context_kept > 0")
             .groupBy(_bucket(F.col("context_kept")).alias("bucket"), F.when(ratio > 0, F.round(F.log2(ratio) * RATIO_STEPS)).alias("step"))
             .agg(F.sum("n").alias("n")).toPandas())
    ratios = np.exp2(steps["step"].to_numpy(float) / RATIO_STEPS)
    weight = interpolate(steps["bucket"].to_numpy(np.int64), np.nan_to_num(ratios), steps["n"].to_numpy(float))
    pair_keys, pair_counts = (c.to_numpy() for c in weighed.where("often").select("key", "n").toArrow().columns)
    order = np.argsort(pair_keys)
    common_pairs = context.broadcast((np.append(pair_keys[order], np.iinfo(np.int64).max), np.append(pair_counts[order], 0)))
    whole = n + 0.5 * (total["words"] + 1)

    def prior(word_n: np.ndarray) -> np.ndarray:
        return np.where(word_n > 0, word_n * ((1 - new) / max(n, 1)), new)

    def log_share(pair_n: np.ndarray, before_n: np.ndarray, by_word: np.ndarray) -> np.ndarray:
        mine = weight[context_bucket(before_n)]
        return np.log10(mine * pair_n / before_n + (1 - mine) * by_word)

    def told_by_frequent(part: pa.RecordBatch) -> tuple[dict[str, np.ndarray], tuple[np.ndarray, ...]]:
        """Sums over what frequent words and pairs tell of each text, and all its other pairs."""
        size = part.num_rows
        pair_keys, pair_counts = common_pairs.value
        before, word, row = coded_pairs(part)
        hit = word < RARE
        key = np.where(hit & (before < RARE), before << np.uint64(32) | word, RARE - np.uint64(1)).view(np.int64)
        at = np.searchsorted(pair_keys, key)
        told = (pair_keys[at] == key) & (pair_counts[at] > 0)
        pair_n = pair_counts[at[told]]
        del key, at
        sums = {"n_tokens": np.bincount(row, minlength=size), "n_known": np.bincount(row[hit], minlength=size),
                "base": np.bincount(row[hit], np.log10((look_up(common.value.n, word[hit]) + 0.5) / whole), size),
                "model": np.bincount(row[told], log_share(pair_n, look_up(common.value.n, before[told]), prior(look_up(common.value.n, word[told]))), size)}
        learnt = part.column("learn").to_numpy(zero_copy_only=False)[row]
        return sums, tuple(x[~told] for x in (before, word, row, learnt))

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for part in text_slices(batches, 16 << 20):
            sums, pairs = told_by_frequent(part)
            ids, at = part.column("doc_id"), np.arange(part.num_rows)
            types = _PAIR_TYPES | {"doc_id": ids.type, "n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "model": pa.float64()}
            yield from filled({"bucket": at % buckets, "first": first + at, "doc_id": ids} | sums, types).to_batches()
            yield from filled(deal_pairs(*pairs, buckets, first), types).to_batches()
            del sums, pairs
            first += part.num_rows

    def score(table: pa.Table) -> pa.Table:
        """Sums over the bucket's pairs for each text; pairs after a rare word stay open, with its code as key."""
        texts = table.filter(pc.is_null(table["size"]))
        word, before, text, times, counted = gather_pairs(table.filter(pc.is_valid(table["size"])))
        pair_n = run_sums([word, before], counted)
        hidden = word >= RARE
        word_n = np.where(hidden, run_sums([word], counted), look_up(common.value.n, word))
        by_word, still_open = prior(word_n), before >= RARE
        closed = ~still_open
        found, at = np.unique(text, return_inverse=True)
        log = log_share(pair_n[closed], look_up(common.value.n, before[closed]), by_word[closed])
        texts = texts.select(["first", "doc_id", "n_tokens", "n_known", "base", "model"]).rename_columns({"first": "row"})
        types = {"row": pa.int64(), "doc_id": texts.schema.field("doc_id").type, "key": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(),
                 "base": pa.float64(), "model": pa.float64(), "prior": pa.float64()}
        sums = {"row": found, "n_known": np.bincount(at, times * (hidden & (word_n > 0)), len(found)).astype(np.int64),
                "base": np.bincount(at, times * hidden * np.log10((word_n + 0.5) / whole), len(found)),
                "model": np.bincount(at[closed], times[closed] * log, len(found))}
        left = {"row": text[still_open], "key": before[still_open].view(np.int64), "n_tokens": times[still_open],
                "model": pair_n[still_open], "prior": by_word[still_open]}
        whole_texts = {name: texts[name].combine_chunks() for name in texts.column_names}
        return pa.concat_tables([filled(part, types) for part in (whole_texts, sums, left)])

    kind = type_of(rows, "doc_id")
    sums = f"doc_id {kind}, n_tokens bigint, n_known bigint, base double, model double"
    parts = (rows.mapInArrow(find_pairs, f"{_PAIR_SCHEMA}, {sums}").groupBy("bucket")
             .applyInArrow(score, f"row bigint, doc_id {kind}, key bigint, n_tokens bigint, n_known bigint, base double, model double, prior double"))
    # Finished sums have no key; they find nothing among the rare words and are spread by their row.
    parts = parts.withColumns({"open": F.col("key").isNotNull(), "key": F.coalesce("key", "row")})
    joined = parts.join(rare.select("key", F.lit(True).alias("open"), F.col("n").alias("c")), ["key", "open"], "left")
    mine = F.get(F.array(*(F.lit(float(w)) for w in weight)), _bucket(F.col("c")))
    share = F.when(F.col("c") > 0, mine * F.col("model") / F.col("c") + (1 - mine) * F.col("prior")).otherwise(F.col("prior"))
    return joined.groupBy("row").agg(
        F.first("doc_id", ignorenulls=True).alias("doc_id"), F.sum(F.when(~F.col("open"), F.col("n_tokens"))).alias("n_tokens"),
        F.sum("n_known").alias("n_known"), F.lit(n).cast("bigint").alias("train_tokens"), F.sum("base").alias("base_score"),
        F.sum(F.when(F.col("open"), F.col("n_tokens") * F.log10(share)).otherwise(F.col("model"))).alias("score")).drop("row")
