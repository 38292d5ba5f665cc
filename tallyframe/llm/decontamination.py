"""Finding benchmark items inside documents, by the five-word shingles they share.

A passage can only resemble an item if at least one run of five words is the same in
both. So every run of five words in a document is looked up among those of the items:
no copy is missed, wherever its words were changed. Each run found says where the item
would start in the document. That place is then verified: the document's words there are
compared with the item by their shingles, each weighing its letters.

The runs are hashed in plain columns, so Spark compiles them; the same in functions
over arrays is many times slower.

Only the benchmark is sent to the executors. One too large for that is taken in parts,
each against all documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.session import ensure_checkpoint_dir

SHINGLE = 5
MIN_SIMILARITY = 0.8
#: Most bytes of index that one pass over the documents sends to the executors.
INDEX_BYTES = 64 << 20


def words_of(text: Column) -> Column:
    """Lower-case runs of letters, marks and digits; one empty word for a text without any."""
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " ")), " ")


def _runs(rows: DataFrame) -> DataFrame:
    """Every run of five of each row's ``words``: place (at) and hash (run), with the other columns."""
    others = [c for c in rows.columns if c != "words"] + ["at"]
    starts = F.when(F.size("words") >= SHINGLE, F.sequence(F.lit(0), F.size("words") - SHINGLE))
    # The outer form keeps the planner from splitting the text twice, once to see whether there are runs.
    places = rows.select("*", F.explode_outer(starts).alias("at")).where("at is not null")
    return places.select(*others, F.xxhash64(*(F.get("words", F.col("at") + i) for i in range(SHINGLE))).alias("run"))


def _index_bytes() -> Column:
    """An upper bound on an item's share of what is sent: its words, and a row of the index for each."""
    return F.aggregate("words", F.lit(0).cast("bigint"), lambda total, w: total + F.octet_length(w) + 128)


def _shingles(words: Column) -> Column:
    places = F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1))
    return F.array_distinct(F.transform(places, lambda i: F.array_join(F.slice(words, i, SHINGLE), " ")))


def _weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda total, s: total + F.length(s))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(doc_id, item_id, similarity, start_word): the best match of each item in each document holding it.

    Documents without a match have no row. Rows sharing an id count as one document.
    Null and empty texts match nothing, nor do items of fewer than five words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("key", F.xxhash64("text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), words_of(F.col(item_text_col)).alias("words"))
    items = items.where(F.size("words") >= SHINGLE)
    parts = -(-(items.agg(F.sum(_index_bytes())).first()[0] or 1) // INDEX_BYTES)
    found = [_matches(texts, items.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(parts)) == part), min_similarity)
             for part in range(parts)]
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("place")))
    return (reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", F.col("best.similarity").alias("similarity"),
                    (-F.col("best.place")).alias("start_word")))


def _matches(texts: DataFrame, items: DataFrame, min_similarity: float) -> DataFrame:
    """Verified matches of items few enough to send to every executor."""
    index = _runs(items.select("item_id", "words")).select("run", "item_id", F.col("at").alias("item_at"))
    words = words_of(F.col("text"))
    places = (_runs(texts.select("key", words.alias("words"))).join(F.broadcast(index), "run")
              .select("key", "item_id", F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("start_word"))
              .distinct().checkpoint())
    # Split before the join, each text once: above it, the planner would repeat the splitting for every use of the words.
    holding = texts.join(places.select("key").distinct(), "key", "left_semi").select("doc_id", "key", words.alias("words"))
    there = F.slice("words", F.col("start_word") + 1, F.size("item_words"))
    shared = _weight(F.array_intersect("a", "b"))
    return (holding.join(places, "key").join(F.broadcast(items.select("item_id", F.col("words").alias("item_words"))), "item_id")
            .select("doc_id", "item_id", "start_word", there.alias("there"), "item_words")
            .where(F.size("there") >= SHINGLE)
            .select("doc_id", "item_id", "start_word", _shingles(F.col("there")).alias("a"),
                    _shingles(F.col("item_words")).alias("b"))
            .select("doc_id", "item_id", "start_word",
                    (2 * shared / (_weight(F.col("a")) + _weight(F.col("b")))).alias("similarity"))
            .where(F.col("similarity") >= min_similarity))
