"""Mentions of catalog titles in running text, and the mood of the lines around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import tokens
from .text import NEGATIVE, POSITIVE


def _class_counts(words: DataFrame, classes: DataFrame, *keys: str) -> DataFrame:
    """``keys, positive, negative``: how many words of either class each key has; keys without any are left out."""
    return words.join(classes, "word").groupBy(*keys).agg(F.count_if(F.col("class_id") == POSITIVE).alias("positive"),
                                                          F.count_if(F.col("class_id") == NEGATIVE).alias("negative"))


def title_opinions(keyed: DataFrame, titles: DataFrame, classes: DataFrame) -> DataFrame:
    """``title, n_mentions, n_works, n_positive, n_negative, sentiment`` of every title that a line mentions.

    A mention is a place where all tokens of the title follow one another; places may
    overlap. Positive and negative tokens count if they stand in the same line outside the
    mention. Places are matched to titles by their first two tokens, then compared whole, and
    a place carries no more of its line than the longest title needs."""
    named = titles.select("title").distinct().select("title", tokens(F.col("title")).alias("phrase")).where(F.size("phrase") > 0)
    phrases = named.select("phrase").distinct()
    of_phrase = _class_counts(phrases.select("phrase", F.explode("phrase").alias("word")), classes, "phrase").withColumnsRenamed(
        {"positive": "own_positive", "negative": "own_negative"})
    anchored = phrases.join(of_phrase, "phrase", "left").withColumn("anchor", F.slice("phrase", 1, 2))
    longest = phrases.agg(F.coalesce(F.max(F.size("phrase")), F.lit(1))).first()[0]

    # Equal lines of a work share a digest; their words and mentions add up below.
    lines = keyed.select("file", F.sha2("text", 256).alias("line_id"), tokens(F.col("text")).alias("words"))
    of_line = _class_counts(lines.select("file", "line_id", F.explode("words").alias("word")), classes, "file", "line_id")
    windows = F.transform(F.sequence(F.lit(1), F.size("words")), lambda at: F.slice("words", at, longest))
    places = lines.where(F.size("words") > 0).select("file", "line_id", F.posexplode(windows).alias("at", "here"))
    starts = places.select("*", F.explode(F.array_distinct(F.array(F.slice("here", 1, 1), F.slice("here", 1, 2)))).alias("anchor"))
    mentions = (starts.join(anchored, "anchor").where(F.slice("here", 1, F.size("phrase")) == F.col("phrase"))
                .groupBy("phrase", "file", "line_id", "at")
                .agg(F.count("*").alias("times"), *[F.coalesce(F.first(c), F.lit(0)).alias(c) for c in ("own_positive", "own_negative")]))

    def outside(mood: str):
        return F.sum(F.coalesce(mood, F.lit(0)) - F.col("times") * F.col(f"own_{mood}")).alias(f"n_{mood}")

    by_work = mentions.join(of_line, ["file", "line_id"], "left").groupBy("phrase", "file").agg(
        F.sum("times").alias("n_mentions"), outside("positive"), outside("negative"))
    counted = by_work.groupBy("phrase").agg(F.sum("n_mentions").alias("n_mentions"), F.count("*").alias("n_works"),
                                            F.sum("n_positive").alias("n_positive"), F.sum("n_negative").alias("n_negative"))
    positive, negative = F.col("n_positive"), F.col("n_negative")
    return named.join(counted, "phrase").select("title", "n_mentions", "n_works", "n_positive", "n_negative",
                                                F.try_divide(positive - negative, positive + negative).cast("double").alias("sentiment"))
