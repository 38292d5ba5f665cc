"""Text statistics over keyed lines: tokens, counts, sentiment, pairs and indexes.

Keyed lines are ``(file, line_key, text)``: a work's lines split at their first
tab. Every count aggregates partially before its shuffle, so a word that makes
up a large share of the corpus is combined map-side and never piles up rows in
one task. Lexicons are small side tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import base_name, strict_decimal
from ..functions.text import line_key, line_text, pair_pieces, shifted_pairs, tokens, window_pairs, with_previous

POSITIVE, NEGATIVE, NEUTRAL = 0, 1, 2


def keyed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(file, line)`` rows to ``(file, line_key, text)``."""
    line = F.col(line_col)
    return lines.select("file", line_key(line).alias("line_key"), line_text(line).alias("text"))


def token_table(keyed: DataFrame, lowercase: bool = True) -> DataFrame:
    """One row per token occurrence: ``file, line_key, pos`` (from 1), ``word``."""
    return (keyed.select("file", "line_key", F.posexplode(tokens(F.col("text"), lowercase)))
                 .select("file", "line_key", (F.col("pos") + 1).cast("int").alias("pos"),
                         F.col("col").alias("word")))


def _words(keyed: DataFrame, lowercase: bool = True) -> DataFrame:
    return keyed.select(F.explode(tokens(F.col("text"), lowercase)).alias("word"))


def word_count(keyed: DataFrame) -> DataFrame:
    """``word, n``: occurrences of each lower-cased token."""
    return _words(keyed).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def avg_word_length(keyed: DataFrame, case_sensitive: bool = True) -> DataFrame:
    """``letter, avg_length``: mean token length per first character."""
    first = F.substring("word", 1, 1)
    letter = first if case_sensitive else F.lower(first)
    return (_words(keyed, lowercase=False)
            .groupBy(letter.alias("letter"))
            .agg(F.avg(F.length("word")).cast("double").alias("avg_length")))


def parse_lexicon(lexicon_lines: DataFrame, file_name: str) -> DataFrame:
    """Distinct entries of one word list, skipping ``;`` note lines; entries are kept as written."""
    return (lexicon_lines.where((base_name(F.col("file")) == file_name)
                                & ~F.col("line").startswith(";"))
                         .select(F.col("line").alias("word")).distinct())


def parse_modifiers(lexicon_lines: DataFrame, file_name: str = "modifiers.txt") -> DataFrame:
    """``word, weight`` from ``word<TAB>weight`` lines with a finite decimal weight; a repeated
    word keeps its greatest, so the order of the lines does not matter."""
    fields = F.split("line", "\t", 2)
    rows = (lexicon_lines.where((base_name(F.col("file")) == file_name) & ~F.col("line").startswith(";"))
                         .select(F.get(fields, 0).alias("word"), strict_decimal(F.get(fields, 1)).alias("weight"))
                         .where(F.col("weight").isNotNull()))
    return rows.groupBy("word").agg(F.max("weight").alias("weight"))


def word_classes(positive: DataFrame, negative: DataFrame) -> DataFrame:
    """``word, class_id``: 0 positive, 1 negative; a word on both lists is positive."""
    both = (positive.select("word", F.lit(POSITIVE).alias("class_id"))
            .unionByName(negative.select("word", F.lit(NEGATIVE).alias("class_id"))))
    return both.groupBy("word").agg(F.min("class_id").alias("class_id"))


def sentiment_name(class_id: Column) -> Column:
    return (F.when(class_id == POSITIVE, "positive")
             .when(class_id == NEGATIVE, "negative").otherwise("neutral"))


def classify_words(words: DataFrame, classes: DataFrame) -> DataFrame:
    """Adds ``class_id`` (2 when on neither list) and ``sentiment`` to a table with ``word``."""
    joined = words.join(classes, "word", "left")
    class_id = F.coalesce(F.col("class_id"), F.lit(NEUTRAL))
    return (joined.withColumn("class_id", class_id.cast("int"))
                  .withColumn("sentiment", sentiment_name(F.col("class_id"))))


def sentiment_word_counts(keyed: DataFrame, classes: DataFrame) -> DataFrame:
    """``sentiment, word, n, class_id``: word counts, then the lexicon join on the
    aggregated (much smaller) table."""
    return classify_words(word_count(keyed), classes).select("sentiment", "word", "n", "class_id")


def _scores(df: DataFrame) -> DataFrame:
    p, n = F.col("n_positive"), F.col("n_negative")
    return df.select(
        "*",
        F.try_divide((p - n).cast("double"), (p + n).cast("double")).alias("sentiment"),
        F.try_divide(p.cast("double"), (p + n).cast("double")).alias("positivity"),
    )


def sentiment_score(counts: DataFrame) -> DataFrame:
    """Distinct positive, negative and neutral words, with sentiment and positivity."""
    agg = counts.agg(
        F.count_if(F.col("class_id") == POSITIVE).alias("n_positive"),
        F.count_if(F.col("class_id") == NEGATIVE).alias("n_negative"),
        F.count_if(F.col("class_id") == NEUTRAL).alias("n_neutral"),
    )
    return _scores(agg)


def sentiment_score_weighted(counts: DataFrame) -> DataFrame:
    """As ``sentiment_score`` but counting occurrences instead of distinct words."""
    def total(c: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("class_id") == c, F.col("n"))), F.lit(0)).cast("bigint")
    agg = counts.agg(total(POSITIVE).alias("n_positive"), total(NEGATIVE).alias("n_negative"),
                     total(NEUTRAL).alias("n_neutral"))
    return _scores(agg)


def sentiment_by_work(keyed: DataFrame, classes: DataFrame) -> DataFrame:
    """Per file: distinct words of each class, sentiment and positivity; files
    without tokens get zero counts."""
    per_file_words = (keyed.select("file", F.explode(tokens(F.col("text"))).alias("word"))
                           .distinct())
    classified = classify_words(per_file_words, classes)
    per_file = classified.groupBy("file").agg(
        F.count_if(F.col("class_id") == POSITIVE).alias("n_positive"),
        F.count_if(F.col("class_id") == NEGATIVE).alias("n_negative"),
        F.count_if(F.col("class_id") == NEUTRAL).alias("n_neutral"),
    )
    files = keyed.select("file").distinct()
    every = files.join(per_file, "file", "left").select(
        "file", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                  for c in ("n_positive", "n_negative", "n_neutral")])
    return _scores(every)


def sentiment_with_modifiers(keyed: DataFrame, classes: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Per file: sum of +1 per positive and -1 per negative token, each multiplied
    by the weight of the token just before it in the line when that token is a
    modifier. Files without sentiment tokens score 0.0."""
    toks = keyed.select("file", tokens(F.col("text")).alias("toks"))
    occurrences = toks.select("file", F.explode(with_previous(F.col("toks"))).alias("o")) \
                      .select("file", F.col("o.word").alias("word"), F.col("o.prev").alias("prev"))
    polar = classes.where(F.col("class_id").isin(POSITIVE, NEGATIVE))
    weights = modifiers.withColumnRenamed("word", "prev")
    scored = (occurrences.join(polar, "word", "inner")
                         .join(weights, "prev", "left")
                         .select("file", (F.when(F.col("class_id") == POSITIVE, 1.0).otherwise(-1.0)
                                          * F.coalesce(F.col("weight"), F.lit(1.0))).alias("s")))
    per_file = scored.groupBy("file").agg(F.sum("s").alias("score"))
    files = keyed.select("file").distinct()
    return files.join(per_file, "file", "left").select(
        "file", F.coalesce(F.col("score"), F.lit(0.0)).cast("double").alias("score"))


def word_pair_counts(keyed: DataFrame, keep_leading_empty: bool = True) -> DataFrame:
    """``word1, word2, n``: ordered adjacent pieces within a line.

    A text that begins with a separator begins with an empty piece, which pairs with
    the first word; ``keep_leading_empty=False`` counts pairs of words only."""
    pieces = pair_pieces(F.col("text")) if keep_leading_empty else tokens(F.col("text"))
    pairs = keyed.select(pieces.alias("pieces")).select(F.explode(shifted_pairs(F.col("pieces"), 1)).alias("p"))
    return pairs.groupBy(F.col("p.word1").alias("word1"), F.col("p.word2").alias("word2")) \
                .agg(F.count(F.lit(1)).alias("n"))


def next_words(pairs: DataFrame) -> DataFrame:
    """``word1, word2, n, probability, lift`` of counted word pairs.

    ``probability`` is the share of ``word2`` among the words that follow ``word1``; ``lift``
    says how many times above the share of ``word2`` among all following words that is.
    The totals of either word are small sums over the counted pairs, not over the text."""
    first = pairs.groupBy("word1").agg(F.sum("n").alias("n1"))
    second = pairs.groupBy("word2").agg(F.sum("n").alias("n2"))
    total = pairs.agg(F.sum("n")).scalar()
    known = pairs.join(first, "word1").join(second, "word2")
    probability = F.col("n") / F.col("n1")
    return known.select("word1", "word2", "n", probability.alias("probability"),
                        (probability / (F.col("n2") / total)).alias("lift"))


def work_keywords(keyed: DataFrame, n: int = 10) -> DataFrame:
    """``file, rank, word, n, weight``: the words that tell each work from the others.

    A word weighs its occurrences in the work times the logarithm of works per work that
    holds it, rounded to six decimals; equal weights rank bytewise. The ranking keeps ``n``
    rows per work and partition before its shuffle."""
    if n < 1:
        raise ValueError("n must be at least 1")
    counts = (keyed.select("file", F.explode(tokens(F.col("text"))).alias("word"))
                   .groupBy("file", "word").agg(F.count(F.lit(1)).alias("n")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    works = counts.agg(F.count_distinct("file")).scalar()
    weight = F.round(F.col("n") * F.log(works / F.col("holding")), 6)
    weighed = counts.join(spread, "word").select("file", "word", "n", weight.alias("weight"))
    best = Window.partitionBy("file").orderBy(F.col("weight").desc(), "word")
    return (weighed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
                   .select("file", F.col("rank").cast("int").alias("rank"), "word", "n", "weight"))


def word_window_counts(keyed: DataFrame, distance: int = 3) -> DataFrame:
    """``word1, word2, n``: ordered token pairs at most ``distance`` positions apart in a line."""
    if distance < 1:
        raise ValueError("distance must be at least 1")
    toks = keyed.select(tokens(F.col("text")).alias("toks"))
    pairs = toks.select(F.explode(window_pairs(F.col("toks"), distance)).alias("p"))
    return pairs.groupBy(F.col("p.word1").alias("word1"), F.col("p.word2").alias("word2")) \
                .agg(F.count(F.lit(1)).alias("n"))


def inverted_index_long(keyed: DataFrame) -> DataFrame:
    """``word, file, line_key, n``: occurrences per word and line, file as base name.

    This form stays one small row per line even for the commonest words."""
    occ = keyed.select(base_name(F.col("file")).alias("file"), "line_key",
                       F.explode(tokens(F.col("text"))).alias("word"))
    return occ.groupBy("word", "file", "line_key").agg(F.count(F.lit(1)).alias("n"))


def inverted_index(keyed: DataFrame, prefix_len: int = 3) -> DataFrame:
    """``word, postings``: every ``file@line_key`` occurrence, sorted bytewise, comma-joined.

    Built from the long form, so repeated occurrences are combined before any
    per-word shuffle. A common word's postings are sorted in pieces, one per
    posting prefix of ``prefix_len`` characters (prefix order agrees with
    bytewise order), and the sorted pieces are then joined in prefix order; the
    final row per word still holds all of that word's postings."""
    long = inverted_index_long(keyed).withColumn("posting", F.concat_ws("@", "file", "line_key"))
    expanded = F.array_repeat(F.col("posting"), F.col("n").cast("int"))
    pieces = (long.groupBy("word", F.substring("posting", 1, prefix_len).alias("prefix"))
                  .agg(F.array_join(F.sort_array(F.flatten(F.collect_list(expanded))), ",").alias("piece")))
    ordered = F.sort_array(F.collect_list(F.struct("prefix", "piece")))
    return pieces.groupBy("word").agg(F.array_join(F.transform(ordered, lambda x: x["piece"]), ",")
                                      .alias("postings"))


def remove_stop_words(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Rows whose ``word`` is not on the stop list."""
    return counts.join(stop_words.select("word"), "word", "left_anti")
