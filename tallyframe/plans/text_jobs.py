"""Text jobs over ``corpus_lines`` (``works/NAME``, ``KEY<TAB>TEXT``) and the
word lists in ``lexicon_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import mentions, text
from ..operators.ratings import parse_titles
from ..operators.relational import top_n
from ..session import ensure_checkpoint_dir, fresh_path
from ..sources import sinks
from .common import table, write_key_value

POSITIVE_FILE = "positive-words.txt"
NEGATIVE_FILE = "negative-words.txt"
STOP_FILE = "stop-words.txt"
MODIFIER_FILE = "modifiers.txt"


def corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.keyed_lines(table(spark, base_dir, "corpus_lines"))


def lexicon_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    lex = table(spark, base_dir, "lexicon_lines")
    return text.word_classes(text.parse_lexicon(lex, POSITIVE_FILE), text.parse_lexicon(lex, NEGATIVE_FILE))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each lower-cased word across the corpus."""
    return text.word_count(corpus(spark, base_dir))


def top_words(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words, count descending then word."""
    return top_n(word_count(spark, base_dir), [F.col("n").desc(), F.col("word")], n)


def token_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token occurrence with its work, line key and 1-based position."""
    return text.token_table(corpus(spark, base_dir))


def avg_word_length_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean token length per case-sensitive first character, written as letter<TAB>average."""
    result = text.avg_word_length(corpus(spark, base_dir), case_sensitive=True)
    return write_key_value(spark, result, "avg_word_length", "letter", "avg_length", "double")


def avg_word_length_folded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean token length per first character, upper and lower case merged."""
    return text.avg_word_length(corpus(spark, base_dir), case_sensitive=False)


def sentiment_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts split into positive, negative and neutral outputs (folders
    class_id=0, 1 and 2 of ``word<TAB>n`` lines); returns them read back."""
    counts = text.sentiment_word_counts(corpus(spark, base_dir), lexicon_classes(spark, base_dir))
    path = fresh_path(spark, "sentiment_word_count")
    sinks.sink_by_class(counts, path, "class_id", F.concat_ws("\t", "word", F.col("n").cast("string")))
    back = spark.read.text(path)
    word = F.regexp_extract("value", r"^(.*)\t([^\t]*)$", 1)
    n = F.regexp_extract("value", r"^(.*)\t([^\t]*)$", 2).cast("bigint")
    return back.select(text.sentiment_name(F.col("class_id")).alias("sentiment"),
                       word.alias("word"), n.alias("n"))


def _classified_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.sentiment_word_counts(corpus(spark, base_dir), lexicon_classes(spark, base_dir))


def sentiment_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus sentiment from distinct positive and negative words."""
    return text.sentiment_score(_classified_counts(spark, base_dir))


def sentiment_score_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus sentiment from word occurrences."""
    return text.sentiment_score_weighted(_classified_counts(spark, base_dir))


def sentiment_by_work(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment of each work from the distinct lexicon words it contains."""
    return text.sentiment_by_work(corpus(spark, base_dir), lexicon_classes(spark, base_dir))


def sentiment_with_modifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-work score where the preceding modifier word scales each sentiment word."""
    lex = table(spark, base_dir, "lexicon_lines")
    return text.sentiment_with_modifiers(corpus(spark, base_dir), lexicon_classes(spark, base_dir),
                                         text.parse_modifiers(lex, MODIFIER_FILE))


def word_pair_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjacent word pairs per line, written as ``word1, word2<TAB>n``."""
    pairs = text.word_pair_counts(corpus(spark, base_dir))
    keyed = pairs.select(F.concat("word1", F.lit(", "), "word2").alias("pair"), "n")
    back = write_key_value(spark, keyed, "word_pair_count", "pair", "n", "bigint")
    return back.select(F.regexp_extract("pair", r"^(.*?), (.*)$", 1).alias("word1"),
                       F.regexp_extract("pair", r"^(.*?), (.*)$", 2).alias("word2"), "n")


def word_window_counts(spark: SparkSession, base_dir: str, distance: int = 3) -> DataFrame:
    """Ordered word pairs at most ``distance`` tokens apart within a line."""
    return text.word_window_counts(corpus(spark, base_dir), distance)


def inverted_index_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted ``work@key`` postings per word, written as ``word<TAB>postings``."""
    index = text.inverted_index(corpus(spark, base_dir))
    return write_key_value(spark, index, "inverted_index", "word", "postings", "string")


def inverted_index_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrence counts per word, work and line key."""
    return text.inverted_index_long(corpus(spark, base_dir))


def word_count_without_stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts without the stop list's words."""
    stop = text.parse_lexicon(table(spark, base_dir, "lexicon_lines"), STOP_FILE)
    return text.remove_stop_words(word_count(spark, base_dir), stop)


def next_word_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each word follows another, and how far above chance, to find phrases and suggest the next word."""
    ensure_checkpoint_dir(spark)
    pairs = text.word_pair_counts(corpus(spark, base_dir), keep_leading_empty=False)
    return text.next_words(pairs.checkpoint())


def work_keywords_job(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` words that best tell each work from the others."""
    return text.work_keywords(corpus(spark, base_dir), n)


def title_opinions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often works mention each catalog title, and whether the words around the mentions are positive or negative."""
    titles = parse_titles(table(spark, base_dir, "title_lines"))
    return mentions.title_opinions(corpus(spark, base_dir), titles, lexicon_classes(spark, base_dir))
