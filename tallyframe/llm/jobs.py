"""Jobs that apply the operators to whole tables.

Each takes the session and the folder that holds the tables as ``<name>.parquet``.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import fresh_path

from . import (decontamination, fill_in_middle, importance, language_crf, language_model, lattice_neighbours, packing, personal_data, sharding,
               token_counts, token_files, toxicity, weighted_minhash)

TOKEN_LIMIT = 1024
SHARDS = 40


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    counts = token_counts.count_tokens(read(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and list where each document's ids lie."""
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(read(spark, base_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    ids = token_files.document_ids(token_files.read_token_files(spark, path))
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found inside documents, with their similarity and place."""
    return decontamination.find_contamination(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = personal_data.find_personal_data(read(spark, base_dir, "documents"))
    base = personal_data.KINDS[:4]

    def is_kind(*kinds: str):
        return lambda span: span["kind"].isin(*kinds)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(F.size(F.filter("spans", is_kind(kind))).cast("bigint").alias(f"n_{kind}")
                    for kind in base),
        F.sha2(listed(F.filter("spans", is_kind(*base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents dealt to 40 shards by their key, and where a 41st shard would take them."""
    placed = sharding.shard_documents(read(spark, base_dir, "documents"), SHARDS)
    text = F.coalesce(F.col("text"), F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, one of which is kept."""
    return weighted_minhash.duplicate_groups(read(spark, base_dir, "documents"))


def _remainder() -> Column:
    """A document's remainder modulo 5, which fixes the held-out rows; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labelled documents that are not held out."""
    docs = read(spark, base_dir, "documents")
    model = toxicity.train(docs.where(_remainder() != 0), read(spark, base_dir, "labels"))
    scored = docs.select("doc_id", (_remainder() == 0).alias("held_out"),
                         toxicity.toxicity(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log probability under a model of the documents that are not held out."""
    scored = language_model.score_texts(read(spark, base_dir, "documents"), _remainder() != 1)
    return scored.withColumn("held_out", _remainder() == 1)


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates of the same label, and its group."""
    return lattice_neighbours.near_vectors(read(spark, base_dir, "embeddings"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of up to 4096 tokens, related ones together."""
    pieces = packing.pack_documents(read(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, learnt from the documents that are not held out."""
    docs = read(spark, base_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    found = language_crf.identify_languages(docs, language_crf.train(docs.where(~held_out).select("text", "lang")))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def fill_in_middle_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document rearranged for filling in the middle, and of the text restored from that."""
    made = fill_in_middle.fill_in_middle(read(spark, base_dir, "documents"))
    back = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(back, 256).alias("restored_sha256"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn in favour of those that resemble the benchmark, with all weights."""
    drawn = importance.importance_sample(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
