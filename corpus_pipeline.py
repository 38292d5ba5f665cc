"""From raw documents to packed training sequences.

Each stage reads what the one before kept, and its result is written to the shared
folder before the next begins, so a lost executor never costs more than one stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import decontamination, jobs, packing, personal_data, toxicity, weighted_minhash
from tallyframe.session import fresh_path


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones finds toxic."""
    model = toxicity.train(docs, jobs.read(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model, spark) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact or near copies; null and wordless texts all stay.

    Survivors are chosen on keys and ids; whole documents are moved once, to meet the survivors,
    where repeats of a surviving row also fall together."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    worded = F.coalesce(F.col("text").rlike(r"[\p{L}\p{N}]"), F.lit(False))
    keyed = docs.where(worded).select(weighted_minhash.text_key().alias("key"), doc_id.alias("id"), F.struct("*").alias("doc"))
    rows = keyed.select("key", "id", F.col("doc.doc_id").alias("doc_id"))
    alike = rows.join(weighted_minhash.near_duplicates(docs), "key", "left")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key", "id"))
    kept = alike.groupBy(F.coalesce("component", "key").alias("group")).agg(first.alias("first")).select("first.key", "first.id")
    once = keyed.join(kept, ["key", "id"], "left_semi").groupBy("key", "id").agg(F.first("doc").alias("doc"))
    return once.select("doc.*").unionByName(docs.where(~worded))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = docs.select(F.struct("*").alias("doc"), weighted_minhash.text_key().alias("key"))
    found = decontamination.find_contamination(keyed.select("key", "doc.text"), jobs.read(spark, sf_dir, "benchmark"), id_col="key")
    return keyed.join(found.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and correct the length to match."""
    masked = docs.withColumn("text", personal_data.masked(F.col("text")))
    return masked.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of token ids."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("reject toxic documents", reject_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mask personal data", mask_personal_data),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = jobs.read(spark, sf_dir, "documents")
    base = fresh_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{i}")
        docs = spark.read.parquet(f"{base}/{i}")
    return docs
