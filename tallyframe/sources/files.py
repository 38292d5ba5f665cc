"""Scans of raw files.

Each reader returns a DataFrame of raw lines or records; parsing lives in the
operators, so the same parsing also runs on tables that already hold lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.parse import base_name
from ..functions.text import line_key, line_text


def read_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """A Parquet table stored as ``{base_dir}/{name}.parquet``, read with ``schema`` when given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``(file, line)`` per line of the files under ``path``."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def scan_keyed_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file, line_key, line)``: each line split at its first tab, file base name attached."""
    lines = spark.read.text(path)
    return lines.select(
        base_name(F.col("_metadata.file_path")).alias("file"),
        line_key(F.col("value")).alias("line_key"),
        line_text(F.col("value")).alias("line"),
    )


def scan_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row ``(file, content)`` per file."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("content"))


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file, line_no, line)`` with ``line_no`` counted from 1 within each file.

    Each file is read whole, so this suits layouts of many modest files (one
    block of records per file); a trailing newline does not add a line."""
    whole = scan_whole_files(spark, path)
    content = F.regexp_replace(F.col("content"), r"\r?\n\z", "")
    return whole.select("file", F.posexplode(F.split(content, r"\r?\n")).alias("pos", "line")) \
                .select("file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def scan_xml_records(spark: SparkSession, path: str, row_tag: str, schema: StructType | str) -> DataFrame:
    """One row per ``row_tag`` element at any depth of the XML files under ``path``."""
    return (spark.read.schema(schema)
            .option("rowTag", row_tag)
            .option("ignoreSurroundingSpaces", "false")
            .xml(path))


def scan_typed_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Unquoted tab-separated files under a glob, typed by ``schema``; bad fields become NULL."""
    return (spark.read.schema(schema)
            .option("sep", "\t").option("quote", "").option("mode", "PERMISSIVE")
            .csv(path))
