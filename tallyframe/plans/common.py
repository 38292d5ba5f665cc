"""Shared steps of the jobs: table access and write-then-read-back outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_path
from ..sources import sinks
from ..sources.files import read_table


# Declared schemas of the raw tables: every job reads them explicitly, so no
# schema is inferred from file footers and a drifting file fails fast.
LINES = "file string, line string"
NUMBERED_LINES = "file string, line_no bigint, line string"
RAW_SCHEMAS = {
    "weblog_lines": LINES, "ad_lines": LINES, "title_lines": LINES, "rating_lines": LINES,
    "link_lines": LINES, "device_lines": LINES, "hail_lines": LINES, "corpus_lines": LINES,
    "lexicon_lines": LINES, "rating_blocks": NUMBERED_LINES, "probe_lines": NUMBERED_LINES,
    "activation_xml": "file string, content string",
}


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name, RAW_SCHEMAS.get(name))


def write_key_value(spark: SparkSession, df: DataFrame, job: str, key: str, value: str,
                    value_type: str, path: str | None = None) -> DataFrame:
    """Write ``key<TAB>value`` text and return it read back with types."""
    path = path or fresh_path(spark, job)
    sinks.sink_key_value_text(df, path, key, value)
    return sinks.read_key_value_text(spark, path, key, value, value_type)


def written_rows(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """The rows of ``df`` written to a fresh table and read from there, so that several outputs share one computation."""
    path = fresh_path(spark, f"{job}_rows")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_lines(spark: SparkSession, df: DataFrame, job: str, column: str) -> DataFrame:
    """Write one string column as text lines and return the rows themselves.

    Values may hold line breaks (XML text keeps its white space), which a text
    file cannot round-trip, so the result is the rows, not the file re-split."""
    rows = written_rows(spark, df.select(column), job)
    sinks.sink_lines(rows, fresh_path(spark, job), column)
    return rows
