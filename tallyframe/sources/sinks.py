"""Text sinks: key/value part files, unquoted delimited lines, per-class folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Text values may hold any character but a line feed, carriage returns and other line breaks included.
KEY_VALUE = r"(?s)^(.*)\t([^\t]*)\z"


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def sink_key_value_text(df: DataFrame, path: str, key: str, value: str,
                        mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines; fails if ``path`` exists unless ``mode`` says otherwise."""
    df.select(F.concat_ws("\t", _text(F.col(key)), _text(F.col(value))).alias("value")) \
      .write.mode(mode).text(path)


def sink_delimited_text(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write every column joined by ``sep``, unquoted and without a header."""
    df.select(F.concat_ws(sep, *[_text(F.col(c)) for c in df.columns]).alias("value")) \
      .write.mode(mode).text(path)


def sink_lines(df: DataFrame, path: str, column: str, mode: str = "errorifexists") -> None:
    """Write one string column as text lines."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def sink_by_class(df: DataFrame, path: str, class_col: str, line: Column,
                  mode: str = "errorifexists") -> None:
    """One output folder per value of ``class_col``, holding the ``line`` text."""
    df.select(F.col(class_col), line.alias("value")).write.mode(mode) \
      .partitionBy(class_col).text(path)


def read_key_value_text(spark: SparkSession, path: str, key: str, value: str,
                        value_type: str = "string") -> DataFrame:
    """Read back ``key<TAB>value`` lines; the key may itself hold tabs."""
    lines = spark.read.option("lineSep", "\n").text(path)
    raw = F.regexp_extract("value", KEY_VALUE, 2)
    typed = raw if value_type == "string" else F.when(raw != "", raw.try_cast(value_type))
    return lines.select(F.regexp_extract("value", KEY_VALUE, 1).alias(key), typed.alias(value))


def sink_cluster_results(report: DataFrame, path: str, combined: bool = True,
                         mode: str = "errorifexists") -> None:
    """Cluster report as CSV, one folder per measure and k.

    ``combined`` keeps centroid and point rows together; otherwise they go to
    ``centroids/`` and ``points/`` beside each other."""
    if combined:
        report.write.mode(mode).partitionBy("measure", "k").option("header", "true").csv(path)
        return
    for kind, folder in (("centroid", "centroids"), ("map", "points")):
        (report.where(F.col("kind") == kind).drop("kind").write.mode(mode)
               .partitionBy("measure", "k").option("header", "true").csv(f"{path}/{folder}"))
