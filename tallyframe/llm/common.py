"""Small pieces the operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns an operator reads, as ``doc_id`` and ``text``; a null text counts as empty."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def type_of(df: DataFrame, column: str) -> str:
    """A column's type, as written in a schema string."""
    return df.schema[column].dataType.simpleString()


def fits_broadcast(rows: int, row_bytes: int, limit_bytes: int = 64 << 20) -> bool:
    """Whether a table of fixed-width rows is small enough to send to every executor."""
    return rows * row_bytes <= limit_bytes
