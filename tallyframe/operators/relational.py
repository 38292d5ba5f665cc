"""Generic operators: field-count filters, top-N, ordering and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_field_count(lines: DataFrame, line_col: str, sep: str, n: int,
                       out: str = "fields") -> DataFrame:
    """Split ``line_col`` on the literal ``sep`` and keep rows with exactly ``n`` fields."""
    pattern = "\\Q" + sep + "\\E"
    return (lines.withColumn(out, F.split(F.col(line_col), pattern))
                 .where(F.size(out) == n))


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``; planned as a distributed top-k
    (``TakeOrderedAndProject``), so only ``n`` rows per partition move."""
    if n <= 0:
        raise ValueError("n must be positive")
    return df.orderBy(*order).limit(n)


def top_n_collapsed(df: DataFrame, score: str, key: str, n: int) -> DataFrame:
    """Top ``n`` where equal scores collapse into one row holding the greatest key."""
    collapsed = df.groupBy(score).agg(F.max(key).alias(key))
    return top_n(collapsed, [F.col(score).desc(), F.col(key)], n).select(score, key)


def top_n_by(df: DataFrame, score: str, key: str, n: int, ties: str = "keep") -> DataFrame:
    """``score, key`` of the ``n`` highest scores, score descending then key.

    ``ties='keep'`` keeps every row (equal scores ordered by key);
    ``ties='collapse'`` keeps one row per score, the one with the greatest key."""
    if ties == "keep":
        return top_n(df, [F.col(score).desc(), F.col(key)], n).select(score, key)
    if ties == "collapse":
        return top_n_collapsed(df, score, key, n)
    raise ValueError("ties must be 'keep' or 'collapse'")


def sort_by_key(df: DataFrame, *keys: str, ascending: bool = True) -> DataFrame:
    """Total, range-partitioned order; strings compare bytewise."""
    return df.orderBy(*[F.col(k).asc() if ascending else F.col(k).desc() for k in keys])


def sample_exact(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, count)`` rows without replacement, each row equally likely.

    A row's key is a hash of the seed and its values, and the ``n`` smallest keys
    win: a distributed top-k that moves only ``n`` rows per partition. The same
    seed and rows give the same sample however the input is split.
    """
    key = "__sample_key"
    return (df.withColumn(key, F.xxhash64(F.lit(seed), *df.columns))
              .orderBy(F.col(key)).limit(n).drop(key))


def sample_fraction(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row with probability ``fraction``, decided by a hash of the seed and its values.

    The same seed and rows give the same sample however the input is split; equal
    rows are chosen or left together."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 11) * F.lit(2.0 ** -53)
    return df.where(draw < fraction)
