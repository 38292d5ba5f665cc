"""Tokenising expressions shared by the text jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of ASCII letters, digits and underscore; every other
# character, including letters outside ASCII, separates tokens.
TOKEN_PATTERN = "[A-Za-z0-9_]+"
NON_TOKEN_PATTERN = "[^A-Za-z0-9_]+"


def line_key(line: Column) -> Column:
    """Text before the first tab; the whole line when there is no tab."""
    return F.get(F.split(line, "\t", 2), 0)


def line_text(line: Column) -> Column:
    """Text after the first tab; empty when there is no tab."""
    return F.coalesce(F.get(F.split(line, "\t", 2), 1), F.lit(""))


def tokens(text: Column, lowercase: bool = True) -> Column:
    """Array of the tokens of ``text``, lower-cased after splitting by default."""
    raw = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    return F.transform(raw, F.lower) if lowercase else raw


def pair_pieces(text: Column) -> Column:
    """Pieces for adjacent-pair counting.

    Trailing separators are removed, then the text is split at every run of
    separators and the pieces are lower-cased. A leading separator yields a
    leading empty piece, which is kept.
    """
    stripped = F.regexp_replace(text, NON_TOKEN_PATTERN + "$", "")
    return F.transform(F.split(stripped, NON_TOKEN_PATTERN), F.lower)


def shifted_pairs(arr: Column, distance: int = 1) -> Column:
    """Array of ``struct(word1, word2)`` for elements exactly ``distance`` apart.

    Two slices of the same array zipped together: linear in the array length."""
    n = F.greatest(F.size(arr) - distance, F.lit(0))
    zipped = F.arrays_zip(F.slice(arr, 1, n).alias("word1"), F.slice(arr, distance + 1, n).alias("word2"))
    return zipped


def window_pairs(arr: Column, distance: int) -> Column:
    """Array of ``struct(word1, word2)`` for elements at most ``distance`` apart."""
    return F.concat(*[shifted_pairs(arr, d) for d in range(1, distance + 1)])


def with_previous(arr: Column) -> Column:
    """Array of ``struct(word, prev)``: each element with the one before it (NULL first)."""
    prev = F.concat(F.array(F.lit(None).cast("string")),
                    F.slice(arr, 1, F.greatest(F.size(arr) - 1, F.lit(0))))
    return F.arrays_zip(arr.alias("word"), prev.alias("prev"))
