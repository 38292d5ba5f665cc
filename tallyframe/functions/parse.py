"""Strict parsing of text fields into typed columns.

Every helper returns NULL for input it does not accept, so one malformed row
never fails a task and never changes the meaning of a well-formed one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
UNSIGNED_TEXT = r"^[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Four groups of one to three digits joined by dots, not touching a word
# character on either side; octets above 255 are accepted on purpose.
IPV4_PATTERN = r"(?<![A-Za-z0-9_])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?![A-Za-z0-9_])"


# The characters Java's \s matches: outer white space.
WHITESPACE = " \t\n\x0b\f\r"


def strip_chars(c: Column, leading: str, trailing: str) -> Column:
    """Remove any of ``leading`` from the start and any of ``trailing`` from the end."""
    return F.rtrim(F.ltrim(c, F.lit(leading)), F.lit(trailing))


def strict_int(c: Column, type_name: str = "int") -> Column:
    """An optionally signed decimal integer with no blanks, else NULL."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def strict_unsigned(c: Column, type_name: str = "bigint") -> Column:
    """Digits only, else NULL."""
    return F.when(c.rlike(UNSIGNED_TEXT), c.try_cast(type_name))


def strict_decimal(c: Column) -> Column:
    """A finite decimal number such as ``4``, ``4.0`` or ``-.5`` as a double."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def strict_date(c: Column) -> Column:
    """A valid calendar date written ``YYYY-MM-DD``, else NULL."""
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def utc_timestamp(digits: Column) -> Column:
    """A valid UTC time written ``yyyyMMddHHmmss``, whatever the session's time zone, else NULL."""
    return F.when(digits.rlike(r"^[0-9]{14}\z"), F.try_to_timestamp(F.concat(digits, F.lit("+0000")), F.lit("yyyyMMddHHmmssxx")))


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def first_ipv4(line: Column) -> Column:
    """The first IPv4-shaped substring of ``line``, or NULL."""
    return F.regexp_substr(line, F.lit(IPV4_PATTERN))


def space_field(line: Column, index: int) -> Column:
    """Field ``index`` (from 0) of ``line`` split on single spaces, or NULL.

    The split stops after the wanted field, so long trailing text is not cut up.
    """
    return F.get(F.split(line, " ", index + 2), index)


def base_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)
