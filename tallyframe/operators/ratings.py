"""Ratings: parsing flat and block-layout files, title lookup and totals.

Sums run per item first, where map-side partial aggregation collapses a hot
item into one row per partition, and only then join the title catalog.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import WHITESPACE, strict_date, strict_decimal, strict_int, strict_unsigned, strip_chars


class Parsed(NamedTuple):
    """Rows that parsed, and the input rows that did not, with a reason."""

    valid: DataFrame
    rejected: DataFrame


# Why a line gives no row. Blank lines and lines with another number of fields
# are misshaped; the other reasons mean a value that cannot be read.
FIELD_COUNT, BAD_FIELD, NO_HEADER = "field count", "unparsable field", "before any header"
HEADER = "header"


def _valid_rows(checked: DataFrame, on_error: str) -> DataFrame:
    """The accepted lines; with ``on_error='fail'`` an unreadable line ends the job with an error that shows it."""
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    accepted = F.col("reason").isNull()
    if on_error == "fail":
        shown = F.concat(F.lit("unreadable line ("), F.col("reason"), F.lit("): "), F.col("line"))
        accepted = F.when(F.col("reason").isin(BAD_FIELD, NO_HEADER), F.raise_error(shown).cast("boolean")).otherwise(accepted)
    return checked.where(accepted)


def _is_blank(line: Column) -> Column:
    return strip_chars(line, WHITESPACE, WHITESPACE) == ""


def check_flat_ratings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with ``item_id, user_id, rating`` and the ``reason`` it gives no row, null when it is valid."""
    cleaned = strip_chars(F.col(line_col), WHITESPACE, WHITESPACE + ",")
    fields = F.col("__f")
    split = lines.select("*", F.split(cleaned, ",").alias("__f"))
    typed = split.select(*lines.columns, (F.size(fields) == 3).alias("__three"),
                         strict_int(F.get(fields, 0), "bigint").alias("item_id"),
                         strict_int(F.get(fields, 1), "bigint").alias("user_id"),
                         strict_decimal(F.get(fields, 2)).try_cast("int").alias("rating"))
    reason = (F.when(~F.coalesce("__three", F.lit(False)), FIELD_COUNT)
               .when(F.col("item_id").isNull() | F.col("user_id").isNull() | F.col("rating").isNull(), BAD_FIELD))
    return typed.withColumn("reason", reason).drop("__three")


def parse_flat_ratings(lines: DataFrame, line_col: str = "line", on_error: str = "drop") -> Parsed:
    """``item,user,rating`` lines to ``item_id, user_id, rating``.

    Outer white space and trailing commas are removed; exactly three fields
    must remain; the rating is a finite decimal truncated toward zero. Other lines
    are dropped; ``on_error='fail'`` makes an unreadable value an error instead."""
    checked = check_flat_ratings(lines, line_col)
    rejected = checked.where(F.col("reason").isNotNull()).select(*lines.columns, "reason")
    named = checked if line_col == "line" else checked.withColumnRenamed(line_col, "line")
    return Parsed(_valid_rows(named, on_error).select("item_id", "user_id", "rating"), rejected)


def check_titles(lines: DataFrame, line_col: str = "line", allow_commas: bool = False) -> DataFrame:
    """Every catalog line with ``item_id, year, title`` and the ``reason`` it gives no row, null when it is valid."""
    cleaned = strip_chars(F.col(line_col), WHITESPACE, WHITESPACE)
    fields = F.col("__f")
    typed = (lines.select(*lines.columns, F.split(cleaned, ",", 3 if allow_commas else -1).alias("__f"))
                  .select(*lines.columns, F.size(fields).alias("__n"),
                          strict_int(F.get(fields, 0), "bigint").alias("item_id"),
                          strict_int(F.get(fields, 1), "int").alias("year"),
                          F.get(fields, 2).alias("title")))
    reason = (F.when(F.coalesce("__n", F.lit(0)) != 3, FIELD_COUNT)
               .when(F.col("item_id").isNull(), BAD_FIELD))
    return typed.withColumn("reason", reason).drop("__n")


def parse_titles(lines: DataFrame, line_col: str = "line", allow_commas: bool = False,
                 on_error: str = "drop") -> DataFrame:
    """``item,year,title`` lines to one row ``item_id, year, title`` per item id.

    By default titles holding a comma split into more than three fields and
    are dropped; ``allow_commas`` keeps everything after the second comma as
    the title. An id on several lines keeps the greatest title, then the
    greatest year. ``on_error='fail'`` makes an unreadable item id an error."""
    checked = check_titles(lines, line_col, allow_commas)
    named = checked if line_col == "line" else checked.withColumnRenamed(line_col, "line")
    rows = _valid_rows(named, on_error)
    best = rows.groupBy("item_id").agg(F.max(F.struct("title", "year")).alias("best"))
    return best.select("item_id", F.col("best.year").alias("year"), F.col("best.title").alias("title"))


def lookup_titles(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Ratings with their ``title``; ratings whose item has no title are dropped
    (``unmatched_items`` reports them)."""
    catalog = titles.select("item_id", "title")
    return ratings.join(catalog, "item_id", "inner")


def item_sums(ratings: DataFrame) -> DataFrame:
    """``item_id, total, n_lines``: 64-bit rating sum and line count per item.

    One row per item, so both the per-title totals and the unmatched report can
    be built from it without reading the ratings again."""
    return ratings.groupBy("item_id").agg(F.sum(F.col("rating").cast("bigint")).alias("total"),
                                          F.count(F.lit(1)).alias("n_lines"))


def totals_from_items(per_item: DataFrame, titles: DataFrame) -> DataFrame:
    """``title, total`` from per-item sums; ids sharing a title merge."""
    catalog = titles.select("item_id", "title")
    return (per_item.join(catalog, "item_id", "inner")
                    .groupBy("title").agg(F.sum("total").alias("total")))


def unmatched_from_items(per_item: DataFrame, titles: DataFrame) -> DataFrame:
    """``item_id, n_lines`` of the items that have no title."""
    catalog = titles.select("item_id")
    return per_item.join(catalog, "item_id", "left_anti").select("item_id", "n_lines")


def rating_totals(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """``title, total``: 64-bit sum of ratings per title; ids sharing a title merge."""
    return totals_from_items(item_sums(ratings).drop("n_lines"), titles)


def unmatched_items(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """``item_id, n_lines``: rating lines whose item has no title."""
    return unmatched_from_items(item_sums(ratings).drop("total"), titles)


def _header_item(line_col: str = "line") -> Column:
    return strict_unsigned(F.regexp_extract(F.col(line_col), r"^\s*([0-9]+):\s*$", 1), "bigint")


#: Lines of one file that one task follows in order.
STRETCH_LINES = 1 << 20


def _with_block_item(blocks: DataFrame, stretch_lines: int = STRETCH_LINES) -> DataFrame:
    """Adds ``header`` (the item a header line sets) and ``item_id`` (the item in force).

    Lines are followed in ``line_no`` order within each file. A longer file is cut into stretches
    of ``stretch_lines`` lines that are followed side by side; a stretch begins with the last item
    of those before it, which takes one small row per stretch to find."""
    rows = blocks.withColumn("header", _header_item())
    above = Window.partitionBy("file").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if (blocks.agg(F.max("line_no")).first()[0] or 0) < stretch_lines:
        return rows.withColumn("item_id", F.last("header", ignorenulls=True).over(above))
    rows = rows.withColumn("__stretch", F.floor(F.col("line_no") / stretch_lines))
    last = F.max(F.when(F.col("header").isNotNull(), F.struct("line_no", "header")))["header"]
    before = Window.partitionBy("file").orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    begins = (rows.groupBy("file", "__stretch").agg(last.alias("__last"))
                  .select("file", "__stretch", F.last("__last", ignorenulls=True).over(before).alias("__begin")))
    within = Window.partitionBy("file", "__stretch").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    item = F.coalesce(F.last("header", ignorenulls=True).over(within), "__begin")
    return rows.join(begins, ["file", "__stretch"]).withColumn("item_id", item).drop("__stretch", "__begin")


def check_rating_blocks(blocks: DataFrame) -> DataFrame:
    """Every line with ``item_id, user_id, rating, rated_on`` and the ``reason`` it gives no row:
    null when it is a valid record, ``header`` when it sets the item."""
    fields = F.split(F.col("line"), ",")
    rating = strict_unsigned(F.get(fields, 1), "int")
    typed = _with_block_item(blocks).select(
        "file", "line_no", "line", "header", "item_id",
        strict_int(F.get(fields, 0), "bigint").alias("user_id"),
        F.when(rating.between(1, 5), rating).alias("rating"),
        strict_date(F.get(fields, 2)).alias("rated_on"))
    unread = F.col("user_id").isNull() | F.col("rating").isNull() | F.col("rated_on").isNull()
    reason = (F.when(F.col("header").isNotNull(), HEADER)
               .when(F.coalesce(F.size(fields), F.lit(0)) != 3, FIELD_COUNT)
               .when(F.col("item_id").isNull(), NO_HEADER)
               .when(unread, BAD_FIELD))
    return typed.withColumn("reason", reason).drop("header")


def parse_rating_blocks(blocks: DataFrame, on_error: str = "drop") -> Parsed:
    """Training files in block layout to ``item_id, user_id, rating, rated_on``.

    An ``ITEM:`` header sets the item for the lines below it in the same file.
    A record is ``user,rating,YYYY-MM-DD`` with a rating from 1 to 5. Rejected
    rows keep ``file, line_no, line`` and a reason; ``on_error='fail'`` makes an
    unreadable record an error."""
    checked = check_rating_blocks(blocks)
    valid = _valid_rows(checked, on_error).select("item_id", "user_id", "rating", "rated_on")
    rejected = checked.where(F.col("reason") != HEADER).select("file", "line_no", "line", "reason")
    return Parsed(valid, rejected)


def check_probe_targets(probe_lines: DataFrame) -> DataFrame:
    """Every line with ``kind, item_id, user_id, rated_on`` and the ``reason`` it gives no row,
    as ``check_rating_blocks`` does. Files under neither folder hold nothing readable."""
    rows = _with_block_item(probe_lines)
    kind = (F.when(F.col("file").rlike(r"(^|/)probe/"), "probe")
             .when(F.col("file").rlike(r"(^|/)qualifying/"), "qualifying"))
    fields = F.split(F.col("line"), ",")
    typed = rows.select("file", "line_no", "line", "header", kind.alias("kind"), "item_id",
                        strict_int(F.get(fields, 0), "bigint").alias("user_id"),
                        F.when(kind == "qualifying", strict_date(F.get(fields, 1))).alias("rated_on"))
    wanted = F.when(F.col("kind") == "qualifying", 2).otherwise(1)
    unread = F.col("kind").isNull() | F.col("user_id").isNull() | ((F.col("kind") == "qualifying") & F.col("rated_on").isNull())
    reason = (F.when(F.col("header").isNotNull(), HEADER)
               .when(F.coalesce(_is_blank(F.col("line")), F.lit(True)) | (F.size(fields) != wanted), FIELD_COUNT)
               .when(F.col("item_id").isNull(), NO_HEADER)
               .when(unread, BAD_FIELD))
    return typed.withColumn("reason", reason).drop("header")


def parse_probe_targets(probe_lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Probe and qualifying files in block layout to ``kind, item_id, user_id, rated_on``.

    ``kind`` is ``probe`` for files under ``probe/`` and ``qualifying`` for
    files under ``qualifying/``. ``file`` and ``line_no`` are kept for ordering.
    ``on_error='fail'`` makes an unreadable target an error."""
    return _valid_rows(check_probe_targets(probe_lines), on_error).select(
        "file", "line_no", "kind", "item_id", "user_id", "rated_on")


def load_audit(checked: dict[str, DataFrame]) -> DataFrame:
    """``source, file, reason, line, n``: the lines of several checked tables by outcome.

    Accepted lines and headers are only counted; every other line is kept as written, with how
    often it occurs. Counts combine before the shuffle, so a file costs little more than its rejects."""
    tables = [rows.select(F.lit(source).alias("source"), "file", "reason",
                          F.when(F.col("reason") != HEADER, F.col("line")).alias("line"))
              for source, rows in checked.items()]
    every = functools.reduce(DataFrame.unionByName, tables)
    return every.groupBy("source", "file", "reason", "line").agg(F.count(F.lit(1)).alias("n"))


def audit_counts(audit: DataFrame) -> DataFrame:
    """Per source and file: all lines, headers, accepted, misshaped and unreadable ones."""
    def lines_of(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")
    reason = F.col("reason")
    return audit.groupBy("source", "file").agg(
        F.sum("n").alias("n_lines"), lines_of(reason == HEADER).alias("n_headers"),
        lines_of(reason.isNull()).alias("n_accepted"), lines_of(reason == FIELD_COUNT).alias("n_misshaped"),
        lines_of(reason.isin(BAD_FIELD, NO_HEADER)).alias("n_unreadable"))


def probe_pairs_missing(targets: DataFrame, training: DataFrame) -> DataFrame:
    """``item_id, user_id, n_probe``: probe pairs with no training record."""
    probe = (targets.where(F.col("kind") == "probe")
                    .groupBy("item_id", "user_id").agg(F.count(F.lit(1)).alias("n_probe")))
    trained = training.select("item_id", "user_id").distinct()
    return probe.join(trained, ["item_id", "user_id"], "left_anti")


def totals_by_year(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """``year, n_titles, total``: rating totals per release year of the catalog
    (NULL year for titles without one); sums run per item before the lookup."""
    per_item = ratings.groupBy("item_id").agg(F.sum(F.col("rating").cast("bigint")).alias("total"))
    catalog = titles.select("item_id", "year", "title")
    return (per_item.join(catalog, "item_id", "inner")
                    .groupBy("year").agg(F.count_distinct("title").alias("n_titles"),
                                         F.sum("total").alias("total")))


def monthly_chart(ratings: DataFrame, titles: DataFrame, n: int = 10) -> DataFrame:
    """``month, place, title, n_ratings, mean_rating, previous_place``: the ``n`` most rated titles of every month.

    ``ratings`` holds ``item_id, rating, rated_on``. Ids that share a title merge, equal counts are placed by
    title, and ``previous_place`` is the place among all titles of the month before. Ratings are summed per item and month
    first, so the places are found on one small row per title and month."""
    month = F.trunc("rated_on", "month")
    per_item = ratings.groupBy("item_id", month.alias("month")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("bigint")).alias("total"))
    per_title = (per_item.join(titles.select("item_id", "title"), "item_id").groupBy("month", "title")
                         .agg(F.sum("n").alias("n_ratings"), F.sum("total").alias("total")))
    order = Window.partitionBy("month").orderBy(F.col("n_ratings").desc(), "title")
    placed = per_title.withColumn("place", F.row_number().over(order))
    before = placed.select(F.add_months("month", 1).alias("month"), "title", F.col("place").alias("previous_place"))
    return placed.where(F.col("place") <= n).join(before, ["month", "title"], "left").select(
        "month", "place", "title", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("mean_rating"), "previous_place")
