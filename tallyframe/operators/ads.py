"""Ad impressions: typed load of tab-separated lines and cost reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import empty_to_null, strict_int
from .relational import top_n

AD_STRING_FIELDS = ("campaign_id", "date", "time", "keyword", "display_site", "placement")
AD_INT_FIELDS = ("was_clicked", "cpc")
AD_GLOB_PATTERN = r"(^|/)ad_data[0-9]/part[^/]*$"


def select_files(lines: DataFrame, file_pattern: str, file_col: str = "file") -> DataFrame:
    """Rows whose file path matches ``file_pattern`` (a glob written as a regex)."""
    return lines.where(F.col(file_col).rlike(file_pattern))


def parse_ad_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Tab-separated ad lines to the eight typed columns.

    Strings are kept exactly as written; missing or empty fields are NULL and
    fields past the eighth are ignored. ``was_clicked`` and ``cpc`` accept only
    an optionally signed decimal integer."""
    fields = F.split(F.col(line_col), "\t")
    strings = [empty_to_null(F.get(fields, i)).alias(name) for i, name in enumerate(AD_STRING_FIELDS)]
    ints = [strict_int(F.get(fields, 6 + i), "int").alias(name) for i, name in enumerate(AD_INT_FIELDS)]
    return lines.select(*strings, *ints)


def filter_clicked(ads: DataFrame) -> DataFrame:
    """Rows with ``was_clicked = 1``; NULL fails."""
    return ads.where(F.col("was_clicked") == 1)


def cost_by(ads: DataFrame, key: str) -> DataFrame:
    """``key, total_cost``: sum of non-null cpc per key, NULL when all are NULL."""
    return ads.groupBy(key).agg(F.sum("cpc").alias("total_cost"))


def low_cost_sites(ads: DataFrame, n: int = 4) -> DataFrame:
    """The ``n`` display sites with the lowest total cost of clicked ads."""
    totals = cost_by(filter_clicked(ads), "display_site")
    return top_n(totals, [F.col("total_cost").asc_nulls_first(), F.col("display_site")], n)


def high_cost_keywords(ads: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` keywords with the highest total cost over all rows."""
    totals = cost_by(ads, "keyword")
    return top_n(totals, [F.col("total_cost").desc_nulls_last(), F.col("keyword").asc_nulls_first()], n)


def click_through_rate(ads: DataFrame) -> DataFrame:
    """Per keyword as written: ``impressions`` (rows with a 0/1 click flag),
    ``clicks``, ``ctr = clicks / impressions`` (NULL without impressions) and
    ``unreadable_flags`` (rows whose click flag is missing or not 0/1)."""
    flag = F.col("was_clicked")
    agg = ads.groupBy("keyword").agg(
        F.count_if(flag.isin(0, 1)).alias("impressions"),
        F.count_if(flag == 1).alias("clicks"),
        F.count_if(~F.coalesce(flag.isin(0, 1), F.lit(False))).alias("unreadable_flags"))
    return agg.select("keyword", "impressions", "clicks",
                      F.try_divide(F.col("clicks").cast("double"), F.col("impressions").cast("double")).alias("ctr"),
                      "unreadable_flags")
