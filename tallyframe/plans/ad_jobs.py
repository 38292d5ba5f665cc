"""Advertising jobs over ``ad_lines`` (tab-separated impressions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ads
from .common import table


def parse_ad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed impressions from files matching ``ad_data[0-9]/part*``."""
    lines = ads.select_files(table(spark, base_dir, "ad_lines"), ads.AD_GLOB_PATTERN)
    return ads.parse_ad_lines(lines)


def low_cost_sites(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    """The sites with the lowest total cost of clicked ads."""
    return ads.low_cost_sites(parse_ad_lines(spark, base_dir), n)


def high_cost_keywords(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The keywords with the highest total cost, clicked or not."""
    return ads.high_cost_keywords(parse_ad_lines(spark, base_dir), n)


def ad_click_through_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions, clicks and click-through rate per keyword."""
    return ads.click_through_rate(parse_ad_lines(spark, base_dir))
