"""Web-log jobs over ``weblog_lines`` (``file``, ``line``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import visits, weblogs
from ..operators.relational import sample_fraction, sort_by_key, top_n
from ..session import fresh_path
from ..sources import sinks
from .common import table, write_lines

SAMPLE_SEED = 42


def logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "weblog_lines")


def parse_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed request table, one row per log line."""
    return weblogs.parse_access_log(logs(spark, base_dir))


def hits_per_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    return weblogs.hits_per_ip(weblogs.line_ips(logs(spark, base_dir)))


def hits_per_ip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per client address, written as ``ip<TAB>hits`` in bytewise ip order."""
    hits = sort_by_key(hits_per_ip(spark, base_dir), "ip")
    path = fresh_path(spark, "hits_per_ip")
    sinks.sink_key_value_text(hits, path, "ip", "hits")
    return sinks.read_key_value_text(spark, path, "ip", "hits", "bigint")


def top_talker_ips(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` addresses with the most lines."""
    return top_n(hits_per_ip(spark, base_dir), [F.col("hits").desc(), F.col("ip")], n)


def count_jpg_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose requested path contains ``jpg``."""
    return weblogs.count_requests(weblogs.request_path(logs(spark, base_dir)), "jpg")


def html_request_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All lines and those whose requested path contains ``html``."""
    return weblogs.request_counts(logs(spark, base_dir), "html")


def html_visitor_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``host/user`` for every HTML request, written as text lines."""
    keys = weblogs.request_visitor_keys(logs(spark, base_dir), "html")
    return write_lines(spark, keys, "html_visitor_keys", "visitor")


def log_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total lines, lines with an address and distinct addresses."""
    return weblogs.log_summary(weblogs.line_ips(logs(spark, base_dir)))


def approx_distinct_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based estimate of distinct client addresses."""
    return weblogs.approx_distinct(weblogs.line_ips(logs(spark, base_dir)), "ip")


def sample_log_fraction(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                        seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded, independent one-percent choice of log lines."""
    return sample_fraction(logs(spark, base_dir).select("file", "line"), fraction, seed)


def hits_per_ip_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per client address and UTC day of the request time."""
    return weblogs.hits_per_ip_by_day(parse_access_log(spark, base_dir))


def duplicate_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines repeated within one file, with their counts."""
    return weblogs.repeated_lines(logs(spark, base_dir))


def late_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that arrived in a later day's file than their own request day."""
    return weblogs.late_lines(logs(spark, base_dir))


def visitor_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """``visitor, ts, path, size`` of every line; a visitor is a host with a user name."""
    visitor = F.concat("host", F.lit("/"), "user_id")
    return parse_access_log(spark, base_dir).select(visitor.alias("visitor"), "ts", "path", "size")


def weblog_sessions_job(spark: SparkSession, base_dir: str, idle_minutes: int = 30) -> DataFrame:
    """Each visitor's requests grouped into visits that idle time separates."""
    return visits.sessions(visitor_requests(spark, base_dir), idle_minutes)


def page_flow_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each page, which page visitors open next in the same visit and how often the visit ends there."""
    return visits.page_flow(visitor_requests(spark, base_dir))


def visitor_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For the visitors first seen in each week, how many come back in each later week."""
    return visits.retention(visitor_requests(spark, base_dir))


def request_bursts_job(spark: SparkSession, base_dir: str, seconds: int = 60) -> DataFrame:
    """The most requests each address sent within any minute and when, to set rate limits."""
    return visits.bursts(parse_access_log(spark, base_dir), "ip", seconds)
