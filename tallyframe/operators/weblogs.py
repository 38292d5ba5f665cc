"""Access-log parsing and request reports.

Log lines look like ``HOST - USER [DD/Mon/YYYY:HH:MM:SS ZONE] "METHOD PATH
PROTOCOL" STATUS SIZE ...``. Fields are the pieces of a line split on single
spaces; ``ip`` is the first IPv4-shaped substring anywhere in the line.
A shared gateway can send a large share of all lines: per-ip counts aggregate
partially before the shuffle, so that address is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import first_ipv4, space_field, strict_int

HLL_LG_K = 14


def parse_access_log(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``ip, host, user_id, ts, path, status, size``; one row per input line, after the columns in ``keep``."""
    line = F.col(line_col)
    fields = F.split(line, " ", 8)
    stamp = F.regexp_extract(line, r"\[([^\]]*)\]", 1)
    after_request = r'^[^"]*"[^"]*"\s*(\S+)(?:\s+(\S+))?'
    return lines.select(
        *keep,
        first_ipv4(line).alias("ip"),
        F.get(fields, 0).alias("host"),
        F.get(fields, 2).alias("user_id"),
        F.try_to_timestamp(stamp, F.lit("dd/MMM/yyyy:HH:mm:ss Z")).alias("ts"),
        F.get(fields, 6).alias("path"),
        strict_int(F.regexp_extract(line, after_request, 1), "int").alias("status"),
        strict_int(F.regexp_extract(line, after_request, 2), "bigint").alias("size"),
    )


def request_path(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Only the requested path (field 6), for filters that need nothing else."""
    return lines.select(space_field(F.col(line_col), 6).alias("path"))


def filter_requests(log: DataFrame, needle: str) -> DataFrame:
    """Rows whose ``path`` contains ``needle``, case-sensitive; no path never matches."""
    return log.where(F.col("path").contains(needle))


def count_requests(log: DataFrame, needle: str | None = None) -> DataFrame:
    """One row ``n``: all rows, or those whose path contains ``needle``."""
    rows = log if needle is None else filter_requests(log, needle)
    return rows.agg(F.count(F.lit(1)).alias("n"))


def request_counts(lines: DataFrame, needle: str, line_col: str = "line") -> DataFrame:
    """One row ``n_lines, n_<needle>`` in a single pass."""
    path = space_field(F.col(line_col), 6)
    return lines.agg(F.count(F.lit(1)).alias("n_lines"),
                     F.count_if(F.coalesce(path.contains(needle), F.lit(False))).alias(f"n_{needle}"))


def request_visitor_keys(lines: DataFrame, needle: str = "html", line_col: str = "line") -> DataFrame:
    """``visitor = host/user`` for every line whose path contains ``needle``."""
    fields = F.split(F.col(line_col), " ", 8)
    return (lines.where(F.get(fields, 6).contains(needle))
                 .select(F.concat(F.get(fields, 0), F.lit("/"), F.get(fields, 2)).alias("visitor")))


def line_ips(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return lines.select(first_ipv4(F.col(line_col)).alias("ip"))


def hits_per_ip(log: DataFrame) -> DataFrame:
    """``ip, hits``; rows without an ip are dropped."""
    return log.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))


def log_summary(log: DataFrame) -> DataFrame:
    """``n_lines, n_hits, n_ips``: all lines, lines with an ip, distinct ips."""
    return log.agg(F.count(F.lit(1)).alias("n_lines"), F.count("ip").alias("n_hits"),
                   F.count_distinct("ip").alias("n_ips"))


def approx_distinct(log: DataFrame, col: str = "ip", lg_k: int = HLL_LG_K) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values.

    The sketch keeps an exact coupon list while the count is small, so small
    counts come back exact; at ``lg_k = 14`` the relative standard error of
    large counts is about 0.8 %. Sketches merge map-side, so only one small
    sketch per partition is shuffled."""
    return log.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).alias(f"n_{col}s_approx"))


def hits_per_ip_by_day(log: DataFrame) -> DataFrame:
    """``ip, day, hits``: lines per address and UTC day of the request time
    (``day`` is NULL for lines whose time does not parse)."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    return (log.where(F.col("ip").isNotNull())
               .groupBy("ip", day.alias("day")).agg(F.count(F.lit(1)).alias("hits")))


def repeated_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``file, line, n``: lines that occur more than once in the same file, with
    how often, for duplicate-delivery checks. Counts combine map-side."""
    counts = lines.groupBy("file", line_col).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > 1)


FILE_DAY_PATTERN = r"access-([0-9]{2})-([0-9]{2})\.log$"


def late_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``file, line, request_day, file_day, days_late`` for lines that arrived in
    the file of a later day than the day written in their own time stamp.

    The request day is the date part of ``[DD/Mon/YYYY:...]`` as written (the
    server's local day). The file day comes from ``access-MM-DD.log`` with the
    request's year, moved by a year when that would put the two more than half a
    year apart. Lines without a readable stamp or
    file day are left out. A narrow scan: no shuffle."""
    stamp = F.regexp_extract(F.col(line_col), r"\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}):", 1)
    request_day = F.try_to_date(stamp, "dd/MMM/yyyy")
    month = F.regexp_extract("file", FILE_DAY_PATTERN, 1)
    day = F.regexp_extract("file", FILE_DAY_PATTERN, 2)
    dated = lines.select("file", F.col(line_col).alias("line"), request_day.alias("request_day"),
                         month.alias("__m"), day.alias("__d"))
    same_year = F.try_make_timestamp(F.year("request_day"), F.col("__m").try_cast("int"),
                                     F.col("__d").try_cast("int"), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    file_day = F.when(F.datediff(same_year, F.col("request_day")) < -183, F.add_months(same_year, 12)) \
                .when(F.datediff(same_year, F.col("request_day")) > 183, F.add_months(same_year, -12)) \
                .otherwise(same_year)
    out = dated.withColumn("file_day", file_day).select(
        "file", "line", "request_day", "file_day",
        F.datediff("file_day", "request_day").alias("days_late"))
    return out.where(F.col("days_late") > 0)


def server_traffic(lines: DataFrame) -> DataFrame:
    """``server, hour, n_requests, n_errors, bytes`` of ``(file, line)`` rows.

    The server is the folder that holds the log file, the hour the UTC hour of the request,
    null for lines without a readable time; errors are answers with status 400 or above."""
    log = parse_access_log(lines, keep=("file",))
    folder = F.regexp_extract("file", r"([^/]+)/[^/]*$", 1)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    return log.groupBy(F.when(folder != "", folder).alias("server"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.coalesce(F.col("status") >= 400, F.lit(False))).alias("n_errors"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"))
