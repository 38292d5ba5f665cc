"""Streaming jobs over folders of arriving line files.

Each job reads a folder of ``(file, line)`` Parquet files as a stream, sums every
micro-batch by itself and adds it to a table of running sums. Running a job again over
the same folders resumes after the last committed batch: no file is counted twice or
lost. Late lines need no watermark because no sum is ever closed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import etl
from ..operators import ratings as rt
from ..operators import weblogs
from .sums import SumTable

LINE_SCHEMA = "file string, line string"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads from and keeps its state and results."""

    source: str
    table: str
    checkpoint: str


def line_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 8) -> DataFrame:
    return (spark.readStream.schema(LINE_SCHEMA)
                 .option("maxFilesPerTrigger", files_per_batch)
                 .parquet(source_dir))


def _add_arrived(lines: DataFrame, summed: Callable[[DataFrame], DataFrame], table: SumTable, checkpoint: str) -> DataFrame:
    """Sum the files that arrived since the last run into ``table`` and return its rows."""
    query = (lines.writeStream.foreachBatch(lambda batch, batch_id: table.add(summed(batch), batch_id))
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return table.current(lines.sparkSession)


def hits_per_ip_stream(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Bring the per-ip totals up to date with the arrived files; returns the table."""
    table = SumTable(paths.table, ("ip",), "ip string, hits bigint")
    return _add_arrived(line_stream(spark, paths.source), lambda lines: weblogs.hits_per_ip(weblogs.line_ips(lines)), table, paths.checkpoint)


def jpg_count_stream(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Bring the running count of ``jpg`` requests up to date; returns one row ``n``."""
    table = SumTable(paths.table, (), "n bigint")
    current = _add_arrived(line_stream(spark, paths.source), lambda lines: weblogs.count_requests(weblogs.request_path(lines), "jpg"),
                           table, paths.checkpoint)
    return current.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))


def rating_totals_stream(spark: SparkSession, paths: StreamPaths, titles: DataFrame,
                         unmatched: StreamPaths) -> DataFrame:
    """Bring per-title rating totals up to date; the title catalog is a static
    lookup joined to each batch. Ratings of items without a title are counted
    per item in the ``unmatched`` table. Returns the totals table."""
    _add_arrived(line_stream(spark, unmatched.source), lambda lines: rt.unmatched_items(rt.parse_flat_ratings(lines).valid, titles),
                 _unmatched_table(unmatched), unmatched.checkpoint)
    return _add_arrived(line_stream(spark, paths.source), lambda lines: rt.rating_totals(rt.parse_flat_ratings(lines).valid, titles),
                        SumTable(paths.table, ("title",), "title string, total bigint"), paths.checkpoint)


def _unmatched_table(paths: StreamPaths) -> SumTable:
    return SumTable(paths.table, ("item_id",), "item_id bigint, n_lines bigint")


def unmatched_from_stream(spark: SparkSession, unmatched: StreamPaths) -> DataFrame:
    """Rating lines of items without a title, as the last run left them."""
    return _unmatched_table(unmatched).current(spark)


TRAFFIC_SCHEMA = "server string, hour timestamp, n_requests bigint, n_errors bigint, bytes bigint"


def server_traffic_stream(spark: SparkSession, paths: StreamPaths, merge_every: int = 8, files_per_batch: int = 8) -> DataFrame:
    """Bring requests, errors and bytes per server and hour up to date with the arrived files.

    Each line counts in the hour of its request, however late it arrives. Returns the table."""
    table = SumTable(paths.table, ("server", "hour"), TRAFFIC_SCHEMA, merge_every)
    return _add_arrived(line_stream(spark, paths.source, files_per_batch), weblogs.server_traffic, table, paths.checkpoint)


FILE_SCHEMA = "file string, content string"
PHONE_SCHEMA = "account_number string, valid_from timestamp, phone struct<device_id: string, model: string>"
#: What makes an activation usable for the history.
ACTIVATION_KEY = ("account_number", "device_id", "activated_at")


def _incomplete_table(paths: StreamPaths) -> SumTable:
    fields = ("account_number", "device_id", "activated_at", "type", "model", "phone_number")
    schema = ("account_number string, device_id string, activated_at timestamp, type string, model string, phone_number string, "
              "file string")
    return SumTable(f"{paths.table}-incomplete", fields, schema, total=F.max)


def account_phones_stream(spark: SparkSession, paths: StreamPaths, merge_every: int = 8, files_per_batch: int = 8) -> DataFrame:
    """Bring the history of each account's phones up to date with the arrived XML files; returns it.

    ``account_number, valid_from, valid_to, device_id, model``: a phone is valid until the account's next
    activation. Of several at one time the greatest device counts, then the greatest model. Files
    may come in any order and more than once. Activations without account, device or time are
    kept in a table of their own."""
    history = SumTable(paths.table, ("account_number", "valid_from"), PHONE_SCHEMA, merge_every, F.max)
    incomplete = _incomplete_table(paths)
    usable = F.lit(True)
    for name in ACTIVATION_KEY:
        usable &= F.coalesce(F.col(name).cast("string") != "", F.lit(False))

    def take_in(files: DataFrame, batch_id: int) -> None:
        found = etl.activation_records(files).persist()
        kept = found.where(usable).groupBy("account_number", F.col("activated_at").alias("valid_from"))
        history.add(kept.agg(F.max(F.struct("device_id", "model")).alias("phone")), batch_id)
        incomplete.add(found.where(~usable).groupBy(*incomplete.keys).agg(F.max("file").alias("file")), batch_id)
        found.unpersist()

    files = spark.readStream.schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(paths.source)
    (files.writeStream.foreachBatch(take_in).option("checkpointLocation", paths.checkpoint)
          .trigger(availableNow=True).start().awaitTermination())
    following = F.lead("valid_from").over(Window.partitionBy("account_number").orderBy("valid_from"))
    return history.current(spark).select("account_number", "valid_from", following.alias("valid_to"), "phone.device_id", "phone.model")


def incomplete_activations(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Activations without account, device or time, each with the last file that holds it, as the last run left them."""
    return _incomplete_table(paths).current(spark)
