"""Running sums that accept rows however late they arrive.

Every micro-batch is summed by itself and written to a folder of its own; the table is the
sum of all batches. No key is ever closed, so nothing is late, and no state is held between
batches. A log names the folder that counts for each batch: a batch that is replayed after a
crash writes a second folder, of which the log counts only one. After ``merge_every`` batches
the sums so far are written as one, so readers open a bounded number of folders.
Nothing is overwritten or removed. In place of sums, a table can keep another total that may
be taken in parts, like the greatest value.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "batch_id bigint, merged boolean, folder string"


@dataclass(frozen=True)
class SumTable:
    """A table of sums under ``path``: the columns of ``schema`` that aren't ``keys`` are added up, or joined by ``total``."""

    path: str
    keys: tuple[str, ...]
    schema: str
    merge_every: int = 8
    total: Callable[[str], Column] = F.sum

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in the sums of one micro-batch; doing so again for the same batch changes nothing."""
        self._write(batch, batch_id, merged=False)
        if (batch_id + 1) % self.merge_every == 0:
            self._write(self.current(batch.sparkSession), batch_id, merged=True)

    def current(self, spark: SparkSession) -> DataFrame:
        """The sums of all batches so far."""
        folders = self._folders(spark)
        if not folders:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*folders)
        sums = [c for c in rows.columns if c not in self.keys]
        return rows.groupBy(*self.keys).agg(*[self.total(c).alias(c) for c in sums])

    def _write(self, rows: DataFrame, batch_id: int, merged: bool) -> None:
        folder = f"{self.path}/sums/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        entry = rows.sparkSession.createDataFrame([(batch_id, merged, folder)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def _folders(self, spark: SparkSession) -> list[str]:
        """The last merged folder and one folder for each batch after it."""
        try:
            log = spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        base = log.where("merged").orderBy(F.col("batch_id").desc(), "folder").first()
        later = log.where(~F.col("merged") & (F.col("batch_id") > (base["batch_id"] if base else -1)))
        batches = later.groupBy("batch_id").agg(F.min("folder").alias("folder")).collect()
        return [r["folder"] for r in ([base] if base else []) + batches]
