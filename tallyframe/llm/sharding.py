"""Placing documents in shards with jump consistent hashing.

A document's shard depends only on its key and the number of shards; there is no
table of shards to keep. Appending a shard moves just the share of documents that
the new shard takes, all of them into it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks in which a shard's documents are numbered, so that no task holds a whole shard.
BLOCKS = 512


def jump_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each 64-bit key, by the jumps of its own random sequence.

    A key sits in shard 0 of 1 and jumps to ever higher shards as shards are
    added; its shard is the last jump's target below ``n_shards``.
    """
    state = np.array(keys).astype(np.int64).view(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        target = np.floor((shard[moving] + 1) * (float(1 << 31) / draw))
        moving, target = moving[target < n_shards], target[target < n_shards]
        shard[moving] = target.astype(np.int64)
    return shard


def jump_shard(key: Column, n_shards: int) -> Column:
    """The shard of a 64-bit key column."""

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_shards(keys.to_numpy(), n_shards)).astype("int32")

    return place(key)


def shard_documents(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents with ``shard``, ``slot`` and ``grown_shard``, the shard if one more is added.

    Slots number each shard's documents from 0 without gaps. The id alone decides the
    shard, so rows without an id share one; repeated rows get slots of their own. Columns named
    like the three results are replaced, all others kept whatever their names.
    """
    if n_shards < 1:
        raise ValueError("at least one shard is needed")
    key = F.xxhash64(F.col(id_col))
    block = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(BLOCKS))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot", "grown_shard")]
    placed = docs.select(F.struct(*kept).alias("doc"), jump_shard(key, n_shards).alias("shard"),
                         jump_shard(key, n_shards + 1).alias("grown_shard"), block.alias("block"))
    sizes = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard", "block").orderBy(F.col("doc").getField(id_col))
    numbered = placed.withColumn("place", F.row_number().over(within) - 1)
    return (numbered.join(offsets, ["shard", "block"])
            .select("doc.*", "shard", (F.col("before") + F.col("place")).alias("slot"), "grown_shard"))
