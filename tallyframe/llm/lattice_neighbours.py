"""Near-duplicate vectors by hashing to cells of the E8 lattice.

Each table projects the unit vectors to eight random dimensions and decodes the
result to the nearest point of the E8 lattice, whose cells are the roundest that tile
eight dimensions. A vector also enters the neighbouring cells that small steps from
its projection reach, so close vectors on two sides of a border still meet. Vectors
that share a cell are compared by cosine in double precision.

A pair that meets in several cells counts in the first only. Equal vectors are
compared once. A crowded cell is dealt to several tasks in blocks, every two of which
meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import ensure_checkpoint_dir

from .common import type_of
from tallyframe.operators.components import components
from .textbytes import mix

TABLES = 8
PROBES = 4
CELL = 1.5
BLOCK = 2000
MIN_COSINE = 0.93


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Twice the nearest E8 lattice point of each row: whole or half coordinates with an even sum."""
    def even(x: np.ndarray) -> np.ndarray:
        near = np.round(x)
        odd = np.flatnonzero(near.sum(1) % 2)
        worst = np.abs(x[odd] - near[odd]).argmax(1)
        gap = x[odd, worst] - near[odd, worst]
        near[odd, worst] += np.where(gap >= 0, 1, -1)
        return near

    whole, half = even(points), even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(1) <= ((points - half) ** 2).sum(1)
    return np.where(closer[:, None], 2 * whole, 2 * half).astype(np.int64)


def cells(units: np.ndarray, tables: int = TABLES, probes: int = PROBES, cell: float = CELL) -> np.ndarray:
    """The cells each unit vector enters: its own and neighbouring ones, for every table."""
    rng = np.random.default_rng(units.shape[1])
    out = np.empty((len(units), tables, probes), dtype=np.int64)
    for table in range(tables):
        at = units @ rng.normal(size=(units.shape[1], 8)) / cell
        steps = rng.normal(size=(probes, 8))
        steps *= 0.45 / np.linalg.norm(steps, axis=1, keepdims=True)
        steps[0] = 0
        for probe, step in enumerate(steps):
            key = np.full(len(units), table + 1, dtype=np.uint64)
            for coordinate in nearest_e8(at + step).T:
                key = mix(key * np.uint64(31) + coordinate.view(np.uint64))
            out[:, table, probe] = key.view(np.int64)
    return out.reshape(len(units), -1)


def _first_meeting(cells_a: np.ndarray, cells_b: np.ndarray, here: int) -> np.ndarray:
    """Whether ``here`` is the smallest cell that each pair of rows shares."""
    first = np.ones(len(cells_a), dtype=bool)
    for column in cells_a.T:
        first &= ~((column < here)[:, None] & (column[:, None] == cells_b)).any(1)
    return first


def _compare(own: pd.DataFrame, other: pd.DataFrame | None, cell: int, least: float) -> Iterator[tuple]:
    """(vector, linked rows, a neighbour) for the links within one block, or between two."""
    def matrix(rows: pd.DataFrame) -> np.ndarray:
        x = np.stack(rows["embedding"]).astype(np.float64)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    b = own if other is None else other
    i, j = np.nonzero(matrix(own) @ matrix(b).T >= least)
    if other is None:
        i, j = i[i < j], j[i < j]
    if len(i):
        first = _first_meeting(np.stack(own["cells"])[i], np.stack(b["cells"])[j], cell)
        i, j = i[first], j[first]
    for rows, others, mine, theirs in ((own, b, i, j), (b, own, j, i)):
        keys, copies = others["key"].to_numpy(), others["copies"].to_numpy()
        linked = np.bincount(mine, copies[theirs], len(rows)).astype(np.int64)
        nearest = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(nearest, mine, keys[theirs])
        for at in np.flatnonzero(linked):
            yield int(rows["key"].iloc[at]), int(linked[at]), int(nearest[at])
    # One link per vector doesn't hold every group together: add those between neighbours' trees.
    parent = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    a_keys, b_keys = own["key"].to_numpy(), b["key"].to_numpy()
    for x, y in zip(a_keys[i].tolist(), b_keys[j].tolist()):
        rx, ry = root(x), root(y)
        if rx != ry:
            parent[rx] = ry
            yield x, 0, y


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) per input row.

    Only vectors with the same label and length link. A null label, and a vector that is
    null, zero or holds a null or non-finite component, links with nothing. Repeated
    rows link with each other.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("embedding"), F.col(label_col).alias("label"))
    usable = (F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = rows.withColumn("key", F.when(usable, F.xxhash64("label", "embedding")))
    distinct = rows.where("key is not null").groupBy("key").agg(
        F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for size, part in frame.groupby(frame["embedding"].map(len)):
                x = np.stack(part["embedding"]).astype(np.float64)
                found = cells(x / np.linalg.norm(x, axis=1, keepdims=True))
                salt = mix(part["salt"].to_numpy().view(np.uint64) + np.uint64(size)).view(np.int64)
                yield part.drop(columns="salt").assign(cells=list(np.sort(found ^ salt[:, None], axis=1)))

    entered = distinct.select("key", "copies", "embedding", F.xxhash64("label").alias("salt")).mapInPandas(
        enter, f"key bigint, copies bigint, embedding {type_of(rows, 'embedding')}, cells array<bigint>").checkpoint()
    met = entered.select("key", F.explode(F.array_distinct("cells")).alias("cell"))
    crowds = met.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select(
        "cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    met = met.join(crowds, "cell").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")
    tasks = met.select("key", "cell", "block", each).select(
        "key", "cell", "block", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"))
    dealt = (tasks.join(entered, "key").repartition("cell", "one", "two").sortWithinPartitions("cell", "one", "two"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in chain(batches, [None]):
            if frame is not None:
                held = frame if held is None else pd.concat([held, frame], ignore_index=True)
            if held is None or not len(held):
                continue
            groups = held[["cell", "one", "two"]].to_numpy()
            edges = np.flatnonzero((groups[1:] != groups[:-1]).any(1)) + 1
            edges = np.concatenate(([0], edges, [len(held)]))
            last = len(edges) - 1 if frame is None else len(edges) - 2  # the last group may go on in the next batch
            found = []
            for start, end in zip(edges[:last], edges[1:last + 1]):
                if end - start > 1:
                    group = held.iloc[start:end]
                    cell, one, two = (int(v) for v in groups[start])
                    other = None if one == two else group[group["block"] == two]
                    found += _compare(group[group["block"] == one], other, cell, min_cosine)
            held = held.iloc[edges[last]:]
            yield pd.DataFrame(found, columns=["key", "n", "neighbour"]).astype("int64")

    links = dealt.mapInPandas(compare, "key bigint, n bigint, neighbour bigint").checkpoint()
    counted = links.groupBy("key").agg(F.sum("n").alias("n"))
    groups = components(links.select(F.col("key").alias("a"), F.col("neighbour").alias("b")))
    placed = (rows.select("vec_id", "key").join(counted, "key", "left").join(distinct.select("key", "copies"), "key", "left")
              .join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key")))
    named = placed.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    result = placed.join(named, "component", "left").select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("least", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
