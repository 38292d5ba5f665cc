"""Near-duplicate documents by ProbMinHash over weighted shingles.

A document is its five-word shingles, each weighing 1 plus the logarithm of its
count. Every shingle gets arrivals of a Poisson process whose rate is its weight;
each arrival falls into one of the signature's registers, and a register keeps the
shingle that arrived first. Two documents agree in a register with their probability
Jaccard similarity. A shingle stops once its next arrival is later than all registers'
first ones, so long documents cost little more than one arrival per shingle.

Signatures are cut into bands. In every band, members of a bucket are compared with
its most central one, the text that shares buckets with the most others; this settles
groups of any size in one comparison per member. Where it leaves a bucket in several
groups, their members are compared block by block inside the tasks, so no link between
different texts is lost and pairs never become rows. Comparisons are exact: the Jaccard
similarity of the two sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import ensure_checkpoint_dir

from .common import fits_broadcast, id_and_text
from tallyframe.operators.components import components
from .textbytes import ALNUM, FOLDED_CODES, column_bytes, mix, span_hashes, text_slices, word_spans

SHINGLE = 5
BANDS = 25
ROWS = 5
MIN_SIMILARITY = 0.8
#: Most shingles, each member counting as 500 more, that a block of a bucket holds.
BLOCK = 1 << 19
#: Text whose shingles are taken at a time; they take about forty times as much memory.
SHINGLED_BYTES = 1 << 20


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of each row's distinct shingles, by row.

    Words are runs of letters and digits, A-Z counting as a-z. A text of fewer than
    five words is one shingle; one without words has none.
    """
    data, offsets = column_bytes(column)
    starts, ends, bounds = word_spans(data, offsets, ALNUM)
    words = span_hashes(data, starts, ends, FOLDED_CODES)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    left = bounds[1:][row] - np.arange(len(words))  # words from here to the end of the row
    size = np.minimum(left, SHINGLE)
    hashes = np.zeros(len(words), dtype=np.uint64)
    for i in range(SHINGLE):
        ahead = np.where(size > i, np.roll(words, -i), np.uint64(0))
        hashes = mix(hashes + ahead + np.uint64(i))
    keep = (left >= SHINGLE) | (np.arange(len(words)) == bounds[:-1][row])
    row, hashes = row[keep], hashes[keep]
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    first = np.ones(len(row), dtype=bool)
    first[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    places = np.flatnonzero(first)
    return row[places], hashes[places], np.diff(np.append(places, len(row)))


def signatures(row: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """The ProbMinHash signature of each row; rows without shingles have zeros."""
    best = np.full(n_rows * size, np.inf)
    holder = np.zeros(n_rows * size, dtype=np.uint64)
    time, state = np.zeros(len(row)), hashes.copy()
    while len(row):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weights
        register = row * size + (mix(state ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(best, register, time)
        won = best[register] == time
        holder[register[won]] = hashes[won]
        going = time < best.reshape(n_rows, size).max(axis=1)[row]
        row, hashes, weights, time, state = row[going], hashes[going], weights[going], time[going], state[going]
    return holder.reshape(n_rows, size)


def _band_rows(texts: DataFrame) -> DataFrame:
    """(key, size, bands): a text's distinct shingles and its bucket in every band; texts without words have no row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, SHINGLED_BYTES):
            row, hashes, counts = shingles(part.column("text"))
            signed = signatures(row, hashes, 1 + np.log(counts), part.num_rows, BANDS * ROWS)
            bands = np.zeros((part.num_rows, BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(ROWS):
                bands = mix(bands + signed[:, i::ROWS])
            some, sizes = np.unique(row, return_counts=True)
            values = pa.array(bands[some].view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(some)), pa.array(sizes),
                 pa.ListArray.from_arrays(np.arange(0, len(values) + 1, BANDS, dtype=np.int32), values)],
                ["key", "size", "bands"])

    return texts.mapInArrow(sign, "key bigint, size bigint, bands array<bigint>")


def _shingle_sets(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """(key, shingles) of the texts with one of ``keys``, each once.

    Keys are sent to the texts unless there are too many, so that only the texts asked for move."""
    keys = keys.distinct()
    if fits_broadcast(keys.count(), 16):
        keys = F.broadcast(keys)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, SHINGLED_BYTES):
            row, hashes, _ = shingles(part.column("text"))
            offsets = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.ListArray.from_arrays(offsets, hashes.view(np.int64))],
                                             ["key", "shingles"])

    wanted = texts.join(keys, "key", "left_semi").dropDuplicates(["key"])
    return wanted.mapInArrow(listed, "key bigint, shingles array<bigint>")


def _verified(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs (a, b) of texts whose shingle sets are similar enough."""
    sets = _shingle_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("key")))
    both = (pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("in_a")), "a")
            .join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("in_b")), "b"))
    shared = F.size(F.array_intersect("in_a", "in_b"))
    return (both.withColumn("shared", shared)
            .where(F.col("shared") >= min_similarity * (F.size("in_a") + F.size("in_b") - F.col("shared"))).select("a", "b"))


def _crowded(signed: DataFrame) -> DataFrame:
    """(band, key, size, pivot): buckets of several texts, each with its most central member.

    Most texts are alone in their buckets and are left out before anything is written."""
    buckets = signed.distinct().select("key", "size", F.explode("bands").alias("band"))
    members = F.count("*").over(Window.partitionBy("band"))
    crowded = buckets.withColumn("members", members).where("members > 1").checkpoint()
    # Ties go by the key's last bits, so that a group has the same pivot in all bands.
    centrality = F.shiftleft(F.sum("members"), 20).bitwiseOR(F.col("key").bitwiseAND((1 << 20) - 1))
    ranked = crowded.join(crowded.groupBy("key").agg(centrality.alias("centrality")), "key")
    pivots = ranked.groupBy("band").agg(F.max_by("key", "centrality").alias("pivot"))
    return ranked.join(pivots, "band").select("band", "key", "size", "pivot")


def _block_links(keys: np.ndarray, groups: np.ndarray, sets: pa.ListArray, min_similarity: float) -> np.ndarray:
    """One pair of similar texts for each two groups that have any."""
    sizes = np.diff(sets.offsets.to_numpy())
    _, shingle, holders = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    member = np.repeat(np.arange(len(keys)), sizes)
    common = holders > 1
    member, shingle = member[common[shingle]], (np.cumsum(common) - 1)[shingle[common[shingle]]]
    order = np.argsort(shingle, kind="stable")
    member, shingle = member[order], shingle[order]
    shared = np.zeros((len(keys), len(keys)), dtype=np.float32)
    width = 4096
    for first in range(0, int(common.sum()), width):
        a, b = np.searchsorted(shingle, (first, first + width))
        held = np.zeros((len(keys), min(width, int(common.sum()) - first)), dtype=np.float32)
        held[member[a:b], shingle[a:b] - first] = 1
        shared += held @ held.T
    alike = (shared >= min_similarity * (sizes[:, None] + sizes - shared)) & (groups[:, None] < groups)
    x, y = np.nonzero(alike)
    _, one = np.unique(np.stack([groups[x], groups[y]]), axis=1, return_index=True)
    return np.stack([keys[x[one]], keys[y[one]]])


def _links_across(placed: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Links (a, b) between groups that meet in a bucket; ``placed`` is (band, key, size, component).

    Large buckets are cut into blocks, and every two blocks meet in a cell of their own.
    """
    mixed = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                       F.ceil(F.sum(F.col("size") + 500) / BLOCK).alias("blocks")).where("x < y")
    block, other = F.pmod(F.xxhash64("key"), F.col("blocks")), F.col("other")
    cells = (placed.join(mixed.select("band", "blocks"), "band").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .where("blocks = 1 or block <> other")
             .select("key", "component", F.xxhash64("band", F.least("block", other), F.greatest("block", other)).alias("cell")))
    sets = _shingle_sets(texts, cells.select("key"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            keys, groups, cell = (table.column(c).to_numpy() for c in ("key", "component", "cell"))
            edges = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True])))
            shingle_sets = table.column("shingles").combine_chunks()
            found = [_block_links(keys[a:b], groups[a:b], shingle_sets.take(pa.array(np.arange(a, b))), min_similarity)
                     for a, b in zip(edges, edges[1:]) if groups[a:b].min() < groups[a:b].max()]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(side) for side in np.concatenate(found, axis=1)], ["a", "b"])

    return (cells.join(sets, "key").repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(compare, "a bigint, b bigint").distinct())


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows, sorted by cell, in tables that end where a cell ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column("cell").to_numpy()
        last = int(np.searchsorted(cell, cell[-1]))
        if last or held and held[-1].column("cell")[-1].as_py() != cell[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(key, component) of every text that has a near duplicate.

    ``key`` is ``text_key`` of the text, so equal texts are one node however many
    rows hold them. Null texts and texts without words are never in a group.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = id_and_text(docs, id_col, text_col).select(text_key().alias("key"), "text")
    crowded = _crowded(_band_rows(texts)).checkpoint()
    tried = crowded.where("key <> pivot").select(F.least("key", "pivot").alias("a"), F.greatest("key", "pivot").alias("b"))
    links = _verified(tried.distinct().checkpoint(), texts, min_similarity).checkpoint()
    groups = components(links)
    placed = crowded.join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        "band", "key", "size", F.coalesce("component", "key").alias("component"))
    more = _links_across(placed, texts, min_similarity).checkpoint()
    if not more.isEmpty():
        groups = components(links.unionByName(more))
    return groups.withColumnRenamed("node", "key")


def text_key():
    """A 64-bit key of the column ``text``; a null counts as empty."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row (doc_id, group_id, kept) per input row.

    A group is named by its smallest id, and that document is kept. Documents alone in
    their group are kept, as are null texts and texts without words. Of repeated rows,
    or rows without an id, all that carry the smallest id are kept.
    """
    rows = id_and_text(docs, id_col, text_col)
    has_words = F.col("text").rlike(r"[\p{L}\p{N}]")
    keyed = rows.select("doc_id", text_key().alias("key"), has_words.alias("has_words"))
    placed = keyed.join(near_duplicates(docs, id_col, text_col, min_similarity), "key", "left").withColumn(
        "component", F.coalesce("component", "key"))
    named = placed.where("has_words").groupBy("component").agg(F.min("doc_id").alias("least"))
    group = F.when(F.col("has_words"), F.col("least")).otherwise(F.col("doc_id"))
    return (placed.join(named, "component", "left").select("doc_id", group.alias("group_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id"))))
