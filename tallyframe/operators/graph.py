"""Link graphs: edge parsing, adjacency, transition matrix, PageRank variants.

Iterative jobs keep the link list cached, placed by source page, and checkpoint
the page table every round into the shared checkpoint folder, so plans stay one
round deep and a lost executor recomputes at most one round. The links stay where
they are: only pages travel to them. A hub's links are placed in several parts, and
the hub's own row is copied to each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def parse_edges(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``src, dst``: the first two whitespace-separated tokens of each line."""
    toks = F.regexp_extract_all(F.col(line_col), F.lit(r"\S+"), 0)
    return (lines.select(toks.alias("t")).where(F.size("t") >= 2)
                 .select(F.get("t", 0).alias("src"), F.get("t", 1).alias("dst")))


def distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").distinct()


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``src, degree, destinations``: distinct out-neighbours sorted bytewise.

    One aggregation both removes repeated edges and builds the list."""
    adj = edges.groupBy("src").agg(F.sort_array(F.collect_set("dst")).alias("destinations"))
    return adj.select("src", F.size("destinations").cast("int").alias("degree"), "destinations")


def transition_matrix(edges: DataFrame) -> DataFrame:
    """``row_id = dst, col_id = src, value = 1 / out-degree(src)`` per distinct edge."""
    links = distinct_edges(edges)
    degrees = links.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    return links.join(degrees, "src").select(F.col("dst").alias("row_id"), F.col("src").alias("col_id"),
                                             (F.lit(1.0) / F.col("degree")).alias("value"))


def matrix_vector_product(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """``row_id, value = Σ matrix(row_id, col_id) · vector(col_id)`` for coordinate tables."""
    v = vector.select(F.col("id").alias("col_id"), F.col("value").alias("v"))
    return (matrix.join(v, "col_id")
                  .groupBy("row_id").agg(F.sum(F.col("value") * F.col("v")).alias("value")))


def all_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


# Links of one page that are kept together; a page with more is placed in several parts.
HUB_LINKS = 1_000_000


@dataclass
class PlacedLinks:
    """Distinct links ``src, dst, w = 1/out-degree`` cached by source page, so that joining pages to them moves only the pages."""

    links: DataFrame
    hubs: DataFrame | None

    def from_pages(self, pages: DataFrame) -> DataFrame:
        """The links that leave ``pages`` (column ``node``), with the pages' other columns."""
        pages = pages.withColumnRenamed("node", "src")
        if self.hubs is None:
            return self.links.join(pages, "src")
        parts = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
        copied = pages.join(self.hubs, "src", "left").withColumn("part", parts).drop("parts")
        return self.links.join(copied, ["src", "part"]).drop("part")

    def release(self) -> None:
        self.links.unpersist()


def place_links(edges: DataFrame, hub_links: int = HUB_LINKS) -> PlacedLinks:
    """Cache the distinct links of ``edges`` for jobs that follow them round after round."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    links = distinct_edges(edges)
    degrees = links.groupBy("src").agg(F.count(F.lit(1)).alias("degree")).checkpoint()
    parts = F.ceil(F.col("degree") / hub_links).cast("int")
    weighted = links.join(degrees, "src").select("src", "dst", (F.lit(1.0) / F.col("degree")).alias("w"),
                                                 F.pmod(F.xxhash64("dst"), parts).cast("int").alias("part"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hubs = degrees.where(F.col("degree") > hub_links).select("src", parts.alias("parts"))
    if hubs.isEmpty():
        return PlacedLinks(weighted.drop("part").repartition(tasks, "src").persist(StorageLevel.MEMORY_AND_DISK), None)
    return PlacedLinks(weighted.repartition(tasks, "src", "part").persist(StorageLevel.MEMORY_AND_DISK), hubs)


def rank_contributions(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """``src, dst, contribution``: each ranked source sends rank / out-degree
    to every destination (``links`` holds ``src, dst, w = 1 / out-degree``)."""
    return _contributions(links.join(ranks.withColumnRenamed("node", "src"), "src"))


def _contributions(ranked_links: DataFrame) -> DataFrame:
    return ranked_links.select("src", "dst", (F.col("rank") * F.col("w")).alias("contribution"))


def _received(links: PlacedLinks, ranks: DataFrame) -> DataFrame:
    sent = _contributions(links.from_pages(ranks))
    return sent.groupBy(F.col("dst").alias("node")).agg(F.sum("contribution").alias("got"))


def _without_in_links(links: DataFrame) -> DataFrame:
    """Pages that appear only as sources: their rank is the same every round."""
    return (links.select(F.col("src").alias("node")).distinct()
                 .join(links.select(F.col("dst").alias("node")), "node", "left_anti")
                 .persist(StorageLevel.MEMORY_AND_DISK))


def pagerank(edges: DataFrame, iterations: int = 10, damping: float = 0.85,
             keep_all_nodes: bool = False) -> DataFrame:
    """``node, rank`` after ``iterations`` rounds, starting at 1.0, unnormalised.

    Each round a ranked page with out-links sends rank / out-degree to every
    destination and a page's new rank is ``(1 - damping) + damping · received``.
    By default only pages that received something keep a rank, so pages
    without in-links drop out after one round. ``keep_all_nodes`` keeps every
    page, one that receives nothing staying at ``1 - damping``: every page with
    in-links receives something each round, so a round is the received sums
    plus a fixed table of the pages without in-links, and no round joins the
    whole page table."""
    placed = place_links(edges)
    links = placed.links
    idle = _without_in_links(links) if keep_all_nodes else None
    if keep_all_nodes:
        ranks = all_nodes(links).select("node", F.lit(1.0).alias("rank"))
    else:
        ranks = links.select(F.col("src").alias("node")).distinct().select("node", F.lit(1.0).alias("rank"))
    for _ in range(iterations):
        got = _received(placed, ranks)
        ranks = got.select("node", (F.lit(1 - damping) + damping * F.col("got")).alias("rank"))
        if idle is not None:
            ranks = ranks.unionByName(idle.select("node", F.lit(1 - damping).alias("rank")))
        ranks = ranks.checkpoint(eager=True)
    placed.release()
    if idle is not None:
        idle.unpersist()
    return ranks


def pagerank_stochastic(edges: DataFrame, beta: float = 0.8, iterations: int = 10) -> DataFrame:
    """``iteration, node, rank`` for rounds 1..iterations of ``v ← β·Mv + (1−β)/n``,
    starting from ``1/n``; rank held by pages without out-links leaks away.
    Pages without in-links hold ``(1−β)/n`` from round 1 on and are added as a
    fixed table, so no round joins the whole page table."""
    placed = place_links(edges)
    links = placed.links
    nodes = all_nodes(links)
    n = max(nodes.count(), 1)  # without pages there are no rows to share the rank
    idle = _without_in_links(links)
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    rounds = []
    for t in range(1, iterations + 1):
        got = _received(placed, ranks)
        ranks = (got.select("node", (beta * F.col("got") + F.lit((1 - beta) / n)).alias("rank"))
                    .unionByName(idle.select("node", F.lit((1 - beta) / n).alias("rank"))))
        ranks = ranks.checkpoint(eager=True)
        rounds.append(ranks.select(F.lit(t).alias("iteration"), "node", "rank"))
    placed.release()
    idle.unpersist()
    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return out


# Results of this many rounds are merged into one table, which keeps plans short on deep graphs.
MERGED_ROUNDS = 16


def click_depths(edges: DataFrame, start: str) -> DataFrame:
    """``node, clicks, previous``: the fewest links from ``start`` to every page, and the page before it.

    ``previous`` is the smallest page that is one click nearer; pages out of reach have
    neither. Each round follows only the links of the pages found in the round before,
    until nothing new turns up, so there is no limit on the depth."""
    placed = place_links(edges)
    nodes = all_nodes(placed.links)
    newest = (nodes.where(F.col("node") == start)
                   .select("node", F.lit(0).alias("clicks"), F.lit(None).cast("string").alias("previous")).checkpoint())
    found, rounds = newest, 0
    while not newest.isEmpty():
        rounds += 1
        linked = placed.from_pages(newest.select("node")).groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("previous"))
        newest = linked.join(found, "node", "left_anti").select("node", F.lit(rounds).alias("clicks"), "previous").checkpoint()
        found = found.unionByName(newest)
        if rounds % MERGED_ROUNDS == 0:
            found = found.checkpoint()
    depths = nodes.join(found, "node", "left").checkpoint()
    placed.release()
    return depths
