"""Which pages of a link graph reach each other.

Every page stands twice in the graph that is followed: once with the links as they are
(``>page``) and once with all links turned round (``<page``), so that one walk tells both
what reaches a page and what the page reaches. Each round touches only the links of pages
that changed in the round before.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .graph import PlacedLinks, all_nodes, distinct_edges, place_links

ONWARD, BACK = ">", "<"


def _both_ways(edges: DataFrame) -> DataFrame:
    onward = edges.select(F.concat(F.lit(ONWARD), "src").alias("src"), F.concat(F.lit(ONWARD), "dst").alias("dst"))
    return onward.unionByName(edges.select(F.concat(F.lit(BACK), "dst").alias("src"), F.concat(F.lit(BACK), "src").alias("dst")))


def _way_and_page(nodes: DataFrame) -> DataFrame:
    return nodes.withColumns({"way": F.substring("node", 1, 1), "node": F.expr("substring(node, 2)")})


def _least_labels(edges: DataFrame, seed: int) -> DataFrame:
    """``node, before, after``: of the pages that reach a page, and of those it reaches, the one drawn first.

    The order in which pages are drawn depends on ``seed``. Pages without links in both directions lie on no
    circle and are drawn last: drawn first, one that leads to a large component would hide it."""
    placed = place_links(_both_ways(edges))
    ends = edges.select(F.explode(F.array(F.struct(F.col("src").alias("page"), F.lit(True).alias("out")),
                                          F.struct(F.col("dst").alias("page"), F.lit(False).alias("out")))).alias("end")).select("end.*")
    pages = ends.groupBy("page").agg((F.min("out") == F.max("out")).alias("one_way"))
    labels = pages.select(F.explode(F.array(F.concat(F.lit(ONWARD), "page"), F.concat(F.lit(BACK), "page"))).alias("node"),
                          F.struct("one_way", F.xxhash64("page", F.lit(seed)).alias("draw"), "page").alias("label"),
                          F.lit(True).alias("changed")).checkpoint()
    while not labels.where("changed").isEmpty():
        sent = placed.from_pages(labels.where("changed").select("node", "label")).groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("got"))
        labels = labels.join(sent, "node", "left").select(
            "node", F.least("label", "got").alias("label"), F.coalesce(F.col("got") < F.col("label"), F.lit(False)).alias("changed")).checkpoint()
    placed.release()
    return _way_and_page(labels).groupBy("node").agg(F.max(F.when(F.col("way") == ONWARD, F.col("label.page"))).alias("before"),
                                                     F.max(F.when(F.col("way") == BACK, F.col("label.page"))).alias("after"))


def strong_components(edges: DataFrame) -> DataFrame:
    """``node, component, size`` of every page: pages that reach each other share a component, named by its smallest page.

    A page whose first-drawn page before and after it are the same lies on a circle with
    that page, so both belong together. Pages that differ in either can't belong together,
    and the links between them are cut. The draw is new each time, which cuts even long
    chains after a number of draws that grows with the logarithm of their length."""
    ensure_checkpoint_dir(edges.sparkSession)
    nodes = all_nodes(edges)
    left = distinct_edges(edges).where("src <> dst").checkpoint()
    done, seeds = [], random.Random(0)
    while not left.isEmpty():
        labels = _least_labels(left, seeds.getrandbits(31)).checkpoint()
        done.append(labels.where("before = after").select("node", F.col("before").alias("root")))
        open_pages = labels.where("before <> after")
        ends = [open_pages.select(F.col("node").alias(side), F.struct("before", "after").alias(f"{side}_labels")) for side in ("src", "dst")]
        left = left.join(ends[0], "src").join(ends[1], "dst").where("src_labels = dst_labels").select("src", "dst").checkpoint()
    roots = nodes.select("node", F.lit(None).cast("string").alias("root")).limit(0)
    for found in done:
        roots = roots.unionByName(found)
    # A page that was left alone after a cut is its own component.
    rooted = nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    named = rooted.groupBy("root").agg(F.min("node").alias("component"), F.count("*").alias("size"))
    return rooted.join(named, "root").select("node", "component", "size")


def _reached(placed: PlacedLinks, start: DataFrame) -> DataFrame:
    """``node``: all that the placed links lead to from ``start``, itself included."""
    newest = found = start.checkpoint()
    while not newest.isEmpty():
        onward = placed.from_pages(newest).select(F.col("dst").alias("node")).distinct()
        newest = onward.join(found, "node", "left_anti").checkpoint()
        found = found.unionByName(newest).checkpoint()
    return found


def link_regions(edges: DataFrame) -> DataFrame:
    """``node, component, size, region``: where each page lies as seen from the largest component, the core.

    ``in`` pages lead to the core, ``out`` pages are reached from it, ``apart`` is the rest.
    Of equally large components the one with the smallest page is the core."""
    found = strong_components(edges).checkpoint()
    core = found.orderBy(F.col("size").desc(), "component").select(F.col("component").alias("core")).limit(1)
    in_core = found.join(F.broadcast(core), F.col("component") == F.col("core"), "left_semi").select("node")
    placed = place_links(_both_ways(edges))
    start = in_core.select(F.explode(F.array(F.concat(F.lit(ONWARD), "node"), F.concat(F.lit(BACK), "node"))).alias("node"))
    ways = _way_and_page(_reached(placed, start)).groupBy("node").agg(F.sort_array(F.collect_set("way")).alias("ways"))
    placed.release()
    region = (F.when(F.size("ways") == 2, "core").when(F.get("ways", 0) == BACK, "in")
               .when(F.get("ways", 0) == ONWARD, "out").otherwise("apart"))
    return found.join(ways, "node", "left").select("node", "component", "size", region.alias("region"))
