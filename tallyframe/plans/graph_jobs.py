"""Link-graph jobs over ``link_lines`` (``SRC DST`` page paths)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph, regions
from ..operators.relational import top_n
from .common import table


def edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.parse_edges(table(spark, base_dir, "link_lines"))


def adjacency_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct out-neighbours and out-degree of every linking page."""
    return graph.adjacency_lists(edges(spark, base_dir))


def transition_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column-stochastic link matrix in coordinate form."""
    return graph.transition_matrix(edges(spark, base_dir))


def link_matrix_vector_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transition matrix times the all-ones vector: each page's in-flow."""
    e = edges(spark, base_dir)
    ones = graph.all_nodes(e).select(F.col("node").alias("id"), F.lit(1.0).alias("value"))
    return graph.matrix_vector_product(graph.transition_matrix(e), ones)


def pagerank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten rounds of PageRank with damping 0.85; pages without in-links drop out."""
    return graph.pagerank(edges(spark, base_dir), 10, 0.85, keep_all_nodes=False)


def pagerank_all_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten rounds of PageRank keeping every page."""
    return graph.pagerank(edges(spark, base_dir), 10, 0.85, keep_all_nodes=True)


def pagerank_top_pages(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest-ranked pages."""
    return top_n(pagerank_job(spark, base_dir), [F.col("rank").desc(), F.col("node")], n)


def stochastic_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Teleporting power iteration, beta 0.8, every page's rank after each of ten rounds."""
    return graph.pagerank_stochastic(edges(spark, base_dir), 0.8, 10)


def click_depth_job(spark: SparkSession, base_dir: str, start: str = "/wiki/Main_Page") -> DataFrame:
    """Fewest clicks from the main page to every page, to find pages that are buried or out of reach."""
    return graph.click_depths(edges(spark, base_dir), start)


def link_regions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The core of pages that all reach each other, and how every other page is linked to it, to guide crawling."""
    return regions.link_regions(edges(spark, base_dir))
