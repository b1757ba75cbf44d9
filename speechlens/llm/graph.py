"""Connected components of a graph whose edges do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechlens.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge list (``a``, ``b``) with the smallest node it is connected to.

    Returns (``node``, ``component``) for every node that has an edge to
    another node. Each round hangs all neighbours of a node below the smallest
    of them, first the larger neighbours and then the smaller ones, until only
    stars remain; the number of rounds grows with the logarithm of the longest
    chain. No step gathers the neighbours of a node: a round takes minima per
    node and joins them back, so a node with very many edges is spread over
    tasks. Null nodes and edges from a node to itself are left out.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = stored(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(smaller.union(least).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.union(stars.select("component", "component").distinct())
        before = now
