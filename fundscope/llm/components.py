"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b: long): the smallest node that can be
    reached from it.

    Each round points every node's larger neighbours to its smallest one, then every node's smaller
    neighbours. Paths shorten fast (the number of rounds grows with the logarithm of the graph's
    size) and no step gathers the neighbours of a node. Each round is written to the shared folder.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        # To all larger neighbours: the smallest of the neighbourhood.
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # To all smaller neighbours and the node itself: the smallest of them.
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        near = links.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(near.union(least.select("a", "low")).distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
