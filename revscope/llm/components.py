"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.words import checkpointed


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link every node to the smallest member of each neighbourhood it is in."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    ordered = larger.where("a > b").distinct()
    least = ordered.groupBy("a").agg(F.min("b").alias("low"))
    return (ordered.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least.select("a", F.col("low").alias("b"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node with a link, where root is the smallest node reachable.

    ``links`` has columns ``a`` and ``b``; direction and repeats do not matter,
    and a node linked only to itself is left out. Every round halves the depth
    of the trees it builds, so rounds grow with the logarithm of the longest
    chain, and each is written to the shared checkpoint folder.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    while True:
        links = checkpointed(_towards_smallest(links))
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = state
