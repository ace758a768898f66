"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    moved = links.join(least, "b").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return moved.union(least.select(F.col("least").alias("a"), "b")).where("a <> b").distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    links holds node pairs (a, b); nulls and self-links are ignored, and
    direction and repeats do not matter.  Returns (node, component).  Rounds
    grow with the logarithm of the longest chain of links, and each round works
    on pairs only, stored in the shared folder.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    links = stored(links, "links")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = links.select(mark.alias("m")).first()
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        after = links.select(mark.alias("m")).first()
        if after == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
                links.select("a", "a").distinct()
            )
        before = after
