"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeolus.session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on the
    smallest of them, until all links lead to a component's smallest node. The
    rounds are few (the logarithm of the longest chain), and a node with very many
    neighbours is only ever joined with its minimum. Every round is checkpointed,
    so a lost executor costs one round at most. Nulls have no place in ``links``;
    repeated links and links of a node to itself don't matter.
    """
    checkpoint_dir(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    stars, before = stars.checkpoint(), None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = least.where("low < a").select("a", F.col("low").alias("b"))
        stars = up.unionByName(own).distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("low"))
        down = stars.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = down.unionByName(least.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
