"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewforge.session import shared_dir


def components(edges: DataFrame) -> DataFrame:
    """Columns node and root, the smallest node of its component, from columns a and b; loops and nulls don't count.

    Alternates two steps that link each node's neighbours to the smallest of them, until every edge leads to
    its component's smallest node. Chains shrink to half or less each time. No step gathers a node's
    neighbours in one place, and each round is checkpointed.
    """
    shared_dir(edges.sparkSession)
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = edges.dropna(subset=["a", "b"]).filter("a <> b").select(high.alias("a"), low.alias("b")).distinct()
    links, before = links.checkpoint(), None
    while True:
        # Larger neighbours of a node go to the smallest node around it.
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = large.filter("a <> b")
        # So do the smaller neighbours, and the node itself.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        links = small.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
