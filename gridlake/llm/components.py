"""Connected components of graphs whose links don't fit into one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridlake.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node of each node's component, as (node, root), from ``links`` (a, b) of whole numbers.

    Every round ties the neighbours of each node to the smallest of them, first
    upwards and then downwards, until each component is a star around its
    smallest node. Rounds grow with the logarithm of a component's size, links
    don't multiply, and nodes with very many links only take part in
    aggregations and joins. Links from a node to itself are kept as such.
    """
    # Stored before anything is derived from them: finding the links can be a long search.
    pairs = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("b IS NOT NULL").distinct())
    loops = pairs.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("root"))
    pairs = pairs.where("a > b")
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("root"))
        down = up.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("link"))
        pairs = materialize(down.select("link.a", "link.b").where("a > b").distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            stars = pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return stars.union(stars.select("root", "root")).union(loops).groupBy("node").agg(F.min("root").alias("root"))
        state = now
