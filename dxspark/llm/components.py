"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxspark.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: (node, component), for nodes with an edge to another.

    ``edges`` has two columns of numbers.  Alternating star contractions link
    every node straight to the smallest node it has met, until nothing changes.
    All steps are joins and minima, so no node's neighbours are gathered.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    links = edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct().checkpoint()
    sign = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())
    seen = sign(links)
    while True:
        both = links.union(links.select(F.col("to"), F.col("node")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        # Larger neighbours of a node link to the smallest of its neighbourhood.
        large = both.filter(F.col("to") > F.col("node")).join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        # A node and its smaller neighbours link to the smallest of them.
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).filter("node != to")
        links = small.union(least.select("node", F.col("least").alias("to"))).distinct().checkpoint()
        now = sign(links)
        if now == seen:
            return links.select("node", F.col("to").alias("component"))
        seen = now
