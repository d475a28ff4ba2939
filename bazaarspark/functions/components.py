"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarspark.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that an edge (a, b) of long ids touches.

    The component is its smallest node. Each step links all larger
    neighbours of a node to its smallest one, then all smaller neighbours,
    until only stars are left; the number of steps grows with the logarithm
    of the longest path. Every step is written to the shared checkpoint
    folder. Loops and repeated edges are ignored.
    """

    def stored(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        pairs = checkpointed(pairs.where("a != b").distinct())
        return pairs, tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links, mark = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while mark[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (both.where("b > a").join(least, "a")
                     .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links, now = stored(small.unionByName(least.select("a", F.col("least").alias("b"))))
        if now == mark:
            break
        mark = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                 .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
