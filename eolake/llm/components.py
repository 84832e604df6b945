"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Map every node of `links` to one representative node of its component: columns (node, root).

    Each round lets every node join its neighbour of lowest priority, where priorities are hashes drawn
    anew, and contracts the links; the links that remain shrink by a constant factor on average, so
    long chains take a logarithmic number of rounds.  Nodes are longs.  Links with a null end and
    links from a node to itself are left out; no links give no rows.
    """
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct().checkpoint()
    roots = None
    turn = 0
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)), F.col(c).alias("to"))
        step = both.groupBy("a").agg(F.min(rank("b")).alias("best"))
        step = step.select(F.col("a").alias("node"), F.least("best", rank("a"))["to"].alias("to")).checkpoint()
        if roots is None:
            roots = step.select("node", F.col("to").alias("root"))
        else:
            moved = step.select(F.col("node").alias("root"), "to")
            roots = roots.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
            roots = roots.checkpoint()
        for end in ("a", "b"):
            links = links.join(step.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        links = links.select("a", "b").where("a != b").distinct().checkpoint()
        turn += 1
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
