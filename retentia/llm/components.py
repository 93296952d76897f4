"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.llm.staging import stage


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every node and its neighbours to the smallest of them. Links have ``a`` and ``b``."""
    both = links.union(links.select("b", "a")).distinct()
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    moved = both.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """Smallest node that each linked node can reach: columns ``node`` and ``root``.

    ``links`` has two columns of node numbers; direction and repeats don't matter, and nodes
    linked to nothing but themselves are left out. Each round links the neighbours of every
    node to the smallest of them, until every node points to its root and nothing changes. The
    smallest neighbours are aggregated before they are joined back, so a node with very many
    links is no burden to one task. An empty table gives an empty result.
    """
    a, b = links.columns
    now = stage(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b"), "links")
    for _ in range(most_rounds):
        now = stage(_to_smallest(now), "links")
        # Done when all links lead to roots: no node is both linked from and linked to.
        if now.select("a").join(now.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
            once = now.groupBy("a").agg(F.count("*").alias("n")).where("n > 1")
            if once.isEmpty():
                return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                    now.select("b", "b").distinct()
                )
    raise RuntimeError(f"components have not settled after {most_rounds} rounds")
