"""Connected components of large graphs as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.hot_keys import join_counted
from quayside.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) of every linked node.

    ``links`` has two comparable columns ``a`` and ``b``. Each round points all larger
    neighbours of a node at its smallest one, then every node at the smallest of its
    smaller neighbours, until nothing changes: a number of rounds that grows with the
    logarithm of the longest path. Rounds are saved in the checkpoint folder. The links of
    a node that has very many are not gathered in one task. Links of a node with itself
    are ignored; roots are listed too.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = _state(edges)
    while seen[0]:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count("*").alias("n"))
        hung = materialize(join_counted(both, low, ["a"], 2 * seen[0]).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = hung.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        moved = join_counted(hung, low, ["a"], 2 * seen[0]).where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(moved.union(low.select("a", "low")).distinct())
        before, seen = seen, _state(edges)
        if seen == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
