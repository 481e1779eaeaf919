"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; ``root`` is the component's smallest node.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours on its smallest neighbour, then its smaller ones.  Edge counts
    never grow, and the number of passes grows with the logarithm of the
    longest path.  Each pass is checkpointed, so a lost executor repeats one
    pass at most.  Nodes with no edge to another node do not appear.
    """
    edges = checkpointed(_oriented(edges))
    state = _state(edges)
    while state[0]:
        edges = checkpointed(_hang_smaller(_hang_larger(edges)))
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _oriented(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node to its smaller one."""
    return (
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _oriented(moved.unionByName(lowest.select("a", F.col("low").alias("b"))))


def _state(edges: DataFrame) -> tuple:
    """Equal for two edge tables only if their rows are the same."""
    digest = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(digest), F.bit_xor(F.xxhash64(digest))).first())
