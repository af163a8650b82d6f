"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopefit.llm.tables import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge, named by its smallest node.

    ``edges`` has long columns ``a`` and ``b``; loops and repeats are allowed, nulls are not. Returns ``node, component``.
    Each level points every node at its neighbour with the smallest hash, and from there on once more, and replaces edges by those between
    the nodes pointed at; the pointers are then followed back. Hashes differ from level to level, so no order of ids makes
    a long way: the number of nodes falls by a constant factor a level on average, for a chain by more than half, and a star takes two levels.
    Tables are written between levels, so joins on a node with very many edges can be split by Spark.
    """
    edges = cut(edges.select("a", "b").where("a != b").distinct(), "edges")
    levels: list[DataFrame] = []
    while not edges.isEmpty():

        def rank(node: str, key: int = len(levels)) -> Column:
            return F.struct(F.xxhash64(node, F.lit(key)), node)

        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = cut(both.groupBy(F.col("a").alias("node")).agg(F.min_by("b", rank("b")).alias("to")), "neighbours")
        onward = first.select(F.col("node").alias("to"), F.col("to").alias("next"))
        # of two nodes that point at each other, one stays
        stays = F.when(F.col("next") != F.col("node"), F.col("next")).when(rank("to") < rank("node"), F.col("to")).otherwise(F.col("node"))
        pointers = cut(first.join(onward, "to").select("node", stays.alias("root")), "pointers")
        levels.append(pointers)
        ends = edges.join(pointers.select(F.col("node").alias("a"), F.col("root").alias("pa")), "a")
        ends = ends.join(pointers.select(F.col("node").alias("b"), F.col("root").alias("pb")), "b")
        edges = cut(ends.where("pa != pb").select(F.col("pa").alias("a"), F.col("pb").alias("b")).distinct(), "edges")
    if not levels:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = levels.pop()
    while levels:
        upper = found.select(F.col("node").alias("root"), F.col("root").alias("top"))
        found = cut(levels.pop().join(upper, "root", "left").select("node", F.coalesce("top", "root").alias("root")), "roots")
    names = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(names, "root").select("node", "component")
