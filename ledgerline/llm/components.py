"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.scratch import Scratch


def _ranked(turn: int, node: str) -> Column:
    """Ids rank nodes in even rounds, which settles stars around an early node at once; random ranks in
    odd rounds shorten chains, whatever their order."""
    rank = F.col(node) if turn % 2 == 0 else F.xxhash64(F.lit(turn), node)
    return F.struct(rank.alias("rank"), F.col(node).alias("to"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is its smallest node.

    Each round moves every node to its neighbour of lowest rank and keeps only the links between
    nodes that are still apart.  Tables are written between rounds and never collected.  Null ends and
    links of a node to itself are ignored.
    """
    scratch = Scratch(links.sparkSession, "components")
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = scratch.keep(links.where("a <> b").select(F.inline(both)).distinct())
    home = scratch.keep(edges.select(F.col("a").alias("node")).distinct().withColumn("at", F.col("node")))
    turn = 0
    while not edges.isEmpty():
        lowest = F.least(F.min(_ranked(turn, "b")), F.min(_ranked(turn, "a")))
        moves = scratch.keep(edges.groupBy("a").agg(lowest["to"].alias("to")))
        moved_home = scratch.keep(
            home.join(moves, home.at == moves.a, "left").select("node", F.coalesce("to", "at").alias("at"))
        )
        from_b = moves.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        moved_edges = scratch.keep(
            edges.join(moves, "a").join(from_b, "b").where("to <> b_to")
            .select(F.col("to").alias("a"), F.col("b_to").alias("b")).distinct()
        )
        scratch.drop(edges, home, moves)
        edges, home, turn = moved_edges, moved_home, turn + 1
    smallest = home.groupBy("at").agg(F.min("node").alias("component"))
    return home.join(smallest, "at").select("node", "component")
