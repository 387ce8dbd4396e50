"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.text import keep


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point neighbours at the smallest node around: with ``large`` the larger
    neighbours of every node, else the node itself and its smaller ones."""
    flipped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.union(flipped) if large else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    near = around.join(least, "a")
    if large:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(near.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every
    node in ``edges`` (``a``, ``b``) other than the roots themselves.

    Alternates large and small stars, which never add edges, until every node
    points at its root; each round is written, so lost executors cost one
    round at most.
    """
    edges, before = keep(edges.where("a <> b").distinct(), "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, edges = state, keep(_star(_star(edges, True), False), "edges")
