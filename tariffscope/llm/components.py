"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.llm.blocks import with_group_value
from tariffscope.llm.store import stored


def _pointing_down(edges: DataFrame) -> DataFrame:
    return (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def _to_smallest(neighbours: DataFrame) -> DataFrame:
    """Each row of ``neighbours`` with the smallest id among its node and all its neighbours."""
    return (with_group_value(neighbours, "a", "b", F.min("b"), F.min("_value"), "lowest")
            .withColumn("m", F.least("a", "lowest")))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest id it is connected to, for every node with an edge.

    ``edges`` has the columns ``a`` and ``b``.  Each round first hangs the
    larger neighbours of every node on its smallest one, then the smaller
    neighbours.  Both keep components as they are, and the rounds end when
    every node hangs on the smallest of its component.
    """
    edges, before = stored(_pointing_down(edges), "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b").distinct()))
        before = state
        both = edges.union(edges.select("b", "a"))
        large = _pointing_down(_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        small = _to_smallest(large)
        edges = stored(_pointing_down(small.select("b", "m").union(small.select("a", "m"))
                                      .toDF("a", "b")), "edges")
