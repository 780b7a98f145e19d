"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.scratch import Scratch


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect neighbours of every node to the least node around it instead.

    With ``larger_only`` each node hands on its larger neighbours, otherwise its
    smaller ones and itself. Both keep the components and shorten the paths.
    """
    if larger_only:
        near = edges.union(edges.select("b", "a"))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    joined = near.join(least, "a")
    if larger_only:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            least.select("a", F.col("root").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node with an edge; a component is its smallest node.

    ``edges`` has two columns of one orderable type. The number of passes grows with
    the logarithm of the longest path; a node with very many edges is no special
    case, because only minima are gathered per node. Nulls and loops are ignored.
    """
    a, b = edges.columns
    now = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    before = None
    while True:
        now = scratch.save(_to_least(_to_least(now, True), False), "edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
