"""Links among candidate groups of shingle sets, found without forming all pairs of a group.

The members of a group are compared with one hub, and what a member has different from
its hub then tells which other members it can be linked with: two sets that differ from
the hub in unrelated places differ from each other even more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.components import connected_components
from vitalstar.llm.scratch import Scratch

#: Tasks over which the nodes of one hub are dealt.
SALTS = 32


def central_members(members: DataFrame) -> DataFrame:
    """``(bucket, hub)``: the most central node of each bucket, where ``hub`` is a struct that ends with the node.

    ``members`` has ``(bucket, node, n)``, where ``n`` is the size of the bucket. Central is
    a node that shares many buckets with many others, such as the text from
    which the rest of a group was derived.
    """
    central = members.groupBy("node").agg(F.sum("n").alias("weight"))
    return members.join(central, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node")).alias("hub"))


def bucket_hubs(members: DataFrame) -> DataFrame:
    """``(hub, node)``: every node with the most central node that its buckets lead to, hubs themselves included.

    All members of a bucket get one hub in common. Most nodes get a single hub, which may be outside their buckets.
    """
    best = central_members(members)
    own = members.join(best, "bucket").groupBy("node").agg(F.max("hub").alias("hub"))
    common = members.join(own, "node").groupBy("bucket").agg(F.max("hub").alias("hub"))
    return members.join(common, "bucket").select(F.col("hub.node").alias("hub"), "node").distinct()


def _compared(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Pairs ``(a, b)`` with both full sets, the size of their intersection and whether they are linked."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(b, "b").join(a, "a").withColumn("both", both)
            .withColumn("linked", 100 * F.col("both") >= threshold * (F.size("set_a") + F.size("set_b") - F.col("both"))))


def confirmed_pairs(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Those of ``pairs (a, b)`` whose full sets have a Jaccard similarity of ``threshold`` percent or more."""
    return _compared(pairs, sets, threshold).where("linked").select("a", "b")


def _pairs_beside_hub(stars: DataFrame, threshold: int, scratch: Scratch) -> DataFrame:
    """Pairs of nodes with a hub in common that may be linked though the hub doesn't show it.

    Let v be the number of shingles in which a node differs from its hub. Two nodes
    differ in v1 + v2 - 2 * (differences in common) shingles, and linked nodes differ in
    at most ``slack`` times their total size. That gives a least number of common
    differences, so one of them must be among the first few of each node's, in any
    fixed order. The order is from the rarest among the hub's nodes to the most common,
    so what a whole group has different from its hub pairs nobody. ``apart`` is
    the most in which a node can differ from one that it is linked with, whose own v is
    therefore no further from the node's v.
    """
    slack = (100 - threshold) / (100 + threshold)
    over = F.col("v") - slack * (F.col("n") + F.col("n_hub"))
    least_other = F.when(F.col("linked"), (1 - threshold / 100) * F.col("n_hub")).otherwise(1)
    apart = slack * F.col("n") * (1 + 100 / threshold)
    common = F.greatest(F.lit(1), F.ceil(F.greatest((over + (1 - slack) * least_other) / 2, F.col("v") - apart) - 1e-6))
    open_hubs = (stars.groupBy("hub").agg(F.count("*").alias("nodes"), F.min("linked").alias("all_linked"))
                 .where("nodes > 1 and not all_linked").select("hub", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    each = (stars.withColumn("salt", F.pmod(F.hash("node"), F.lit(SALTS))).join(open_hubs, ["hub", "salt"], "left_semi")
            .select("hub", "node", "linked", F.explode("differences").alias("difference")))
    held = (each.groupBy("hub", "difference").agg(F.count("*").alias("nodes"), F.min("linked").alias("all_linked"))
            .where("nodes > 1 and not all_linked").select("hub", "difference", "nodes"))
    # Differences that no other node has, or only nodes linked with the hub, pair nobody. They come first in the
    # order, and need not be written down.
    sizes = stars.select("hub", "node", "v", "n", "linked", (F.col("v") - common + 1).alias("first_few"))
    ordered = (each.select("hub", "node", "difference").join(held, ["hub", "difference"]).groupBy("hub", "node")
               .agg(F.array_sort(F.collect_list(F.struct("nodes", "difference"))).alias("held")).join(sizes, ["hub", "node"]))
    rows = (ordered.select("hub", "node", "v", "n", "linked", "first_few", (F.col("v") - F.size("held")).alias("alone"),
                           F.posexplode("held").alias("k", "held"))
            .select("hub", "node", "v", "n", "linked", "first_few", (F.col("alone") + F.col("k")).alias("at"), "held.difference")
            .where("at < first_few"))
    rows = scratch.save(rows, "differences")
    x, y = rows.alias("x"), rows.alias("y")
    can_share = 1 + F.least(F.expr("x.v - x.at - 1"), F.expr("y.v - y.at - 1"))
    must_share = (F.expr("x.v + y.v") - slack * F.expr("x.n + y.n")) / 2 - 1e-6
    return (x.join(y, F.expr("x.hub = y.hub and x.difference = y.difference and x.node < y.node "
                             "and not (x.linked and y.linked)") & (can_share >= must_share))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def confirmed_links(stars: DataFrame, sets: DataFrame, threshold: int, scratch: Scratch) -> DataFrame:
    """Edges that connect all nodes whose sets have a Jaccard similarity of ``threshold`` percent or more.

    ``stars`` has ``(hub, node)`` and ``sets`` ``(node, shingles)``. Two nodes are only
    compared if they have a hub in common. Every edge is confirmed on the full sets; nodes
    that are both linked with their hub need no edge of their own.
    """
    # What a node has different from its hub only matters beside other nodes.
    crowded = stars.groupBy("hub").agg((F.count("*") > 1).alias("crowded"))
    compared = _compared(stars.join(crowded, "hub").select(F.col("hub").alias("a"), F.col("node").alias("b"), "crowded"), sets, threshold)
    compared = scratch.save(compared.select(
        F.col("a").alias("hub"), F.col("b").alias("node"), "linked", F.size("set_b").alias("n"), F.size("set_a").alias("n_hub"),
        (F.size("set_a") + F.size("set_b") - 2 * F.col("both")).alias("v"),
        F.when(F.col("crowded"), F.concat(F.array_except("set_b", "set_a"), F.array_except("set_a", "set_b"))).alias("differences")), "compared")
    beside = _compared(_pairs_beside_hub(compared, threshold, scratch), sets, threshold)
    links = scratch.save(compared.where("linked").select("hub", "node").union(beside.where("linked").select("a", "b")), "links")
    scratch.drop("compared", "differences")
    return links


def grouped_documents(signed: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, n_shingles, component_id)``: every document with the smallest one that links lead to.

    ``signed`` has ``(node, n_shingles, set_key)``; documents with equal keys have equal sets,
    and ``links`` connects the smallest node of each. Documents without shingles are alone.
    """
    found = connected_components(links, scratch)
    # Written first, so that the join below can split the rows of a text with very many copies.
    placed = scratch.save(signed.groupBy("set_key").agg(F.min("node").alias("node")).join(found, "node", "left")
                          .select("set_key", F.coalesce("component", "node").alias("component")), "placed")
    grouped = (signed.select("node", "n_shingles", "set_key").join(placed, "set_key")
               .select("node", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("node"))
                       .otherwise(F.col("component")).alias("component_id")))
    return grouped.groupBy("node").agg(F.max("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id"))
