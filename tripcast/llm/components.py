"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.common import dealt, stored


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang neighbours on the smallest node near them.

    ``edges`` hold ``hi > lo``.  The large star looks at all neighbours of a node and
    moves the larger ones; the small star looks at the smaller ones and moves them and
    the node itself.
    """
    seen = edges.select(F.col("hi").alias("node"), F.col("lo").alias("near"))
    if both_ways:
        seen = seen.union(edges.select(F.col("lo").alias("node"), F.col("hi").alias("near")))
    least = seen.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = seen.join(dealt(least), "node").select("node", "near", "least")
    if both_ways:
        out = moved.where("near > node").select(F.col("near").alias("hi"), F.col("least").alias("lo"))
    else:
        out = (moved.select(F.col("near").alias("hi"), F.col("least").alias("lo"))
               .union(least.select(F.col("node").alias("hi"), F.col("least").alias("lo"))))
    return out.where("hi != lo").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every linked node; the root is the smallest node it reaches.

    Each pass is two aggregations and joins over the edge list, stored before the next
    one; the list never grows and shrinks to one edge per node.  Self links and repeated
    links are harmless, and an empty link table gives an empty result.
    """
    edges = stored(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                   .where("hi != lo").distinct())
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if mark == before or mark[0] == 0:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())
        before = mark
        edges = stored(_star(_star(edges, True), False))
