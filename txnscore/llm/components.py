"""Connected components of a large graph, by repeated contraction to stars.

Each round points every node of a component at smaller and smaller
neighbours until all point at the smallest one. Rounds only use joins and
``min`` aggregations, so no component is ever held by one task, and each is
written to the checkpoint folder, which also survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame) -> DataFrame:
    """Point each node's neighbours, and the node itself, at the smallest of them.

    ``links`` holds pairs ``node, other``. The result has pairs ``a > b``.
    """
    smallest = links.groupBy("node").agg(F.min("other").alias("low"))
    low = F.least("node", "low")
    moved = links.join(smallest, "node").select(F.col("other").alias("a"), low.alias("b"))
    own = smallest.select(F.col("node").alias("a"), low.alias("b"))
    return moved.union(own).where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a link to a smaller one.

    ``edges`` holds integer columns ``a, b`` in any order, repeats and loops
    included. ``component`` is the smallest node reachable; a component's
    smallest node itself is not listed.
    """
    forward = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .distinct().checkpoint())
    seen = None
    while True:
        both = forward.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            forward.select(F.col("b").alias("node"), F.col("a").alias("other")))
        # First over all neighbours, then once more over the smaller ones alone.
        once = _to_smallest(both).select(F.col("a").alias("node"), F.col("b").alias("other"))
        forward = _to_smallest(once).checkpoint()
        state = forward.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return forward.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
