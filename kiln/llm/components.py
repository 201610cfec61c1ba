"""Connected components of a graph too large for one machine.

Edges are turned into stars by two alternating steps: each node links its larger
neighbours to its smallest one, then its smaller neighbours likewise. The number of
rounds grows with the logarithm of a component's size. No step gathers a node's
neighbours in one place, and each round is cut off from the last by a checkpoint in
the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import checkpoint_root


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link every neighbour on one side of a node to the node's smallest neighbour or itself."""
    if larger:
        near = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
            edges.select(F.col("high").alias("node"), F.col("low").alias("other")))
        least = near.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
        linked = (edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
                  .join(least, "node").select(F.col("least").alias("low"), F.col("other").alias("high")))
    else:
        least = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        moved = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).join(least, "node")
        linked = (moved.where("other > least").select(F.col("least").alias("low"), F.col("other").alias("high"))
                  .unionByName(least.select(F.col("least").alias("low"), F.col("node").alias("high"))))
    return linked.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge.

    ``edges`` holds ``a`` and ``b``, ordered values such as ids. Returns node and component,
    the smallest node that can be reached from it. Loops and nulls are left out.
    """
    checkpoint_root(edges.sparkSession)
    stars = (edges.where("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
             .distinct().checkpoint())
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            break
        seen = state
        stars = _to_smallest(_to_smallest(stars, True), False).checkpoint()
    return (stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
