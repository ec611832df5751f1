"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored


def _rewired(edges: DataFrame) -> DataFrame:
    """Links every node's larger neighbours, then its smaller ones, to the smallest."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = stored(both.groupBy("node").agg(F.min("low").alias("least")), "component_minima")
    larger = both.where(F.col("low") > F.col("node")).join(least, "node")
    larger = stored(
        larger.select(F.col("low").alias("node"), F.least("node", "least").alias("low")).distinct(), "component_edges"
    )
    least = stored(larger.groupBy("node").agg(F.min("low").alias("least")), "component_minima")
    smaller = larger.join(least, "node").where(F.col("low") != F.col("least"))
    return least.select("node", F.col("least").alias("low")).unionByName(
        smaller.select(F.col("low").alias("node"), F.col("least").alias("low"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) of every linked node.

    ``edges`` has two columns of ids; direction, loops, repeats and nulls don't
    matter.  Nodes that are the smallest of their component are left out.  The
    rounds needed grow with the logarithm of the longest path."""
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node != low").distinct()
    state, before = stored(edges, "component_edges"), None
    while True:
        signature = state.agg(F.count("*"), F.sum(F.xxhash64("node", "low") % 1_000_000_007)).first()
        if signature == before or not signature[0]:
            return state.select("node", F.col("low").alias("component"))
        before, state = signature, stored(_rewired(state).distinct(), "component_edges")
