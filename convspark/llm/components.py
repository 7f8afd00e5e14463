"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convspark.session import checkpointed


def _to_smallest(directed: DataFrame, also_self: bool) -> DataFrame:
    """Link the neighbours ``v`` of each ``u`` to the smallest of them and ``u``."""
    least = directed.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    met = directed.join(least, "u")
    if also_self:
        return met.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
    return met.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (two columns of ids) that isn't the smallest of its component.

    Every step links neighbours to their smallest neighbour, which keeps
    components as they are and ends in stars after a few steps, long chains
    included. Links of a node to itself and null ends are ignored.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    edges, before = checkpointed(edges.distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, also_self=False).where("u != v").distinct()
        edges = checkpointed(_to_smallest(large, also_self=True).where("u != v").distinct())
