"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)`` that isn't its component's smallest.

    Alternates two contractions until nothing changes: each node's larger neighbours are attached
    to its smallest neighbour, then its smaller neighbours are. Both only need the minimum over a
    node's neighbours, which is combined before the shuffle, so a hub with many edges isn't
    gathered in one place. Chains shrink by a constant factor a pass. Every pass is checkpointed,
    which cuts the lineage and survives lost executors. Null nodes and self-links are ignored.
    """
    edges = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
        .checkpoint()
    )
    before, now = None, _digest(edges)
    while now[0] and now != before:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = (
            both.join(least, "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("hi"), F.least("m", "u").alias("lo"))
            .distinct()
        )
        least = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        moved = larger.join(least, "hi").where(F.col("lo") > F.col("m"))
        edges = (
            moved.select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .union(least.select("hi", F.col("m").alias("lo")))
            .distinct()
            .checkpoint()
        )
        before, now = now, _digest(edges)
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _digest(edges: DataFrame) -> tuple:
    """Number of edges and a sum of their hashes: equal for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
