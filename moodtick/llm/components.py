"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.session import freeze


def _lowest(edges: DataFrame) -> DataFrame:
    """Each edge ``(u, v)`` with ``low``, the smallest of ``u`` and its partners."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(low, "u").withColumn("low", F.least("u", "low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger partner of a vertex to the vertex's smallest partner."""
    both = edges.union(edges.select("v", "u"))
    return _lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller partners to the smallest of them."""
    near = _lowest(edges)
    moved = near.select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(near.select("u", F.col("low").alias("v"))).where("u > v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``u`` and ``v`` (the smallest vertex of its component) for every vertex
    but the smallest ones.

    ``links`` has two columns of one orderable type without nulls; direction,
    repeats and self-links do not matter.  Each round is written to the shared
    checkpoint folder; rounds grow with the logarithm of the longest chain, and
    the driver sees only a row count and a checksum of each.
    """
    first, second = links.columns
    edges = links.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
    edges, before = freeze(edges.where("u > v").distinct(), "components"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges
        edges, before = freeze(_small_star(_large_star(edges)), "components"), state
