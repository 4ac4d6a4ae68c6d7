"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.storage import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Each (u, v) with ``least``, the smallest of u and all v that u is linked to.

    The minimum is pre-aggregated per task and joined back, so a node with very
    many links is never gathered in one place.
    """
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return edges.join(least, "u")


def _star_round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step; ``edges`` holds (u, v) with u > v."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
    small = _with_least(large)
    return (small.select(F.col("v").alias("u"), F.col("least").alias("v"))
            .unionByName(small.select("u", F.col("least").alias("v")))
            .where("u > v").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links do not matter.  Returns (node, root), one row for each node that
    has a link to another node, the root included.  Large-star and small-star
    steps alternate until the edges are stars, which takes a number of rounds
    that grows with the logarithm of the component's size.  No links give no rows.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
        edges = stored(_star_round(edges), "stars")
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()))
