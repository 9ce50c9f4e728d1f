"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelframe.llm.common import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns; direction, repeats and self-links don't
    matter.  Returns (node, component) for nodes that have a link.

    Each round first points every larger neighbour of a node at the smallest
    node around it, then does the same among the smaller neighbours.  The
    links turn into stars around the components' smallest nodes in a number
    of rounds that grows with the logarithm of the longest path.  Minima are
    saved before they are joined, so a node with very many links is split
    over tasks.
    """
    a, b = links.columns
    current = scratch.save(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct(), "links-0")
    state, done = _state(current), 0
    while state[0]:
        done += 1
        both = current.select("node", F.col("component").alias("other")).unionByName(
            current.select(F.col("component").alias("node"), F.col("node").alias("other")))
        low = scratch.save(both.groupBy("node").agg(F.min("other").alias("low")), f"around-{done}")
        large = both.join(low, "node").where(F.col("other") > F.col("node")).select(
            F.col("other").alias("node"), F.least("low", "node").alias("component")).distinct()
        large = scratch.save(large, f"large-{done}")
        low = scratch.save(large.groupBy("node").agg(F.min("component").alias("low")), f"below-{done}")
        small = large.join(low, "node").where(F.col("component") != F.col("low")).select(
            F.col("component").alias("node"), F.col("low").alias("component"))
        new = scratch.save(small.unionByName(low.withColumnRenamed("low", "component")).distinct(), f"links-{done}")
        for name in (f"links-{done - 1}", f"around-{done}", f"large-{done}", f"below-{done}"):
            scratch.discard(name)
        current, before, state = new, state, _state(new)
        if state == before:
            break
    return current


def _state(links: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    digest = F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())
