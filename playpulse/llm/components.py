"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.tables import keep


def components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that it reaches, for all nodes with links.

    `links` has long columns a and b. In turns, every node links its greater
    neighbours to the least one, then its lesser neighbours and itself to the
    least one, until nothing changes: all links then end at a component's least
    node. Each turn reduces neighbours to their minimum before it joins, so a
    node with very many links is no more work than its links.
    """
    links = keep(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        near = wide.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = keep(near.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
