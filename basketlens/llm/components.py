"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import written_once


def _least_neighbour(links: DataFrame, node: str) -> DataFrame:
    return links.groupBy(F.col(node).alias("hub")).agg(F.min("low").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long): the component is the
    smallest node that can be reached.

    Alternates two contractions until nothing changes: each node hands its larger, then its
    smaller neighbours to the smallest one it knows. The number of rounds grows with the
    logarithm of the longest chain. Minima are pre-aggregated before they are shuffled, so
    a node with very many links is no burden. Empty input gives an empty result.
    """
    links = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = written_once(links.where("high > low").distinct())
    state = None
    while True:
        # Larger neighbours: link them to the smallest of the node's neighbours and itself.
        both = links.select("high", "low").union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("hub")).agg(F.min("low").alias("least"))
        large = (
            links.join(least, links["low"] == least["hub"])
            .select("high", F.least("least", "low").alias("low"))
            .distinct()
        )
        # Smaller neighbours, and the node itself: link them to the smallest.
        least = _least_neighbour(large, "high")
        small = large.join(least, large["high"] == least["hub"])
        links = written_once(
            small.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(small.select("high", F.col("least").alias("low")))
            .where("high > low")
            .distinct()
        )
        new = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))")).first()
        if new == state:
            break
        state = new
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
