"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.tables import stored


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
    return (both.join(least, "node").where("low > node")
            .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    others = (links.join(least, "node").where("low > least")
              .select(F.col("low").alias("node"), F.col("least").alias("low")))
    return others.union(least.select("node", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, low): the smallest node that each linked node reaches, itself left out.

    ``links`` has two columns of one orderable type. Each round replaces the
    links by shorter ones and keeps the components, until every node hangs
    directly from its smallest; the number of rounds grows with the logarithm
    of the longest chain. A node with very many links is joined on its own
    key, which adaptive execution splits. Nodes without links do not appear.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                   .where("node > low").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == seen or not state[0]:
            return links
        seen = state
        links = stored(_hang_smaller(_hang_larger(links)), "links")
