"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.storage import keep


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for the nodes of ``links``.

    ``links`` has two columns of nodes.  Every round ties each node's neighbours to
    the smallest of them, first the larger and then the smaller ones, so the number
    of rounds grows with the logarithm of the graph's size, and no round gathers the
    neighbours of a node in one place.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).filter("node != component")
    links, before = keep(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        least = least.select(F.col("node"), F.least("node", "least").alias("least"))
        larger = both.join(least, "node").filter("component > node").select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node").select(F.explode(F.array(F.struct("node", "least"), F.struct(F.col("component").alias("node"), "least"))).alias("x"))
        links = keep(smaller.select("x.node", F.col("x.least").alias("component")).filter("node != component").distinct(), "links")
