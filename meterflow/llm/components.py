"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import land


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every linked node.

    ``links`` has two integer columns.  Each round hangs the neighbours of a node
    on the smallest of them, first the larger ones, then the smaller ones, until
    every node hangs on its component's smallest.  Rounds grow with the logarithm
    of the longest path.  Neighbours are never gathered: a round joins links with
    one minimum per node, and is landed before the next.  Self-links are ignored.
    """
    first, second = links.columns
    edges = land(
        links.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
        .where("u > v")
        .distinct(),
        "links",
    )
    state = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        hung = lowest.select("u", F.col("m").alias("v"))
        edges = land(hung.unionByName(smaller).distinct(), "links")
        following = _fingerprint(edges)
        if following == state:
            break
        state = following
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def _fingerprint(edges: DataFrame) -> tuple:
    """Tells whether a round changed anything, without fetching the links."""
    mixed = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mixed)).first())
