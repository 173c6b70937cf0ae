"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.common import cut


def _toward_least(links: DataFrame) -> DataFrame:
    """Links ``a``, ``b``: each neighbour ``b`` of ``a`` is handed to the least node next to ``a``."""
    least = cut(links.groupBy("a").agg(F.min("b").alias("least")))  # written, so that Spark can split the join at a hub
    return links.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``) other than the roots.

    The root is the component's least node.  Two steps alternate: every node
    hands its larger neighbours, then its smaller ones, to the least node
    around it, until each component is a star around its root.  The number of
    rounds grows with the logarithm of the size.  Null ends and links from a
    node to itself are ignored.
    """
    links = cut(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        handed = _toward_least(large)
        small = handed.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").unionByName(handed.select("a", F.col("least").alias("b")))
        links = cut(small.distinct())
        row = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if row == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = row
