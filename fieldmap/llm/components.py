"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored


def _least(pairs: DataFrame, name: str) -> DataFrame:
    """(node, least): the smallest neighbour of every node, itself included."""
    return stored(pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), name)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of a table of links (a, b).

    A component is named after its smallest node.  Two steps alternate until
    nothing changes: each node hands its larger neighbours to its smallest one,
    then its smaller ones.  Every step leaves at most as many links as before,
    and long chains shrink by a constant factor.  Smallest neighbours are
    aggregated before the shuffle and stored, so that the joins on nodes with
    very many links can be split.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                   .distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = stored(
            both.join(_least(both, "least-of-all"), "node").filter("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct(), "large-star")
        least = _least(large, "least-of-smaller")
        links = stored(
            large.join(least, "node").filter("other <> least")
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(least.select("node", F.col("least").alias("other")))
            .filter("node <> other").distinct(), "small-star")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select("node", F.col("other").alias("component"))
        seen = now
