"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.session import land



def _to_smallest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself: aggregated before the shuffle, so a hub is one row per task."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node of the links ``a``, ``b``.

    Each round links every node's larger neighbours to its smallest neighbour, then
    its smaller ones likewise.  The links end as one star per component, after a
    number of rounds that grows with the logarithm of a component's size.  Every
    round is landed, and only counts reach the driver.
    """
    links = land(links.select("a", "b").where("a <> b"), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_to_smallest(both), "a").where("b > a and b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = land(large, "links")
        least = _to_smallest(large)
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.where("a <> least")).distinct()
        links = land(small, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
