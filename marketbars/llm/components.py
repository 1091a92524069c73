"""Connected components of a graph too large for one machine.

Alternates two kinds of step until nothing changes. In a large step every node
links its larger neighbours to its smallest one; in a small step every node does
so with its smaller neighbours. Each component ends as a star around its
smallest node. Both are joins with a grouped minimum, which Spark combines
before the shuffle, so a node with very many links does not gather them in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for each linked node but the roots.

    ``links`` has two long columns ``a`` and ``b``; order, repeats and links of a
    node to itself do not matter.
    """
    stars = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    before = None
    while True:
        stars = staged(_small_step(_large_step(stars)), "links")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _relinked(near: DataFrame) -> DataFrame:
    """Each ``b`` of a node ``a`` with the smallest one."""
    return near.join(near.groupBy("a").agg(F.min("b").alias("low")), "a")


def _large_step(stars: DataFrame) -> DataFrame:
    both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (_relinked(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .filter("a > b").distinct())


def _small_step(stars: DataFrame) -> DataFrame:
    near = _relinked(stars)
    return (near.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(near.select("a", F.col("low").alias("b"))).filter("a > b").distinct())
