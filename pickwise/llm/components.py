"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _point_down(links: DataFrame) -> DataFrame:
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ends.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in the links (a, b) that has a smaller node in its component.

    ``root`` is the component's smallest node. Each round hangs all larger neighbours of a node
    below its smallest neighbour, then all smaller ones, which keeps components whole and turns
    them into stars in a number of rounds that grows with the logarithm of their size. Neighbours
    are never gathered: a round is two minimums and two joins. Links to oneself are ignored.
    """
    links = _point_down(links).checkpoint()
    while True:
        before = links
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = _point_down(large)
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = _point_down(small.unionAll(low.select("a", F.col("low").alias("b")))).checkpoint()
        # Stars are what a round leaves as it is.
        if before.exceptAll(links).isEmpty() and links.exceptAll(before).isEmpty():
            return links.toDF("node", "root")
