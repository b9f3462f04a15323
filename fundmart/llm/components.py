"""Connected components of a link table, without gathering nodes or links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (a, b) but the smallest.

    Alternates two steps until nothing changes: every node's larger neighbours move to its smallest neighbour, then
    its smaller ones do. Trees flatten to stars in a number of steps that grows with the logarithm of the longest
    chain. Minima are taken before rows are shuffled, so a node with very many links is no burden. Self-links and
    repeated links are allowed.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        # a > b throughout. Large step: both ends look at each other, larger neighbours go to the minimum.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        larger = materialize(larger, "links")
        # Small step: a node and its smaller neighbours go to the smallest of them.
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        smaller = materialize(smaller.where("a != b").distinct(), "links")
        changed = smaller.exceptAll(links).limit(1).count() or links.exceptAll(smaller).limit(1).count()
        links = smaller
        if not changed:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
