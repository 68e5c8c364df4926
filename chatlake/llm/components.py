"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.hot_keys import join_per_key
from chatlake.sources.storage import cut_lineage


def _toward_lowest(links: DataFrame) -> DataFrame:
    """Link each neighbour of a node to the lowest id among the node and its neighbours."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return join_per_key(links, lowest, "a", spread="b")


def _are_stars(links: DataFrame) -> bool:
    """Whether every id is linked to one smaller id, which is linked to no smaller one itself."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), (F.col("b") > F.col("a")).cast("int").alias("wrong"))
    ends = ends.unionByName(links.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(0).alias("wrong")).distinct())
    counts = ends.groupBy("id").agg(F.sum("up").alias("up"), F.sum("wrong").alias("wrong"), F.count("*").alias("ends"))
    return counts.where("wrong > 0 or up > 1 or (up = 1 and ends > 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has the columns ``a`` and ``b``. Every round links the larger
    neighbours of each node, then the smaller ones, to the lowest neighbour
    until all components are stars around their smallest id; the number of
    rounds grows with the logarithm of the longest path. Returns ``id`` and
    ``component`` for every linked id but the smallest of each component.
    """
    links = cut_lineage(links.where("a <> b").select("a", "b").distinct())
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
        small = _toward_lowest(down)
        links = cut_lineage(
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(small.select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        )
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
