"""Connected components of a table of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.llm.common import saved


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    The minima are written and read back, so that the join deals both sides
    anew and a node with very many links can be split.
    """
    smallest = saved(links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "smallest")
    moved = links.join(smallest, "a")
    if larger_only:
        moved = moved.where(F.col("b") > F.col("a"))
    return moved.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected to) for every node of ``links`` but the smallest ones.

    ``links`` has columns ``a`` and ``b``. Each round links all larger
    neighbours of a node, then all smaller ones, to the smallest; it ends when
    every node is linked to its component alone.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = saved(_to_smallest(both, larger_only=True).distinct(), "large_star")
        own = large.select("a", F.col("a").alias("b"))
        links = saved(_to_smallest(large.unionByName(own), larger_only=False).distinct(), "small_star")
