"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.workspace import ensure_checkpoint_dir


def _attach_larger(links: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.join(smallest, "a").where("b > a").select(F.col("low").alias("a"), "b").distinct()


def _attach_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    smallest = links.groupBy("b").agg(F.min("a").alias("low"))
    moved = links.join(smallest, "b").where("a > low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return moved.unionByName(smallest.select(F.col("low").alias("a"), "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id that has a link.

    ``links`` has the columns a and b with a < b.  Both steps above keep the
    components and shrink paths until every component is a star around its
    smallest id, usually within a few rounds.  Each round is checkpointed, so
    a lost executor costs one round at most.  Returns id and component; the
    smallest id of a component is its own.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links, before = links.checkpoint(), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        links = _attach_smaller(_attach_larger(links)).checkpoint()
    return links.select(F.col("b").alias("id"), F.col("a").alias("component"))
