"""Connected components of a link table, as a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vigil.session import reliable_checkpoint


def _with_smallest_neighbour(links: DataFrame) -> DataFrame:
    """(a, b, low) for every link, low being the smallest of a and what a is
    linked to."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(low, "a").withColumn("low", F.least("a", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (a long, b long): root is the
    smallest node that can be reached.

    Nodes are attached to ever smaller neighbours until each component is a
    star.  A round first attaches larger neighbours to a node's smallest one,
    then smaller ones, so long chains shrink quickly.  Each round is written to
    the checkpoint folder; links that join a node to itself, repeats and nulls
    are ignored.  An empty table gives an empty one.
    """
    links = reliable_checkpoint(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_with_smallest_neighbour(both).where("b > a and b <> low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        small = _with_smallest_neighbour(large)
        links = reliable_checkpoint(
            small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
            .select("link.*").where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
