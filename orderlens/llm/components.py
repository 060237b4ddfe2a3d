"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import materialize


def _turned(links: DataFrame) -> DataFrame:
    return links.select(F.col("b").alias("a"), F.col("a").alias("b"))


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links every neighbour of a node, and the node, to the smallest of them all."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(least, "a").select("a", "b", F.least("a", "m").alias("m"))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to, for every node with a link.

    ``links`` has two columns ``a`` and ``b`` of ids; their order, repeats and
    self-links do not matter. Each round hangs larger neighbours, then smaller
    ones, onto the smallest neighbour, which shortens paths by a constant factor
    whatever their shape; it ends when every node hangs directly on its
    component's smallest. Each round is written to the shared folder, so plans
    stay short and a lost executor costs at most one round.
    """
    spark = links.sparkSession
    current = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = materialize(spark, current, "links")
    while True:
        up = _to_smallest(current.union(_turned(current))).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Every link now runs from a larger node to a smaller one.
        down = _to_smallest(up.distinct())
        both = down.select(F.col("b").alias("a"), F.col("m").alias("b")).union(down.select("a", F.col("m").alias("b")))
        after = materialize(spark, both.where("a != b").distinct(), "links")
        # Settled when no node hangs on two, and none that others hang on hangs itself.
        tied = after.groupBy("a").count().where("count > 1").select("a")
        chained = after.join(after.select(F.col("b").alias("a")).distinct(), "a", "left_semi").select("a")
        current = after
        if tied.union(chained).isEmpty():
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
