"""Connected components of a graph that lies in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b).

    The component is its smallest node.  Each round links all neighbours of a
    node to the smallest of them, first the larger neighbours, then the
    smaller; the number of rounds grows with the logarithm of a component's
    diameter.  Smallest neighbours come from aggregates that combine before
    the shuffle, so a node may have any number of neighbours.  Every round is
    checkpointed, so lost executors cost one round at most.
    """
    checkpoint_root(edges.sparkSession)
    now = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
           .distinct().checkpoint())
    state = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = down.union(least).distinct().checkpoint()
        before, state = state, now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
