"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the links ``a``, ``b`` (longs).

    Nodes of one component, and no others, get the same value. In each round every node joins
    the neighbour with the smallest hash of the round, if that is smaller than its own, and
    links inside the new groups go. Hashes differ by round, so chains shrink by a constant
    factor. Only links are aggregated and joined; no task or driver holds a component. The joins
    are merge joins, as a broadcast of either side would grow with the graph.
    """
    links = links.union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    names = links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    turn = 0
    while not links.isEmpty():
        turn += 1

        def rank(c: str, turn: int = turn):
            return F.struct(F.xxhash64(F.lit(turn), F.col(c)), F.col(c))

        joined = (links.groupBy("a").agg(F.min(rank("b")).alias("best"))
                  .where(F.col("best") < rank("a")).select("a", F.col("best.b").alias("to"))).checkpoint().hint("merge")
        names = (names.join(joined.withColumnRenamed("a", "component"), "component", "left")
                 .select("node", F.coalesce("to", "component").alias("component"))).checkpoint()
        for _ in range(2):  # rename one end, then the other
            links = links.join(joined, "a", "left").select(F.col("b").alias("a"), F.coalesce("to", "a").alias("b"))
        links = links.where("a <> b").distinct().checkpoint()
    return names
